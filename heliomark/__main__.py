from heliomark.cli import main

main()
