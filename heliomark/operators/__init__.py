"""DataFrame-to-DataFrame transformations. They do not read input sources or write outputs."""
