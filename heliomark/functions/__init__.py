"""Column expressions for arithmetic, time, calendar and solar position. All are evaluated in the JVM."""
