"""I/O for fleet tables, CSV exports, object stores and incrementally updated tables."""
