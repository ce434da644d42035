"""Column-level helpers: numbers, times and JSON, all built-in Spark expressions."""
