"""Column expressions for text processing, number parsing and model scoring."""
