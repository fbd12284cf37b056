"""Column expressions and JSON document helpers."""
