"""Column expressions and scalar distribution helpers."""
