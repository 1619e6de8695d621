"""Column expressions: number parsing and distribution functions."""
