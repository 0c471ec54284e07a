"""Column expressions with the missing-value and text rules of the index."""
