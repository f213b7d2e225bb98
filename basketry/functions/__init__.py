"""Column expressions: surrogate keys, labels and exact arithmetic."""
