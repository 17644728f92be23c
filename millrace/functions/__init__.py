"""Column expressions: strict text parsing, dates, masking and null-safe statistics."""
