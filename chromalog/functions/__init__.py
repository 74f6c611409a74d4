"""Column expressions: parsing and guarded arithmetic."""
