"""Column expressions: parsing, calendar arithmetic, action categories and score bands."""
