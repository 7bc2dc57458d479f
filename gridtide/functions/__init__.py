"""Column expressions: parsing, calendar arithmetic, measures and geometry."""
