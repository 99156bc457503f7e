"""Column expressions carrying the marketplace's parsing and coding rules."""
