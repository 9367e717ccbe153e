"""Column expressions for parsing and rendering records."""
