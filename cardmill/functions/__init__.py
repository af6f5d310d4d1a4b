"""Column expressions for string cleaning, type parsing, contact validation and timestamps."""
