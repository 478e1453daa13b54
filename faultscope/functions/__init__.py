"""Column expressions: value checks, NaN-aware ordering, time parsing and CSV text handling."""
