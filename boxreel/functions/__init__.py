"""Column expressions for text cleaning, date and number parsing, and p-values."""
