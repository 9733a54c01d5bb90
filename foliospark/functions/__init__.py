"""Column expressions: dates, exact arithmetic, text matching and display formats."""
