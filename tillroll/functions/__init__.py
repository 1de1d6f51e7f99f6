"""Column expressions: lenient parsing, date arithmetic and aggregate measures."""
