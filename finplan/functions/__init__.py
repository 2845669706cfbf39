"""Column expressions: rounding, exact money sums, period and number parsing."""
