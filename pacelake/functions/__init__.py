"""Column expressions: date rules, number parsing, shares and exact rounding."""
