"""Column expressions: transaction features, exact rounding and formatting."""
