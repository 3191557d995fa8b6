"""Column expressions for date arithmetic, exact rounding and CSV parsing."""
