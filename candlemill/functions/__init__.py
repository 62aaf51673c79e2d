"""Column expressions: comparisons, text parsing and window frames."""
