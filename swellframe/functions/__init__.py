"""Column expressions for time arithmetic, rounding, labels and scores. None triggers a shuffle."""
