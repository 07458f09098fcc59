"""Column expressions for dates, labels and amounts, using only Spark built-in functions."""
