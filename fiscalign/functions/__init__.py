"""Column expressions for labels, dates, names and amounts, using only built-in Spark functions."""
