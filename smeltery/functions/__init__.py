"""Column expressions for data cleansing and validation, using Spark's built-in functions."""
