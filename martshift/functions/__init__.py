"""Column expressions for time, money and labels. All use built-in Spark functions, with no Python UDFs."""
