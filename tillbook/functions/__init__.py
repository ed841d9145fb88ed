"""Column expressions for money, dates, text and strict parsing, using built-in Spark functions."""
