"""Column expressions. All use native Spark functions and are independent of the session time zone."""
