"""Column expressions and aggregates that use only built-in Spark functions."""
