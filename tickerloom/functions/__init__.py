"""Column expression helpers that use only built-in Spark functions."""
