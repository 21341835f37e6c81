"""Column expressions based on Spark's built-in functions. Nothing here triggers a Spark job."""
