"""Column expressions built with Spark's functions API."""
