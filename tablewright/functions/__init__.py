"""Column expressions used across the jobs. All are native Spark expressions."""
