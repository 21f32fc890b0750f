"""Column expressions built from native Spark SQL functions only."""
