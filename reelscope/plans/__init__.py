"""End-to-end jobs. Each module holds DataFrame transforms and, for each
job, an entry point ``<job>(spark, tables_dir, ...)`` that reads the input
tables from a folder of Parquet files and returns the result DataFrame."""
