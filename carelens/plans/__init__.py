"""Named queries and jobs.

Every query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
Parquet tables under ``tables_dir`` and returns a lazy result. SQL constants
beside a query state the same result in portable SQL over the same tables; the
test suite runs them in DuckDB and compares.
"""
