"""Complete jobs over the app tables.

Each job is a function ``(spark, tables_dir, **params) -> DataFrame`` that
reads the tables it needs from ``tables_dir`` (one Parquet file or folder per
table, named after it). Where a job's result can be stated in SQL, a constant
``*_SQL`` beside it gives that statement for DuckDB over the same tables; the
test suite compares the two.
"""
