"""Named queries over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write data also take an `output` path, which defaults to a new path in the shared directory.
Queries that can be expressed in SQL have a matching `_SQL` constant with the DuckDB equivalent, and the tests
check that both return the same result.
"""
