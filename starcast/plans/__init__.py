"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output also take a `work_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Queries that can be expressed in plain SQL are followed by a `*_SQL` constant
in DuckDB's dialect: a minimal reference implementation that the tests compare the query against.
"""
