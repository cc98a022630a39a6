"""Predefined queries over a directory of passenger tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that persist output write to
a new directory under `spark.checkpoint.dir` unless given an `output_dir`. Where a query has a
DuckDB equivalent, it is defined in an adjacent `*_SQL` constant, and the tests compare the results.
"""
