"""Predefined jobs that run on a directory of input tables.

Each job is a function `(spark, tables_dir)` that returns a DataFrame. Jobs that also write files, tables or models
accept an `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. `sql/` contains an equivalent
SQL query for each job that can be expressed in SQL; the tests compare the two results.
"""
