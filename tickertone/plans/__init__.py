"""Predefined jobs that connect sources, operators and sinks.

Every job is a function `(spark, data_dir, settings)` that returns its result as a DataFrame.
`data_dir` holds the input tables. Each job module has a matching `*_sql` module of DuckDB
reference queries, written for clarity rather than scale, that the jobs are tested against.
"""
