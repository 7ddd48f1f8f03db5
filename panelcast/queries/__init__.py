"""Predefined jobs over the standard tables in `sources.tables`.

Each job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that write files also accept
a `work_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Jobs that can be expressed in SQL are followed by a constant ending in `_SQL`. It is a DuckDB reference
query without any of the job's optimizations, and the tests compare the two results.
"""
