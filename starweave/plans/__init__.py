"""Batch job entry points.

Every job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write output
also accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The companion ``*_sql`` modules contain DuckDB reference queries for the jobs that can be expressed
in SQL. The tests validate job output against these queries.
"""
