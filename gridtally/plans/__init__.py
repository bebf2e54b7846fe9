"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``. Each ``x_sql`` module holds the DuckDB reference
queries that the tests use to verify the jobs in ``x``.
"""
