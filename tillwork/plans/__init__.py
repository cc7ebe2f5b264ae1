"""Batch jobs. Each takes a SparkSession and a table source and returns a DataFrame.

Each ``x_sql`` module holds the DuckDB reference queries that the tests compare module ``x`` against.
"""
