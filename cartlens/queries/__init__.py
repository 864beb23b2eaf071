"""Predefined queries over a directory of shop tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The ``*_sql`` modules define equivalent DuckDB reference queries, which the tests use to verify the results.
"""
