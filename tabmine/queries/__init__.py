"""Predefined analytical queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries only apply the library's operators, models
and jobs to specific tables and columns, so they also serve as usage examples. Where a query can be expressed in
plain SQL, a sibling ``*_sql`` module provides a DuckDB reference implementation, and the tests compare the results.
"""
