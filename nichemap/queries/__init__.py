"""Predefined queries over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. A query that wraps a job runs it
in a new scratch folder and returns its output. The ``*_sql`` modules contain equivalent DuckDB
SQL, which the tests use as reference implementations.
"""
