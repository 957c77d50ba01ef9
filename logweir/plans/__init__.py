"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
scratch directory and never modify ``data_dir``. Each module has a companion ``<module>_sql`` with
equivalent DuckDB SQL, which the tests use to verify the query results.
"""
