"""Predefined queries. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

Queries that depend on dates or groups accept an optional ``Scope``. Queries that write output
use a new folder under ``spark.checkpoint.dir`` and return the data read back from it. Each module
has a companion ``_sql`` module with reference implementations in DuckDB SQL for the tests.
"""
