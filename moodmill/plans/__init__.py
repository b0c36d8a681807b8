"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory holds the tables in ``schemas.INPUT_TABLES`` as ``<name>.parquet``. It is read-only:
queries write to scratch space. The ``sql`` subpackage defines the expected results in SQL.
"""
