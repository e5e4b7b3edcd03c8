"""Predefined queries over a data directory.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that publish files take an ``output``
directory, defaulting to a new one under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, the sibling
``<topic>_sql`` module holds the equivalent DuckDB statement, and the tests compare the two results.
"""
