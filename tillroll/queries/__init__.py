"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Any files a query writes go to a new directory under ``spark.checkpoint.dir``. Where a query can be
expressed in SQL, the sibling ``<name>_sql`` module provides a DuckDB reference implementation, and
the tests compare the two results.
"""
