"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries that write tables also accept ``store_dir``. Pass the same directory to resume or rerun a
query; if omitted, a new directory is created under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, the adjacent ``<QUERY_NAME>_SQL`` constant is a simple
reference implementation in DuckDB's dialect. Spark never runs these; tests use them to verify
the query results.
"""
