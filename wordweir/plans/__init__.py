"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

The queries configure operators and jobs with specific consumer groups, topics and timestamps. Any output is written
to a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, the adjacent
``<QUERY>_SQL`` constant holds its DuckDB equivalent, and the tests compare the two results.
"""
