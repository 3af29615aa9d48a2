"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that write tables use a temporary warehouse under ``spark.checkpoint.dir`` and never
write to the data directory. To persist the tables, call the functions in ``swellframe.jobs`` with
your own warehouse. Queries expressible in plain SQL have a reference implementation in ``sql/``.
"""
