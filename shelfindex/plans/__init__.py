"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write output use a new warehouse under ``spark.checkpoint.dir``. To choose the output
location, month or period, call the corresponding job in :mod:`shelfindex.jobs`.
"""
