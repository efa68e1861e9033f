"""Predefined queries that run each job against a directory of input tables.

Each query takes `(spark, data_dir)` and returns a DataFrame with dates as yyyy-MM-dd strings. Jobs
that write tables use a fresh scratch warehouse and return the rows read back from it.

Most queries have a matching `_SQL` constant: an independent reference implementation in plain
DuckDB SQL over the input tables. The tests compare the two.
"""
