"""Predefined queries over a directory of telemetry tables.

Each query is a function that takes ``(spark, folder)`` and returns a DataFrame. Queries that run a
job write its tables and checkpoints to a new directory under ``spark.checkpoint.dir``, then read
the output back. Each module has a companion ``<name>_sql`` module with equivalent DuckDB SQL, used
as an independent reference implementation in tests.
"""
