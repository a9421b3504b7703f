"""Business rules implemented as DataFrame plans.

Each module ends with its named queries: functions that take ``(spark, data_dir)`` and run a plan
over the landed tables in ``data_dir``. A sibling ``*_sql`` module provides equivalent DuckDB SQL,
which the tests use as an independent reference implementation.
"""
