"""Batch jobs that modify tables. Each job applies its plan atomically.

The named queries in this package take ``(spark, data_dir)``, run a job on a working copy in shared
scratch storage and return the resulting table. The landed tables are never modified.
"""
