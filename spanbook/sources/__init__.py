"""Data sources and sinks: Parquet, workbooks, CSV, JDBC and HTTP."""
