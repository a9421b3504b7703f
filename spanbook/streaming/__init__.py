"""Structured Streaming jobs that maintain tables with exactly-once semantics across restarts.

Each named query processes all available data in a landed table and returns its output table.
With ``target``, the table is stored at that path and later runs resume from the checkpoint.
With ``every``, a trigger interval such as ``"1 minute"``, the query runs until it is stopped.
"""
