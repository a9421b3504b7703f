"""Spark jobs for two back-office datasets: leave balances and drink orders."""

__version__ = "0.1.0"
