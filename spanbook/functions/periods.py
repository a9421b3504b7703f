"""Expressions over the ``period_start`` and ``period_end`` columns. Both bounds are inclusive."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_period() -> Column:
    """Check that both dates are non-null and the start is before the end. Never returns null."""
    return F.coalesce(F.col("period_start") < F.col("period_end"), F.lit(False))


def overlaps_or_touches(other_start_col: str, other_end_col: str) -> Column:
    """Check whether the two periods overlap, including on a shared boundary date."""
    return (F.col("period_start") <= F.col(other_end_col)) & (
        F.col(other_start_col) <= F.col("period_end")
    )


def covers(other_start_col: str, other_end_col: str) -> Column:
    """Check whether this period fully contains the other, allowing equal bounds."""
    return (F.col("period_start") <= F.col(other_start_col)) & (
        F.col(other_end_col) <= F.col("period_end")
    )


def length_in_days() -> Column:
    """Return the number of days in the period."""
    return F.datediff("period_end", "period_start") + 1


def period_key() -> Column:
    """Format the period as a string key, such as ``2024-03-01|2025-02-28``."""
    return F.concat_ws("|", "period_start", "period_end")


def truncate_to_month(date_col: str) -> Column:
    """Truncate a date or ``timestamp_ntz`` column to the first day of the month."""
    return F.trunc(F.col(date_col).cast("date"), "month")
