"""Parse spreadsheet text into typed values. Invalid cells become null, with or without ANSI mode.

Each value is validated against a regex before Spark casts it. The cast alone is too permissive:
it would parse the spreadsheet date serial ``45352`` as a year.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A\s*+(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?s:[ T].*+)?)?)?\s*+\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?0*\d{1,10}+(?:\.\d*+)?\s*+\z"
_BOOLEAN_PATTERN = r"(?i)\A\s*+(?:1|0|true|false|t|f|yes|no|y|n)\s*+\z"


def date_cell(cell: Column) -> Column:
    """Parse a year-month-day date, ignoring any time. A missing month or day defaults to 1."""
    return F.when(cell.rlike(_DATE_PATTERN), F.try_to_date(cell))


def count_cell(cell: Column) -> Column:
    """Parse a decimal number and truncate it to a 32-bit integer, returning null on overflow."""
    return F.when(
        cell.rlike(_NUMBER_PATTERN), F.substring_index(cell, ".", 1).try_cast("int")
    )


def flag_cell(cell: Column) -> Column:
    """Parse a case-insensitive boolean: 1, t, true, y, yes or 0, f, false, n, no."""
    return F.when(cell.rlike(_BOOLEAN_PATTERN), cell.try_cast("boolean"))
