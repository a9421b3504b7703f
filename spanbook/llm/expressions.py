"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Slicer = Callable[[Column, Column], Column]


def null_to_empty(column: str | Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column, F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return an array of the leftmost, non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_words(column: str) -> Column:
    """Split text into words on ASCII whitespace. Null input gives an empty array."""
    return extract_matches(null_to_empty(column), WORD_PATTERN)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Inside a higher-order function's lambda, Spark re-evaluates any unbound expression per element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. running sum) with an associative ``combine``.

    The stride doubles at each step, for O(n log n) total work. Appending to an array in
    ``aggregate`` would copy it for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(items), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return bind(values, scan)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def with_slices(text: Column, func: Callable[[Slicer], Column]) -> Column:
    """Call ``func`` with a slicer that returns the code points ``[start, end)`` of ``text``.

    ``substring`` scans a string from the start on every call. In UTF-32, a slice's cost depends
    only on its length. A byte order mark is prepended so that the decoder does not strip one that
    is part of the text.
    """

    def make_slicer(utf32_bytes: Column) -> Slicer:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

        return slice_text

    return bind(
        F.encode(text, "UTF-32"), lambda utf32_bytes: func(make_slicer(utf32_bytes))
    )
