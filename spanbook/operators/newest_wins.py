"""Resolve each person's overlapping periods in favour of the most recent.

Whether a period is kept depends on all newer ones, so a person's periods must be processed in
order. A first pass resolves the most recent periods, which fully covers nearly every person. The
selected periods then eliminate most of the rest in parallel. The remainder is grouped into disjoint
islands (gaps and islands), each resolved in one sorted pass however long its chain of overlaps is.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.runtime import register_pickle_by_value
from spanbook.schemas import DATE_COLUMNS
from spanbook.sources.scratch import materialise

register_pickle_by_value(__name__)

# Spark applies rank limits of up to 1,000 before the shuffle, which avoids skew from hot keys.
FIRST_PASS_SIZE = 250


def resolve_overlaps_by_recency(
    periods: DataFrame,
    person_col: str,
    recency_cols: Sequence[str],
    first_pass_size: int = FIRST_PASS_SIZE,
) -> DataFrame:
    """Add ``kept``, true if a period overlaps no kept period that is newer by ``recency_cols``.

    ``periods`` must be distinct and valid, and is read several times.
    """
    newest_first = [F.desc(name) for name in recency_cols]
    rank = F.row_number().over(Window.partitionBy(person_col).orderBy(*newest_first))
    first_pass_df = materialise(
        periods.withColumn("rank", rank)
        .filter(F.col("rank") <= first_pass_size)
        .groupBy(person_col)
        .agg(
            _greedy_select_disjoint(
                F.sort_array(F.collect_list(F.struct("rank", *DATE_COLUMNS)))
            ).alias("winners"),
            (F.count("*") == first_pass_size).alias("has_more"),
        )
    )
    hot_keys = find_hot_keys(periods, [person_col])
    unresolved_df = salted_join(
        periods, first_pass_df.filter("has_more"), [person_col], "inner", hot_keys
    )
    candidates = unresolved_df.filter(
        ~_overlaps_any(F.struct(*DATE_COLUMNS), F.col("winners"))
    ).select(periods.columns)
    islands = _with_island(
        materialise(_prune_dominated_periods(candidates, person_col, newest_first)),
        person_col,
    )
    sorted_islands = islands.repartition("island").sortWithinPartitions(
        "island", *newest_first
    )

    period_key = [person_col, *DATE_COLUMNS]
    first_pass_periods = first_pass_df.select(person_col, F.inline("winners")).select(
        period_key
    )
    selected_periods = first_pass_periods.union(
        sorted_islands.mapInArrow(_resolve_islands, sorted_islands.schema).select(
            period_key
        )
    )
    flagged_df = periods.join(
        selected_periods.withColumn("kept", F.lit(True)), period_key, "left"
    )
    return flagged_df.select(*periods.columns, F.isnotnull("kept").alias("kept"))


def _with_island(periods: DataFrame, person_col: str) -> DataFrame:
    """Add an ``island`` key shared by periods that overlap directly or transitively."""
    start_window = Window.partitionBy(person_col).orderBy("period_start")
    max_prev_end = F.max("last_end").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_key = F.struct(
        person_col, F.count_if("after_gap").over(start_window).alias("number")
    )
    islands_by_start = (
        periods.groupBy(person_col, "period_start")
        .agg(F.max("period_end").alias("last_end"))
        .withColumn("after_gap", F.col("period_start") > max_prev_end)
        .select(person_col, "period_start", island_key.alias("island"))
    )
    return periods.join(islands_by_start, [person_col, "period_start"])


def _resolve_islands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Greedily select non-overlapping periods from each island, in input order.

    Only the current island's selected periods are held in memory. They are disjoint, so there is
    at most one per calendar day.
    """
    current_island, starts, ends = None, [], []
    for batch in batches:
        keep_mask = []
        for island, start, end in zip(
            *(batch[name].to_pylist() for name in ("island", *DATE_COLUMNS))
        ):
            if island != current_island:
                current_island, starts, ends = island, [], []
            insert_idx = bisect_left(ends, start)
            keep_mask.append(insert_idx == len(ends) or end < starts[insert_idx])
            if keep_mask[-1]:
                starts.insert(insert_idx, start)
                ends.insert(insert_idx, end)
        yield batch.filter(keep_mask)


def _greedy_select_disjoint(sorted_periods: Column) -> Column:
    """Select, in array order, each period that overlaps no previously selected period."""

    def append_if_disjoint(acc: Column, period: Column) -> Column:
        return F.when(_overlaps_any(period, acc), acc).otherwise(
            F.concat(acc, F.array(period))
        )

    empty_array = F.array().cast(
        "array<struct<rank:int,period_start:date,period_end:date>>"
    )
    return F.aggregate(sorted_periods, empty_array, append_if_disjoint)


def _overlaps_any(period: Column, others: Column) -> Column:
    def overlaps(other: Column) -> Column:
        return (other.period_start <= period.period_end) & (
            period.period_start <= other.period_end
        )

    return F.exists(others, overlaps)


def _prune_dominated_periods(
    periods: DataFrame, person_col: str, newest_first: Sequence[Column]
) -> DataFrame:
    """Drop periods that contain a newer period with the same start or end.

    These can never be kept: either the inner period is kept, or the period that eliminates it
    also overlaps the outer one. For a hot key, this leaves a few periods per calendar day.
    """

    def running_aggregate(agg_expr: Column, date_col: str) -> Column:
        return agg_expr.over(
            Window.partitionBy(person_col, date_col).orderBy(*newest_first)
        )

    return (
        periods.withColumn(
            "_bound", running_aggregate(F.min("period_end"), "period_start")
        )
        .filter(F.col("period_end") == F.col("_bound"))
        .withColumn("_bound", running_aggregate(F.max("period_start"), "period_end"))
        .filter(F.col("period_start") == F.col("_bound"))
        .drop("_bound")
    )
