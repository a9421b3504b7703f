"""Classify and merge each key's periods without a pairwise self-join.

A single placeholder key can account for a large share of all periods. To handle this skew, each
operator first reduces a key to at most one row per calendar day with a distributed aggregation,
and only then applies an ordered window. The number of calendar days therefore bounds the largest
group in any task. Only keys known not to be hot skip the pre-aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanbook.functions.periods import is_valid_period
from spanbook.operators.skew import HotKeys
from spanbook.schemas import DATE_COLUMNS, Verdict


def classify_periods(
    df: DataFrame,
    person_col: str,
    batch_cols: Sequence[str] = (),
    figures: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate periods per ``batch_cols`` and ``person_col``, and assign each a ``verdict``.

    The verdict is the first of BAD_PERIOD, NO_KEY, CONTAINED, OVERLAP and DUP_YEAR that applies,
    otherwise OK. Duplicates may differ only in the ``figures`` columns. An OK period takes all of
    these from its greatest row, so reruns are deterministic; they are null for rejected periods.
    """
    key_cols = [*batch_cols, person_col]
    detail_cols = [
        name for name in df.columns if name not in (*key_cols, "period_start", *figures)
    ]
    # Each set has one entry per end date, so it is also bounded by the number of calendar days.
    same_start = F.collect_set(F.struct(detail_cols)).alias("_same_start")
    periods = _aggregate_by_start_day(df, key_cols, figures, same_start).select(
        "*", F.inline("_same_start")
    )
    return _classify_all_periods(periods, person_col, key_cols, figures).select(
        *df.columns, "verdict"
    )


def classify_periods_single_shuffle(
    df: DataFrame,
    person_col: str,
    hot_keys: HotKeys,
    batch_cols: Sequence[str] = (),
    figures: Sequence[str] = (),
) -> DataFrame:
    """Return the same result as :func:`classify_periods`, shuffling only hot-key rows twice."""
    key_cols = [*batch_cols, person_col]
    is_hot = hot_keys.holds_row() if hot_keys else F.lit(False)
    detail_cols = [
        name for name in df.columns if name not in (*key_cols, "period_start", *figures)
    ]
    start_day_window = Window.partitionBy(*key_cols, "period_start")
    ordered_window = start_day_window.orderBy(*detail_cols, *figures)
    full_day_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    periods = (
        df.filter(~is_hot)
        .repartition(*key_cols)
        .select(
            "*",
            F.min(F.when(is_valid_period(), F.col("period_end")))
            .over(full_day_window)
            .alias("_first_end"),
            F.max("period_end").over(full_day_window).alias("_last_end"),
            F.lead(F.struct(detail_cols)).over(ordered_window).alias("_next"),
        )
        .filter(~F.struct(detail_cols).eqNullSafe(F.col("_next")))
        .withColumn("_longest", F.struct("period_end", *figures))
    )
    classified_df = _classify_all_periods(
        periods, person_col, key_cols, figures
    ).select(*df.columns, "verdict")
    if not hot_keys:
        return classified_df
    return classified_df.unionByName(
        classify_periods(df.filter(is_hot), person_col, batch_cols, figures)
    )


def _classify_all_periods(
    periods: DataFrame, person_col: str, key_cols: Sequence[str], figures: Sequence[str]
) -> DataFrame:
    initial_verdict = (
        F.when(~is_valid_period(), Verdict.BAD_PERIOD)
        .when(F.col(person_col).isNull(), Verdict.NO_KEY)
        .when(F.col("period_end") < F.col("_last_end"), Verdict.CONTAINED)
    )
    # Salt the rows that already have a verdict into small, separate window partitions.
    salt = F.when(F.col("verdict").isNotNull(), F.hash("period_start"))
    periods = periods.withColumn("verdict", initial_verdict).withColumn("_salt", salt)
    return _classify_longest_periods(periods, [*key_cols, "_salt"], figures)


def find_non_overlapping_periods(
    df: DataFrame,
    person_col: str,
    batch_cols: Sequence[str] = (),
    figures: Sequence[str] = (),
) -> DataFrame:
    """Return the OK and DUP_YEAR periods of :func:`classify_periods` without enumerating the rest.

    Every row of ``df`` must have a non-null ``person_col`` and a valid period.
    """
    key_cols = [*batch_cols, person_col]
    longest_periods = _aggregate_by_start_day(df, key_cols, figures).withColumns(
        {"period_end": F.col("_last_end"), "verdict": F.lit(None)}
    )
    return (
        _classify_longest_periods(longest_periods, key_cols, figures)
        .filter(F.col("verdict").isin(Verdict.OK, Verdict.DUP_YEAR))
        .select(*key_cols, *DATE_COLUMNS, *figures, "verdict")
    )


def _aggregate_by_start_day(
    df: DataFrame, key_cols: Sequence[str], figures: Sequence[str], *aggregates: Column
) -> DataFrame:
    return df.groupBy(*key_cols, "period_start").agg(
        F.min(F.when(is_valid_period(), F.col("period_end"))).alias("_first_end"),
        F.max("period_end").alias("_last_end"),
        F.max(F.struct("period_end", *figures)).alias("_longest"),
        *aggregates,
    )


def _classify_longest_periods(
    periods: DataFrame, key_cols: Sequence[str], figures: Sequence[str]
) -> DataFrame:
    """Fill in the remaining null verdicts, which belong to the longest period per start date.

    In start order, a period is contained if an earlier one ends on or after its end. It overlaps
    if an earlier one ends on or after its start, the next one starts on or before its end, or
    another period has the same start.
    """
    start, end = map(F.col, DATE_COLUMNS)
    # Sorting by year first preserves the row order and lets the second window reuse the sort.
    start_window = Window.partitionBy(*key_cols).orderBy("_year", start)
    max_prev_end = F.max(end).over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    shares_start = F.col("_first_end") < end
    overlaps = (
        (max_prev_end >= start)
        | (F.lead(start).over(start_window) <= end)
        | shares_start
    )
    overlap_verdict = F.when(max_prev_end >= end, Verdict.CONTAINED).when(
        overlaps, Verdict.OVERLAP
    )

    count_in_year = F.count_if(F.isnull("verdict")).over(
        Window.partitionBy(*key_cols, "_year")
    )
    year_verdict = F.when(count_in_year > 1, Verdict.DUP_YEAR).otherwise(Verdict.OK)
    is_ok = F.col("verdict") == Verdict.OK
    return (
        periods.withColumn("_year", F.year(start))
        .withColumn("verdict", F.coalesce("verdict", overlap_verdict))
        .withColumn("verdict", F.coalesce("verdict", year_verdict))
        .withColumns({name: F.when(is_ok, F.col("_longest")[name]) for name in figures})
    )


def merge_spans(
    intervals: DataFrame,
    key_cols: Sequence[str],
    bound_cols: tuple[str, str],
    max_gap: Column,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals into maximal spans, summing the ``totals`` columns.

    An interval is merged into the previous span if it starts at most ``max_gap`` after that span
    ends. Pre-aggregate ``intervals`` to one row per key and calendar step, since each key is
    processed in a single window partition.
    """
    start_col, end_col = bound_cols
    start_window = Window.partitionBy(*key_cols).orderBy(start_col)
    max_prev_end = F.max(end_col).over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("_after_gap", F.col(start_col) > max_prev_end + max_gap)
        .withColumn("_span", F.count_if("_after_gap").over(start_window))
        .groupBy(*key_cols, "_span")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *[F.sum(name).alias(name) for name in totals],
        )
        .drop("_span")
    )


def compute_running_totals(
    deltas: DataFrame, date_col: str, total_cols: Mapping[str, str], step: str = "1 day"
) -> DataFrame:
    """Compute running totals of dated deltas for every calendar step from the first to the last.

    ``total_cols`` maps each output column to the column of ``deltas`` that it accumulates. The
    last date, when everything has ended, is excluded. Deltas are first summed per date with a
    distributed aggregation, so the single-partition window sees at most one row per calendar step.
    """
    date_window = Window.orderBy(date_col)
    deltas_by_date = deltas.groupBy(date_col).agg(
        *[
            F.sum(delta_col).alias(total_col)
            for total_col, delta_col in total_cols.items()
        ]
    )
    date_ranges = deltas_by_date.select(
        date_col,
        F.date_sub(F.lead(date_col).over(date_window), 1).alias("_until"),
        *[
            F.sum(total_col).over(date_window).alias(total_col)
            for total_col in total_cols
        ],
    )
    dates = F.sequence(date_col, "_until", F.expr(f"interval {step}"))
    return date_ranges.select(F.explode(dates).alias(date_col), *total_cols)


def find_contained_periods(
    periods: DataFrame, reference_periods: DataFrame, person_col: str
) -> DataFrame:
    """Return distinct periods with both dates inside one of the person's ``reference_periods``.

    Both sides may be large for one person. A running maximum gives the latest end among the
    reference periods started by each day, so each period needs only one lookup.
    """
    dated_periods = (
        periods.select(person_col, *DATE_COLUMNS)
        .dropna()
        .distinct()
        .withColumn("_day", F.least(*DATE_COLUMNS))
    )
    reference_starts = reference_periods.select(
        person_col, F.col("period_start").alias("_day"), "period_end"
    )
    day_window = Window.partitionBy(person_col).orderBy("_day")
    max_end_by_day = (
        reference_starts.unionByName(
            dated_periods.select(person_col, "_day"), allowMissingColumns=True
        )
        .groupBy(person_col, "_day")
        .agg(F.max("period_end").alias("_reach"))
        .withColumn("_reach", F.max("_reach").over(day_window))
    )
    return (
        dated_periods.join(max_end_by_day, [person_col, "_day"])
        .filter(F.greatest(*DATE_COLUMNS) <= F.col("_reach"))
        .select(person_col, *DATE_COLUMNS)
    )
