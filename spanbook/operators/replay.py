"""Replay many loads at once by applying each person's candidate periods (offers) in order.

A candidate removes the active periods that it contains. It is then accepted and becomes active,
unless it overlaps an active period that it does not fully contain.

Most periods overlap only their own duplicates, so the latest candidate is kept without a replay.
Each person is independent, so one sorted pass replays all remaining periods. A hot key's history
is split into chunks that are replayed in parallel, each from a speculative initial state. A chunk
is confirmed once that state matches the previous confirmed chunk's output; the others are retried.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import reduce
from itertools import chain, count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spanbook.operators.intervals import find_non_overlapping_periods
from spanbook.operators.sequences import Sequences
from spanbook.operators.skew import MIN_HOT_ROWS, find_hot_keys, salted_join
from spanbook.runtime import register_pickle_by_value
from spanbook.schemas import DATE_COLUMNS
from spanbook.sources.scratch import materialise

register_pickle_by_value(__name__)

_ROWS_PER_BATCH = 10_000


def replay_offers(
    active_periods: DataFrame,
    candidates: DataFrame,
    person_col: str,
    order_cols: Sequence[str],
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Replay ``candidates`` onto ``active_periods`` and return one row per period ever accepted.

    The ``order_cols`` values come from the period's last accepted candidate, and ``stands`` is true
    if it is still active at the end. All periods must be valid. ``candidates`` is read several times.
    """
    period_key = [person_col, *DATE_COLUMNS]
    all_periods = candidates.select(period_key).union(active_periods.select(period_key))
    non_overlapping_df = materialise(
        find_non_overlapping_periods(all_periods, person_col).select(period_key)
    )
    conflict_free_df = (
        candidates.groupBy(period_key)
        .agg(F.max(F.struct(*order_cols)).alias("offer"))
        .join(non_overlapping_df, period_key, "left_semi")
        .select(*period_key, "offer.*", F.lit(True).alias("stands"))
    )
    candidates = candidates.select(*period_key, *order_cols)
    conflicting_candidates = materialise(
        salted_join(
            candidates,
            non_overlapping_df,
            period_key,
            "left_anti",
            find_hot_keys(candidates, period_key),
        )
    )
    conflicting_active = (
        active_periods.select(period_key)
        .distinct()
        .join(non_overlapping_df, period_key, "left_anti")
        .join(
            conflicting_candidates.select(person_col).distinct(),
            person_col,
            "left_semi",
        )
    )
    replayed_df = _replay_histories(
        conflicting_active, conflicting_candidates, person_col, order_cols, min_hot_rows
    )
    return conflict_free_df.unionByName(replayed_df)


def _replay_histories(
    active_periods: DataFrame,
    candidates: DataFrame,
    person_col: str,
    order_cols: Sequence[str],
    min_hot_rows: int,
) -> DataFrame:
    # A contained period can be dropped: it never outlasts its container or blocks more candidates.
    active_periods = active_periods.groupBy(person_col, "period_start").agg(
        F.max("period_end").alias("period_end")
    )
    # An incorrect initial state takes many rows to converge, so tiny chunks would only add retries.
    histories = Sequences(
        candidates, [person_col], order_cols, min_hot_rows, min_chunk=min_hot_rows
    )
    candidates = histories.with_chunk(candidates, "chunk").select(
        person_col, "chunk", *DATE_COLUMNS, *order_cols
    )
    is_hot = histories.hot.holds_row() if histories.hot else F.lit(False)

    unchunked_state = active_periods.filter(~is_hot).withColumn("chunk", F.lit(0))
    unchunked_results = _replay_chunks(
        unchunked_state, candidates.filter(~is_hot), person_col, order_cols
    )
    accepted_df = unchunked_results.dropna(subset=order_cols).drop("chunk")
    if not histories.hot:
        return accepted_df
    chunked_results = _replay_chunked_histories(
        active_periods.filter(is_hot), candidates.filter(is_hot), person_col, order_cols
    )
    return accepted_df.unionByName(chunked_results)


def _replay_chunked_histories(
    active_periods: DataFrame,
    candidates: DataFrame,
    person_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    chunk_key = [person_col, "chunk"]
    candidates = materialise(candidates)
    chunks = materialise(candidates.select(chunk_key).distinct())
    speculative_states = _with_periods(chunks, active_periods, [person_col], "entering")
    confirmed_dfs = []
    for attempt in count():
        initial_periods = speculative_states.select(*chunk_key, F.inline("entering"))
        pending_candidates = candidates.join(speculative_states, chunk_key, "left_semi")
        replayed_df = materialise(
            _replay_chunks(initial_periods, pending_candidates, person_col, order_cols)
        )
        chunk_states = _with_periods(
            speculative_states, replayed_df.filter("stands"), chunk_key, "leaving"
        )
        speculative_states = materialise(
            _update_speculative_states(
                chunk_states, person_col, from_confirmed=attempt % 2 == 0
            )
        )
        confirmed_dfs.append(
            replayed_df.join(speculative_states, chunk_key, "left_anti")
        )
        if speculative_states.isEmpty():
            break

    last_chunks = chunks.groupBy(person_col).agg(F.max("chunk").alias("last_chunk"))
    return (
        reduce(DataFrame.unionByName, confirmed_dfs)
        .join(chunks.join(last_chunks, person_col), chunk_key)
        .groupBy(person_col, *DATE_COLUMNS)
        .agg(
            F.max(F.struct(*order_cols)).alias("offer"),
            F.bool_or(F.col("stands") & (F.col("chunk") == F.col("last_chunk"))).alias(
                "stands"
            ),
        )
        .select(person_col, *DATE_COLUMNS, "offer.*", "stands")
        .dropna(subset=order_cols)
    )


def _with_periods(
    df: DataFrame, periods: DataFrame, key_cols: list[str], output_col: str
) -> DataFrame:
    """Add each key's periods as a sorted array. Start dates are unique, which bounds its size."""
    sorted_periods = F.sort_array(F.collect_list(F.struct(*DATE_COLUMNS)))
    periods_by_key = periods.groupBy(*key_cols).agg(sorted_periods.alias(output_col))
    return df.join(periods_by_key, key_cols, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def _update_speculative_states(
    chunk_states: DataFrame, person_col: str, from_confirmed: bool
) -> DataFrame:
    """Return new initial states for each person's chunks from the first state mismatch onward.

    The first of these gets its correct state, so every attempt confirms at least one chunk. For
    the rest, attempts alternate between the last confirmed state, which captures long-lived
    periods, and the previous chunk's final state, which captures short-lived ones.
    """
    chunk_window = Window.partitionBy(person_col).orderBy("chunk")
    previous_state = F.col("handed")
    confirmed_state = F.first(
        F.when(previous_state != F.col("entering"), previous_state), ignorenulls=True
    ).over(chunk_window)
    speculative_state = F.col("true_start") if from_confirmed else previous_state
    return (
        chunk_states.withColumn("handed", F.lag("leaving").over(chunk_window))
        .withColumn("true_start", confirmed_state)
        .dropna(subset="true_start")
        .select(person_col, "chunk", speculative_state.alias("entering"))
    )


def _replay_chunks(
    initial_periods: DataFrame,
    candidates: DataFrame,
    person_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Return each chunk's accepted periods, plus surviving initial ones with null ``order_cols``."""
    events = candidates.unionByName(initial_periods, allowMissingColumns=True)
    schema = events.withColumn("stands", F.lit(True)).schema
    arrow_schema = to_arrow_schema(schema)

    def replay_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*map(_to_list, batch.columns)) for batch in batches
        )
        results = chain.from_iterable(
            _replay_chunk(chunk_key, chunk_rows, len(order_cols))
            for chunk_key, chunk_rows in groupby(rows, itemgetter(0, 1))
        )
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    # Initial periods have null order columns, so they sort before the candidates.
    return (
        events.repartition(person_col, "chunk")
        .sortWithinPartitions(person_col, "chunk", *order_cols, "period_start")
        .mapInArrow(replay_partition, schema)
    )


def _to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list in bulk. Equivalent to ``to_pylist``, but much faster."""
    return column.to_pandas(
        integer_object_nulls=True, timestamp_as_object=True
    ).tolist()


def _replay_chunk(
    chunk_key: tuple, rows: Iterable[tuple], num_order_cols: int
) -> Iterator[tuple]:
    starts: list[date] = []
    ends: list[date] = []
    accepted = {}
    null_order = [None] * num_order_cols
    for _, _, start, end, *order_values in rows:
        if order_values != null_order:
            if _apply_candidate(starts, ends, start, end):
                accepted[start, end] = order_values
        elif not ends or end > ends[-1]:
            starts.append(start)
            ends.append(end)
    active_periods = set(zip(starts, ends))
    for period in sorted(active_periods | accepted.keys()):
        yield *chunk_key, *period, *accepted.get(
            period, null_order
        ), period in active_periods


def _apply_candidate(
    starts: list[date], ends: list[date], start: date, end: date
) -> bool:
    """Apply a candidate to the active periods in place and return whether it was accepted.

    No active period contains another, so both lists are sorted and the periods that the candidate
    contains form a contiguous slice.
    """
    lo = bisect_left(starts, start)
    hi = bisect_right(ends, end)
    overlaps_start = lo > 0 and ends[lo - 1] >= start
    overlaps_end = hi < len(starts) and starts[hi] <= end
    is_accepted = not (overlaps_start or overlaps_end)
    starts[lo:hi] = [start] if is_accepted else []
    ends[lo:hi] = [end] if is_accepted else []
    return is_accepted
