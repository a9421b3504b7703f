"""Skew-tolerant ordered window functions for groups of any size.

A standard window sends each group to one task. Here, hot keys are first range-partitioned into
chunks using sampled boundaries. The window runs within each chunk, and values carried across chunks
come from a summary with one row per chunk. Without hot keys, a standard window is used.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spanbook.operators.skew import MIN_HOT_ROWS, SAMPLED_ROWS_PER_SALT, find_hot_keys
from spanbook.sources.scratch import materialise


@dataclass(frozen=True)
class _Neighbours:
    """Window frames over the preceding and following rows, each ending at the nearest row."""

    before: WindowSpec
    after: WindowSpec

    @classmethod
    def within(cls, key: Sequence[str], order: Sequence[str]) -> "_Neighbours":
        window = Window.partitionBy(*key).rowsBetween(Window.unboundedPreceding, -1)
        return cls(window.orderBy(*order), window.orderBy(*map(F.desc, order)))


@dataclass(frozen=True)
class Previous:
    """The nearest non-null ``value`` before the current row."""

    value: Column

    def scan(self, value: Column, frames: _Neighbours) -> Column:
        """Evaluate the window function over neighbouring rows or chunk summaries."""
        return F.last(value, ignorenulls=True).over(frames.before)

    def summarise(self, sort_key: Column) -> Column:
        """Aggregate a chunk into the value carried to other chunks."""
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def combine(self, local_value: Column, carried_value: Column) -> Column:
        """Combine the chunk-local result with the value carried from other chunks."""
        return F.coalesce(local_value, carried_value)


class Next(Previous):
    """The nearest non-null ``value`` after the current row."""

    def scan(self, value: Column, frames: _Neighbours) -> Column:
        return F.last(value, ignorenulls=True).over(frames.after)

    def summarise(self, sort_key: Column) -> Column:
        return F.min_by(self.value, F.when(self.value.isNotNull(), sort_key))


@dataclass(frozen=True)
class SumBefore:
    """The sum of ``value`` over all preceding rows; 0 for the first row."""

    value: Column

    def scan(self, value: Column, frames: _Neighbours) -> Column:
        return F.coalesce(F.sum(value).over(frames.before), F.lit(0))

    def summarise(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def combine(self, local_value: Column, carried_value: Column) -> Column:
        return local_value + F.coalesce(carried_value, F.lit(0))


class Sequences:
    """A skew-tolerant window partitioned by ``key`` and sorted by ``order``, ascending.

    ``reference_df`` is sampled to choose chunk boundaries. It needs the key and order columns,
    distributed roughly as in the rows to be scanned, and should be cheap to read.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        min_hot_rows: int = MIN_HOT_ROWS,
        min_chunk: int = 1,
    ) -> None:
        self.key, self.order = list(key), list(order)
        self.hot = find_hot_keys(reference_df, key, min_hot_rows, min_chunk)
        # Null struct fields compare as equal, so wrapping the key makes joins on it null-safe.
        self._whole_key = F.struct(self.key).alias("_key")
        self._cuts = materialise(self._sample_cuts(reference_df)) if self.hot else None

    def with_chunk(self, df: DataFrame, chunk_col: str) -> DataFrame:
        """Add a chunk index: the number of boundaries at or before the row, or 0 for non-hot keys."""
        if not self.hot:
            return df.withColumn(chunk_col, F.lit(0))
        return self._chunked(df).select(*df.columns, F.col("_chunk").alias(chunk_col))

    def scan(
        self, df: DataFrame, **window_funcs: Previous | Next | SumBefore
    ) -> DataFrame:
        """Add one column per named window function, evaluated over each key's ordered rows."""
        if not self.hot:
            return df.withColumns(self._scanned(window_funcs, self.key))
        chunked_df = materialise(self._chunked(df).drop("_key")).select(
            "*", self._whole_key
        )
        local_df = chunked_df.withColumns(
            self._scanned(window_funcs, ["_chunk", *self.key])
        )
        result_exprs = [
            func.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, func in window_funcs.items()
        ]
        # Safe to broadcast, like the boundaries: the chunk count is bounded for any table size.
        carried_df = F.broadcast(self._carried(chunked_df, window_funcs))
        return local_df.join(carried_df, ["_key", "_chunk"], "left").select(
            *df.columns, *result_exprs
        )

    def _chunked(self, df: DataFrame) -> DataFrame:
        df = (
            df.select("*", self._whole_key, F.struct(self.order).alias("_place"))
            .join(F.broadcast(self._cuts), "_key", "left")
            .withColumns({"_is_cut": F.isnotnull("_cuts"), "_chunk": F.lit(0)})
        )
        # Unroll the binary search into one projection per step so that Spark can use codegen.
        chunk = F.col("_chunk")
        for bit in reversed(range(max(self.hot.pieces.values()).bit_length())):
            reached_boundary = F.get("_cuts", chunk + (2**bit - 1)) <= F.col("_place")
            df = df.withColumn(
                "_chunk", chunk + F.when(reached_boundary, 2**bit).otherwise(0)
            )
        return df.drop("_cuts", "_place")

    def _scanned(
        self, window_funcs: dict, partition_cols: Sequence[str]
    ) -> dict[str, Column]:
        frames = _Neighbours.within(partition_cols, self.order)
        return {
            name: func.scan(func.value, frames) for name, func in window_funcs.items()
        }

    def _carried(self, chunked_df: DataFrame, window_funcs: dict) -> DataFrame:
        """Return one row per chunk of each hot key, with the values carried from other chunks."""
        has_value = reduce(
            operator.or_, [func.value.isNotNull() for func in window_funcs.values()]
        )
        sort_key = F.struct(self.order)
        summaries = (
            chunked_df.filter(F.col("_is_cut") & has_value)
            .groupBy("_key", "_chunk")
            .agg(
                *[
                    func.summarise(sort_key).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
        )
        chunk_indices = F.explode(F.sequence(F.lit(0), F.size("_cuts")))
        chunks = self._cuts.select("_key", chunk_indices.alias("_chunk"))
        frames = _Neighbours.within(["_key"], ["_chunk"])
        carried_exprs = [
            func.scan(F.col(name), frames).alias(f"_carried_{name}")
            for name, func in window_funcs.items()
        ]
        return chunks.join(summaries, chunks.columns, "left").select(
            *chunks.columns, *carried_exprs
        )

    def _sample_cuts(self, reference_df: DataFrame) -> DataFrame:
        """Sample the sorted chunk boundaries (``_cuts``) for each hot key.

        Each key's split count caps its boundaries, so the result is small enough to broadcast.
        """
        rank = F.row_number().over(Window.partitionBy(*self.key).orderBy(*self.order))
        boundary_idx = F.col("_rank") / SAMPLED_ROWS_PER_SALT
        return (
            reference_df.sample(self.hot.sample_fraction, seed=0)
            .filter(self.hot.holds_row())
            .withColumn("_rank", rank)
            .filter(
                (boundary_idx == F.floor(boundary_idx))
                & (boundary_idx <= self.hot.pieces_of_row())
            )
            .groupBy(self._whole_key)
            .agg(F.sort_array(F.collect_list(F.struct(self.order))).alias("_cuts"))
        )
