"""Build graph edges between strings that differ by one inserted, deleted or replaced code point."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanbook.operators.skew import ensure_parallelism
from spanbook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The base of a polynomial hash modulo 2**64. Any large odd number would do.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
# Each code point expands to several numbers, so slice batches to limit memory on long strings.
_HASH_BATCH_SIZE = 256


def build_single_edit_edges(df: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all single-edit pairs.

    ``df`` must have distinct values in the ``text`` column and is read twice. Strings that are
    equal after deleting the same position are all one edit apart, so each is linked to just one
    representative, or to the deletion variant if it is in the input. The edge count therefore
    scales with the number of strings rather than the number of pairs.
    """
    df = ensure_parallelism(df, "text").withColumn("id", F.xxhash64("text"))

    # Most deletion variants are unique, so filter them out by hash before building any strings.
    hash_window = Window.partitionBy("rest_hash")
    shared_hashes = (
        df.mapInArrow(_hash_batches, "id bigint, place int, rest_hash bigint")
        .withColumn(
            "is_shared", F.min("id").over(hash_window) < F.max("id").over(hash_window)
        )
        .filter("is_shared")
    )
    position = F.col("place")
    deletion_variant = F.when(position == 0, F.col("text")).otherwise(
        F.overlay("text", F.lit(""), position, 1)
    )
    existing_variant = F.max(F.when(position == 0, F.col("text"))).over(
        Window.partitionBy("rest")
    )
    representative = F.min("text").over(Window.partitionBy("rest", "place"))
    # Force a sort-merge join: Spark sizes the hashes from their input and might broadcast them.
    return (
        df.join(shared_hashes.hint("merge"), "id")
        .withColumn("rest", deletion_variant)
        .select(
            F.col("text").alias("a"),
            F.coalesce(existing_variant, representative).alias("b"),
        )
        .filter(F.col("a") != F.col("b"))
    )


def _hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _HASH_BATCH_SIZE):
            yield _compute_deletion_hashes(batch.slice(offset, _HASH_BATCH_SIZE))


def _compute_deletion_hashes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Hash each string's single-deletion variants. ``place`` is the deleted position, 0 for none.

    Prefix sums give each hash in constant time, so the cost is linear in the string length.
    """
    # A leading NUL represents position 0 and contributes nothing to the sums.
    texts = [f"\0{text}" for text in batch["text"].to_pylist()]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, texts), np.int64)
    ends = np.repeat(np.cumsum(lengths), lengths)
    starts = ends - np.repeat(lengths, lengths)
    positions = np.arange(len(code_points)) - starts

    terms = code_points * np.cumprod(np.full(lengths.max(), _BASE))[positions]
    prefix_sums = np.cumsum(terms)
    prefix_hashes = prefix_sums - terms - prefix_sums[starts]
    suffix_hashes = prefix_sums[ends - 1] - prefix_sums
    hashes = np.where(
        positions == 0, suffix_hashes, prefix_hashes + suffix_hashes * _BASE_INVERSE
    )
    return pa.record_batch(
        {
            "id": np.repeat(batch["id"].to_numpy(), lengths),
            "place": positions.astype(np.int32),
            "rest_hash": hashes.view(np.int64),
        }
    )
