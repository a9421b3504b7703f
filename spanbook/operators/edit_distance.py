"""Exact similarity join for strings within a Levenshtein distance of two.

An edit inserts, deletes or replaces one code point. If a string is split into segments, two edits
affect at most two of them. Matching strings therefore share a *signature*: the hash of all but two
segments, which is used as the blocking key.

When many targets share a signature, as with numbered mailboxes in one domain, the bucket is refined
instead of compared in full. Its targets can differ from a probe only in the two excluded segments,
so the search is repeated on those, which are a third as long. Hashes only generate candidates;
matches are verified against the actual strings.

Most candidate pairs are false positives. Each string's id embeds a character parity sketch that
rules out nearly all of them, so they are filtered at the join, before the next shuffle.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanbook.operators.barrier import with_pushdown_barrier
from spanbook.operators.skew import (
    HotKeys,
    Lookup,
    ensure_parallelism,
    find_hot_keys,
    find_hot_keys_after_explode,
    salted_join,
)
from spanbook.sources.scratch import materialise

MAX_DISTANCE = 2
NUM_SEGMENTS = 6
# Buckets with more targets than this are refined instead of compared pairwise.
MAX_BUCKET_SIZE = 128
_SKETCH_BITS = 32


def find_fuzzy_matches(
    probes: DataFrame, targets: DataFrame, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Join each ``probe`` string to all ``targets`` rows within two edits, adding ``distance``.

    Both inputs must have distinct values in the ``text`` column and are read several times. A
    match found both before and after a bucket refinement is returned twice.
    """
    text_id = _text_id()
    pairs = _candidates(
        _init_signatures(probes), _init_signatures(targets), max_bucket_size
    )
    hot_keys = find_hot_keys(pairs, ["target_id"])
    pairs = pairs.join(
        probes.select(text_id.alias("id"), F.col("text").alias("probe")), "id"
    )
    targets_with_id = targets.withColumn("target_id", text_id)
    pairs = salted_join(pairs, targets_with_id, ["target_id"], "inner", hot_keys)
    distance = F.levenshtein("probe", "text", MAX_DISTANCE).alias("distance")
    scored_pairs = with_pushdown_barrier(
        pairs.select("probe", *targets.columns, distance), "distance"
    )
    return scored_pairs.filter(F.col("distance") >= 0)


def _candidates(
    probes: DataFrame, targets: DataFrame, max_bucket_size: int | None
) -> DataFrame:
    """Return candidate pairs of probe ``id`` and ``target_id`` that share a signature."""
    expand_probes = partial(_expand_signatures, growths=[-1, 0, 1])
    expand_targets = partial(_expand_signatures, growths=[0])
    candidate_dfs = []
    while True:
        probe_signatures = expand_probes(probes)
        target_signatures = expand_targets(targets)
        hot_keys = find_hot_keys_after_explode(expand_probes, probes, ["signature"])
        # Force a sort-merge join: Spark underestimates exploded data and might broadcast it.
        buckets = _build_buckets(target_signatures, max_bucket_size).hint("merge")
        oversized_signature = F.when(F.isnull("target_id"), F.col("signature")).alias(
            "signature"
        )
        matches = salted_join(
            probe_signatures.drop("rest"), buckets, ["signature"], "inner", hot_keys
        )
        matches = matches.filter(
            F.isnull("target_id")
            | _passes_sketch_filter(F.col("id"), F.col("target_id"))
        )
        matches = materialise(
            matches.select("id", "target_id", oversized_signature).distinct()
        )
        candidate_dfs.append(matches.select("id", "target_id").dropna())

        oversized_buckets = Lookup(
            materialise(matches.select("signature").dropna().distinct())
        )
        if oversized_buckets.is_empty:
            return reduce(DataFrame.union, candidate_dfs)
        probes = _filter_to_oversized_buckets(
            oversized_buckets, probe_signatures, hot_keys
        )
        targets = _filter_to_oversized_buckets(
            oversized_buckets,
            target_signatures,
            find_hot_keys_after_explode(expand_targets, targets, ["signature"]),
        )
        if targets.filter(F.length("rest") > MAX_DISTANCE).isEmpty():
            # The strings cannot be split further, so the alphabet size now bounds each bucket.
            max_bucket_size = None


def _text_id() -> Column:
    """Pack a hash of ``text`` (high bits) with the count parity per code point class (low bits)."""
    bit_mask_sql = f"shiftleft(1L, pmod(ascii(letter), {_SKETCH_BITS}))"
    sketch = F.expr(
        f"aggregate(split(text, ''), 0L, (bits, letter) -> bits ^ {bit_mask_sql})"
    )
    return F.shiftleft(F.xxhash64("text"), _SKETCH_BITS).bitwiseOR(
        F.coalesce(sketch, F.lit(0))
    )


def _passes_sketch_filter(left_id: Column, right_id: Column) -> Column:
    """Check the sketches' Hamming distance. An edit flips at most two bits, so no match is lost."""
    differing_bits = left_id.bitwiseXOR(right_id).bitwiseAND((1 << _SKETCH_BITS) - 1)
    return F.bit_count(differing_bits) <= 2 * MAX_DISTANCE


def _init_signatures(texts: DataFrame) -> DataFrame:
    return texts.select(
        _text_id().alias("id"), F.lit(0).alias("signature"), F.col("text").alias("rest")
    )


def _expand_signatures(texts: DataFrame, growths: Sequence[int]) -> DataFrame:
    """Emit a row for each way to exclude two segments of ``rest``, which become the new ``rest``.

    A probe is segmented to align with its possible targets, assuming each excluded segment changed
    length by one of ``growths``. Two edits in one segment can be treated as one edit in that
    segment and one in an adjacent segment.
    """
    length = F.col("length")
    num_segments = F.greatest(F.least(length, F.lit(NUM_SEGMENTS)), F.lit(2))
    first, second = F.col("first"), F.col("second")
    total_growth = F.col("first_growth") + F.col("second_growth")

    def segment_offset(segment: Column) -> Column:
        return F.floor(segment.cast("bigint") * length / num_segments).cast("int")

    boundaries = {
        "first_from": segment_offset(first),
        "first_to": segment_offset(first + 1) + F.col("first_growth"),
        "second_from": segment_offset(second) + F.col("first_growth"),
        "second_to": segment_offset(second + 1) + total_growth,
    }
    ranges = pairwise([F.lit(0), *map(F.col, boundaries), length + total_growth])
    parts = [F.substring("rest", start + 1, end - start) for start, end in ranges]
    signature = F.xxhash64("signature", length, first, second, *parts[0::2])
    return (
        ensure_parallelism(texts, "id")
        .withColumn("first_growth", F.explode(F.lit(growths)))
        .withColumn("second_growth", F.explode(F.lit(growths)))
        .withColumn("length", F.length("rest") - total_growth)
        .withColumn("first", F.explode(F.sequence(F.lit(0), num_segments - 2)))
        .withColumn("second", F.explode(F.sequence(first + 1, num_segments - 1)))
        .withColumns(boundaries)
        .select(
            "id", signature.alias("signature"), F.concat(*parts[1::2]).alias("rest")
        )
    )


def _build_buckets(
    target_signatures: DataFrame, max_bucket_size: int | None
) -> DataFrame:
    """Return each signature's ``target_id`` values, or one null if over ``max_bucket_size``."""
    targets = target_signatures.select("signature", F.col("id").alias("target_id"))
    if max_bucket_size is None:
        return targets
    bucket_window = Window.partitionBy("signature").orderBy("target_id")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Spark pushes the rank limit below the shuffle, so no task receives a huge bucket in full.
    return (
        targets.withColumn("rank", F.row_number().over(bucket_window))
        .filter(F.col("rank") <= max_bucket_size + 1)
        .withColumn("fits", F.count("*").over(full_bucket_window) <= max_bucket_size)
        .filter(F.col("fits") | (F.col("rank") == 1))
        .select(
            "signature", F.when(F.col("fits"), F.col("target_id")).alias("target_id")
        )
    )


def _filter_to_oversized_buckets(
    oversized_buckets: Lookup, signatures: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    keys_to_salt = None if oversized_buckets.is_small else hot_keys
    filtered_df = salted_join(
        signatures, oversized_buckets.table, ["signature"], "left_semi", keys_to_salt
    )
    return materialise(filtered_df.distinct())
