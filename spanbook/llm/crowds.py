"""Partition skewed groups of the MinHash join that are too large for a single task.

A member is a row of ``group``, ``row_key``, ``n_shingles``, ``centrality`` and its current
``component``. Three steps keep the work near linear without losing any edge that could merge two
components.

* A skewed group is split into blocks, and its hub (the most central member) is replicated to each.
  This merges most of a large set of near duplicates into one component. Members outside the
  group's largest component are considered unmerged ("strays").
* A shingle that occurs in only one component cannot link it to another. Counting the remaining
  shingles gives each member's ``reach``, the size of the largest set it could match. Pages with
  unique text that only share long boilerplate cannot match anything and are never compared.
* The remaining unmerged members are compared with all their candidates, in tiles of two blocks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanbook.llm.arrays import slice_batches_by_size, lengths_to_offsets
from spanbook.llm.documents import ROW_KEY_SCHEMA
from spanbook.llm.minhash import SimilarityConfig
from spanbook.operators.skew import Lookup
from spanbook.sources.scratch import materialise

# A document with more shingles than this occupies multiple slots in a block.
_SHINGLES_PER_SLOT = 1024
_SLICE_BYTES = 2 << 20
# A member's kind is a two-bit mask. Any new edge has an unmerged endpoint, and its smaller endpoint
# can match sets of its own size, so a pair is only compared if their kinds together set both bits.
_STRAY, _REACHES_OWN_SIZE = 1, 2
_N_KINDS = 4


def find_skewed_groups(members: DataFrame, block_docs: int) -> Lookup:
    """Return each ``group`` that spans multiple blocks, with its ``n_blocks`` and ``hub``."""
    sizes = members.groupBy("group").agg(
        _count_blocks(block_docs),
        F.max(F.struct("centrality", "row_key"))["row_key"].alias("hub"),
    )
    return Lookup(materialise(sizes.filter("n_blocks > 1")))


def assign_blocks_with_hubs(members: DataFrame, skewed_groups: Lookup) -> DataFrame:
    """Assign each member a ``block`` in its group, replicating each hub to all the group's blocks."""
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    hub_blocks = F.when(
        F.col("row_key") == F.col("hub"), F.sequence(F.lit(0), n_blocks - 1)
    )
    blocks = F.coalesce(hub_blocks, F.array(_hash_to_block(n_blocks)))
    return skewed_groups.join(members, ["group"], "left").withColumn(
        "block", F.explode(blocks)
    )


def count_unmerged_members(members: DataFrame) -> DataFrame:
    """Count the unmerged members (``n_strays``) of each ``group`` with multiple components."""
    return materialise(
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg((F.sum("count") - F.max("count")).alias("n_strays"))
        .filter("n_strays > 0")
    )


def max_match_size(n_shared: str, similarity: SimilarityConfig) -> Column:
    """Return the size of the largest set a member could match with ``n_shared`` shared shingles."""
    return F.expr(
        f"{n_shared} * {100 + similarity.percent} DIV {similarity.percent} - n_shingles"
    )


def with_max_match_size(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each member's ``reach`` and recompute its ``centrality`` from the full shingle sets.

    ``texts`` must have one row of ``row_key`` and ``text`` per member. Members that share no
    shingle with another component are dropped.
    """

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
            sets = list(similarity.hashed_sets(batch["text"]))
            offsets = lengths_to_offsets(np.array([len(shingles) for shingles in sets]))
            shingle_lists = pa.ListArray.from_arrays(
                offsets, np.concatenate(sets).view(np.int64)
            )
            yield batch.select(["row_key", "component"]).append_column(
                "shingles", shingle_lists
            )

    docs = Lookup(materialise(members.select("row_key", "component").distinct()))
    shingle_sets = materialise(
        docs.join(texts.select("row_key", "text"), ["row_key"], "inner").mapInArrow(
            compute_shingles, f"{ROW_KEY_SCHEMA}, component long, shingles array<long>"
        )
    )
    exploded = shingle_sets.select(
        "row_key.*", "component", F.explode("shingles").alias("shingle")
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    doc_freqs = exploded.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), is_shared
    )
    shared_shingles = Lookup(
        materialise(doc_freqs.filter("is_shared").drop("is_shared"))
    )
    # Hint a sort-merge join: Spark estimates exploded rows at their input size and may broadcast.
    overlaps = (
        shared_shingles.join(exploded.hint("merge"), ["shingle"], "inner")
        .groupBy("doc_id", "text_hash")
        .agg(F.count("*").alias("n_shared"), F.sum("n_holders").alias("weight"))
        .select(F.struct("doc_id", "text_hash").alias("row_key"), "n_shared", "weight")
    )
    return (
        members.join(overlaps, "row_key")
        .withColumn("reach", max_match_size("n_shared", similarity))
        .withColumn("centrality", F.col("weight") / F.sqrt("n_shingles"))
        .drop("n_shared", "weight")
    )


def filter_merge_candidates(members: DataFrame, block_docs: int) -> DataFrame:
    """Keep the members whose ``reach`` allows a match in another component."""
    with_partners = _with_partners(materialise(members), block_docs)
    return materialise(
        with_partners.filter(F.size("partners") > 0).select(members.columns)
    )


def stray_tiles(members: DataFrame, block_docs: int) -> DataFrame:
    """Assign members to tiles (``low``, ``high``) pairing unmerged members with all candidates."""

    def get_block_ids(stats: Column) -> Column:
        return F.sequence(
            stats["kind"], stats["n_blocks"] * _N_KINDS - 1, F.lit(_N_KINDS)
        )

    own_stats = F.filter("kinds", lambda stats: stats["kind"] == F.col("kind"))[0]
    return (
        _with_partners(members, block_docs)
        .withColumn(
            "block", _hash_to_block(own_stats["n_blocks"]) * _N_KINDS + F.col("kind")
        )
        .withColumn(
            "partner", F.explode(F.flatten(F.transform("partners", get_block_ids)))
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(*members.columns, "block", "low", "high")
    )


def _with_partners(members: DataFrame, block_docs: int) -> DataFrame:
    """Add each member's ``kind``, its group's ``kinds``, and those it can match (``partners``)."""
    size = F.col("n_shingles")
    reach = F.col("reach")
    kind = F.col("kind")

    def can_match(stats: Column) -> Column:
        sizes_compatible = (stats["min_size"] <= reach) & (size <= stats["max_reach"])
        return sizes_compatible & (
            stats["kind"].bitwiseOR(kind) == _STRAY | _REACHES_OWN_SIZE
        )

    largest_components = (
        members.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    )
    is_unmerged = F.col("component") != F.col("largest")
    kind_bits = _STRAY * is_unmerged.cast("long") + _REACHES_OWN_SIZE * (
        reach >= size
    ).cast("long")
    members = Lookup(materialise(largest_components)).join(members, ["group"], "inner")
    members = members.withColumn("kind", kind_bits)
    kind_stats = (
        members.groupBy("group", "kind")
        .agg(
            _count_blocks(block_docs),
            F.min(size).alias("min_size"),
            F.max(reach).alias("max_reach"),
        )
        .groupBy("group")
        .agg(
            F.collect_list(F.struct("kind", "n_blocks", "min_size", "max_reach")).alias(
                "kinds"
            )
        )
    )
    with_stats = Lookup(materialise(kind_stats)).join(members, ["group"], "inner")
    return with_stats.withColumn("partners", F.filter("kinds", can_match))


def _count_blocks(block_docs: int) -> Column:
    n_slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT))
    return F.least(F.ceil(n_slots / block_docs), F.count("*")).alias("n_blocks")


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "row_key"), n_blocks)
