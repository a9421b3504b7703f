"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Each representative is indexed by its terms, the (coordinate, value) pairs of its signature. Two
   signatures with enough matching coordinates must share a term in their prefixes (their rarest
   terms), so only those postings are kept. A document with too few shared terms has no prefix.
3. Posting lists that start with the same document are grouped, so a text is shuffled only once per
   group. A task counts collisions within a group, verifies candidates against the full sets and
   returns a spanning forest instead of all pairs.
4. Groups too large for one task are split across tasks by :mod:`spanbook.llm.crowds`, which skips
   only the comparisons that cannot merge two components.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanbook.llm import crowds
from spanbook.llm.arrays import slice_batches_by_size, lengths_to_offsets
from spanbook.llm.collisions import Tile
from spanbook.llm.documents import (
    ROW_KEY_SCHEMA,
    filter_by_verdicts,
    select_keyed_texts,
)
from spanbook.llm.expressions import total
from spanbook.llm.minhash import SimilarityConfig
from spanbook.operators.components import connected_components
from spanbook.operators.skew import Lookup
from spanbook.sources.scratch import materialise_with_cleanup, materialise

BLOCK_DOCS = 128
# Unmerged members are replicated once per candidate block, so the block size grows with their
# count, up to this factor.
_UNMERGED_BLOCK_FACTOR = 4
_SLICE_BYTES = 2 << 20


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Find clusters of near-duplicates in ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component), ``kept`` (whether the two ids are equal) and ``row_key``. Rows without
    words or without an id are never matched and always kept. Duplicate rows get the same verdict.
    If different texts share an id, a match with any of them counts as a match with that id.
    """
    texts = select_keyed_texts(docs)
    return materialise_with_cleanup(
        docs.sparkSession, partial(_compute_verdicts, texts, similarity, block_docs)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the smallest id per near-duplicate cluster."""
    return filter_by_verdicts(docs, find_near_duplicates(docs, similarity))


def _compute_verdicts(
    texts: DataFrame, similarity: SimilarityConfig, block_docs: int
) -> DataFrame:
    doc_id = F.col("row_key.doc_id")
    signatures = materialise(_compute_signatures(texts, similarity))
    eligible = signatures.filter(F.col("set_digest").isNotNull())
    shingle_sets = materialise(
        eligible.groupBy("set_digest").agg(
            F.min("row_key").alias("row_key"),
            F.count("*").alias("n_rows"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"),
        )
    )
    components = _components(texts, shingle_sets, similarity, block_docs)

    duplicate_sets = shingle_sets.filter("n_rows > 1").select(
        "set_digest", doc_id.alias("first_id")
    )
    rows = Lookup(duplicate_sets).join(
        signatures.drop("signature"), ["set_digest"], "left"
    )
    rows = _relabel_components(
        rows.withColumn("component", F.coalesce("first_id", doc_id)), components
    )
    return rows.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        doc_id.eqNullSafe(F.col("component")).alias("kept"),
        "row_key",
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest and signature terms."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coordinates = np.arange(similarity.coordinates, dtype=np.uint64)
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
            shingle_sets = list(similarity.hashed_sets(batch["text"]))
            sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
            has_id = (
                batch["row_key"]
                .field("doc_id")
                .is_valid()
                .to_numpy(zero_copy_only=False)
            )
            is_eligible = has_id & (sizes > 0)
            digests = [None] * len(batch)
            terms = [coordinates[:0]]
            for row in np.flatnonzero(is_eligible):
                digests[row] = xxhash.xxh3_128_digest(shingle_sets[row])
                terms.append(similarity.signature(shingle_sets[row]) + coordinates)
            signatures = pa.ListArray.from_arrays(
                lengths_to_offsets(is_eligible * len(coordinates)),
                np.concatenate(terms).view(np.int64),
            )
            yield pa.record_batch(
                [batch["row_key"], sizes, pa.array(digests, pa.binary()), signatures],
                ["row_key", "n_shingles", "set_digest", "signature"],
            )

    schema = (
        f"{ROW_KEY_SCHEMA}, n_shingles long, set_digest binary, signature array<long>"
    )
    return texts.mapInArrow(hash_batches, schema)


def _components(
    texts: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    block_docs: int,
) -> DataFrame:
    """Return connected components (``node``, ``leader``) for the ids of similar shingle sets."""
    members = materialise(_group_members(shingle_sets, similarity.min_matches))
    member_keys = Lookup(materialise(members.select("row_key").distinct())).table
    contents = materialise(
        texts.join(member_keys, "row_key", "left_semi")
        .dropDuplicates(["row_key"])
        .join(
            shingle_sets.join(member_keys, "row_key", "left_semi").select(
                "row_key", "signature"
            ),
            "row_key",
        )
    )

    def find_edges(assignments: DataFrame, *tile_cols: str) -> DataFrame:
        def find_tile_edges(rows: pa.Table) -> pa.Table:
            return Tile(rows, similarity).links()

        tiles = assignments.join(contents, "row_key").groupBy("group", *tile_cols)
        return tiles.applyInArrow(find_tile_edges, "a long, b long")

    skewed_groups = crowds.find_skewed_groups(members, block_docs)
    initial_edges = find_edges(
        crowds.assign_blocks_with_hubs(members, skewed_groups), "block"
    )
    components = materialise(connected_components(initial_edges))
    if skewed_groups.is_empty:
        return components

    skewed_members = materialise(
        _relabel_components(
            skewed_groups.join(members, ["group"], "left_semi"), components
        )
    )
    unmerged_counts = crowds.count_unmerged_members(skewed_members)
    if not (max_unmerged := _get_max_unmerged_count(unmerged_counts)):
        return components

    candidates = Lookup(unmerged_counts).join(skewed_members, ["group"], "left_semi")
    max_tile_docs = _UNMERGED_BLOCK_FACTOR * block_docs
    if max_unmerged <= max_tile_docs:
        # With so few unmerged members, comparing them with their whole group is cheaper than
        # counting shared shingles.
        candidates = candidates.withColumn(
            "reach", crowds.max_match_size("n_shingles", similarity)
        )
    else:
        candidates = crowds.filter_merge_candidates(
            crowds.with_max_match_size(candidates, contents, similarity), block_docs
        )
        # Full shingle sets identify a better hub than signatures; it matches most unmerged members.
        blocks = crowds.assign_blocks_with_hubs(
            candidates, crowds.find_skewed_groups(candidates, block_docs)
        )
        components = _merge_components(components, find_edges(blocks, "block"))
        candidates = crowds.filter_merge_candidates(
            _relabel_components(candidates, components), block_docs
        )
        max_unmerged = _get_max_unmerged_count(
            crowds.count_unmerged_members(candidates)
        )
    tiles = crowds.stray_tiles(
        candidates, min(max(max_unmerged, block_docs), max_tile_docs)
    )
    return _merge_components(components, find_edges(tiles, "low", "high"))


def _get_max_unmerged_count(unmerged_counts: DataFrame) -> int:
    return unmerged_counts.agg(F.max("n_strays")).first()[0] or 0


def _group_members(shingle_sets: DataFrame, min_matches: int) -> DataFrame:
    """Return one row per shingle set and group, with the ``prefix`` coordinates for that group."""
    postings = shingle_sets.select(
        "row_key", "n_shingles", F.posexplode("signature").alias("coordinate", "term")
    )
    term_stats = materialise(
        postings.groupBy("term")
        .agg(F.count("*").alias("length"), F.min("row_key.doc_id").alias("group"))
        .filter("length > 1")
    )
    # Adaptive query execution splits partitions skewed by hot terms in this join.
    shared_terms = (
        postings.join(term_stats, "term")
        .groupBy("row_key", "n_shingles")
        .agg(F.collect_list(F.struct("length", "coordinate", "group")).alias("terms"))
        .filter(F.size("terms") >= min_matches)
    )
    prefix = F.slice(F.sort_array("terms"), 1, F.size("terms") - min_matches + 1)
    return (
        shared_terms.withColumn("centrality", total(F.col("terms.length")))
        .select("row_key", "n_shingles", "centrality", F.inline(prefix))
        .groupBy("row_key", "n_shingles", "centrality", "group")
        .agg(F.collect_list("coordinate").alias("prefix"))
        .withColumn("component", F.col("row_key.doc_id"))
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    edges = materialise(edges)
    if edges.isEmpty():
        return components
    return materialise(connected_components(edges.union(components)))


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    leaders = Lookup(components).renamed(node="component")
    labelled = leaders.join(rows, ["component"], "left")
    return labelled.withColumn("component", F.coalesce("leader", "component")).drop(
        "leader"
    )
