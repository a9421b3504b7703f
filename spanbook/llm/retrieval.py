"""Exact BM25 search over a tokenised corpus, with every query broadcast to every shard.

The inverted index is built once. Searches read only its posting lists, never the raw tokens.

A document's score has two upper bounds: the sum of its term weights (its ``ceiling``), and the sum
of its weights in the query topic's vocabulary plus the maximum contribution of the remaining query
terms (the query's ``slack``). Each shard stores documents in blocks, ordered by topic and
descending ceiling, so a query can skip blocks that cannot improve its current top k. In the other
blocks, approximate scores with a bounded error prune most documents, and the remaining candidates
are scored exactly. Pruning is lossless, and search time remains linear in the corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import cached_property, partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.llm.arrays import slice_batches_by_size, release_memory, find_run_starts
from spanbook.llm.bm25 import (
    QuantizedShard,
    CorpusStatistics,
    IndexShard,
    Postings,
    QueryBatch,
    term_counts,
)
from spanbook.llm.topics import MAX_TOPICS, Topics
from spanbook.runtime import default_settings
from spanbook.sources.files import escape_glob
from spanbook.sources.scratch import materialise_with_cleanup, scratch_path

# Approximate limit on the number of hits one search returns across all seeds.
HITS_PER_SEARCH = 1 << 22
# Extra hits to fetch per shard, because the top rows are not evenly distributed across shards.
_EXTRA_HITS = 8
# Shorter documents count as this many tokens when choosing the number of shards.
_MIN_LOAD = 64
_DOCS_AT_ONCE = 2048
_TERM_BYTES_PER_CHUNK = 2 << 20
# Topic fitting samples at most this many documents, and this many leading tokens from each.
_SAMPLE_DOCS, _SAMPLE_TOKENS = 2048, 2048
# Number of blocks screened and held in memory before any of them is scored exactly.
_BLOCKS_AT_ONCE = 16
# Queries whose candidates exceed this fraction of a block's documents are scored separately.
_UNDECIDED_SHARE = 1 / 8
# Approximate scores are max-pooled to this many per hit before top-k selection.
_SCORES_PER_HIT = 8
# Bounds need this tolerance because scores are summed in a different order and then rounded.
_MARGIN = 1 + 2**-20
# Every search scans the index, and decompressing it would take longer than reading it.
_UNCOMPRESSED_CONF = {"spark.sql.parquet.compression.codec": "uncompressed"}
# Read each shard file in one task. Splitting would give some tasks no blocks, or low-scoring ones.
_SHARD_READ_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
# Spark would otherwise decode thousands of blocks per batch.
_BLOCK_READ_CONF = {
    **_SHARD_READ_CONF,
    "spark.sql.parquet.columnarReaderBatchSize": "1",
}
# A hit packs a float32 score (high bits) and an inverted row id (low bits), so larger is better.
_ROW_MASK = (1 << 32) - 1
_HIT_DTYPE = np.dtype("<i8")
_HIT_FIELDS_DTYPE = np.dtype([("inverted_row", "<u4"), ("score", "<f4")])
_NO_HIT = 0

_TERM_COUNTS_SCHEMA = (
    "row_id long, topic long, slack double, ceiling double, terms binary, counts binary"
)
_BLOCK_SCHEMA = (
    "rank long, topic long, rows array<long>, ceilings array<float>, postings binary"
)


def select_id_dtype(vocab_size: int) -> np.dtype:
    """Return the smallest dtype that fits every token id, to reduce storage and shuffle size."""
    return np.min_scalar_type(vocab_size - 1).newbyteorder("<")


class CorpusIndex:
    """Sharded inverted index over ``tokenised_df`` (0-based ``row_id``, ``doc_tokens``, ``ids``).

    Creates one shard per ``shard_tokens`` tokens, up to one shard per core.
    """

    def __init__(
        self, tokenised_df: DataFrame, corpus: CorpusStatistics, shard_tokens: int
    ) -> None:
        spark = tokenised_df.sparkSession
        doc_load = F.greatest("doc_tokens", F.lit(_MIN_LOAD))
        n_docs, total_load = tokenised_df.agg(
            F.count("*"), F.coalesce(F.sum(doc_load), F.lit(0))
        ).first()
        self._corpus = corpus
        self._stored_as = select_id_dtype(len(corpus.idf))
        self._n_shards = min(
            total_load // shard_tokens + 1, spark.sparkContext.defaultParallelism
        )
        self._topics = self._topics_of(tokenised_df, n_docs)
        count_terms = partial(
            _count_terms, corpus=corpus, topics=self._topics, stored_as=self._stored_as
        )
        shard_id = F.pmod(F.xxhash64("row_id"), self._n_shards).cast("int")
        term_counts_df = (
            tokenised_df.select("row_id", "ids")
            .mapInArrow(count_terms, _TERM_COUNTS_SCHEMA)
            .repartitionById(self._n_shards, shard_id)
        )
        with default_settings(spark, _UNCOMPRESSED_CONF):
            self._docs = materialise_with_cleanup(spark, lambda: term_counts_df)
        build_index = partial(
            _build_inverted_index,
            corpus=corpus,
            topics=self._topics,
            stored_as=self._stored_as,
        )
        blocks_df = (
            self._docs.sortWithinPartitions("topic", F.desc("ceiling"))
            .mapInArrow(build_index, _BLOCK_SCHEMA)
            .sortWithinPartitions("rank")
        )
        with _override_spark_conf(spark, _SHARD_READ_CONF), default_settings(
            spark, _UNCOMPRESSED_CONF
        ):
            self._shards = materialise_with_cleanup(spark, lambda: blocks_df)
        self._paths = cycle([scratch_path(spark), scratch_path(spark)])

    def keep_only(self, eligible_mask: np.ndarray) -> None:
        """Drop the postings of rows excluded by ``eligible_mask`` to speed up searches.

        Excluded rows can still be used as seeds, but no longer appear in results.
        """
        compact_blocks = partial(
            _compact_blocks,
            wanted_bits=np.packbits(eligible_mask),
            corpus=self._corpus,
            topics=self._topics,
        )
        blocks_df = self._shards.mapInArrow(
            compact_blocks, _BLOCK_SCHEMA
        ).sortWithinPartitions("rank")
        spark = blocks_df.sparkSession
        path = next(self._paths)
        with _override_spark_conf(spark, _BLOCK_READ_CONF), default_settings(
            spark, _UNCOMPRESSED_CONF
        ):
            blocks_df.write.parquet(path, mode="overwrite")
        self._shards = spark.read.schema(_BLOCK_SCHEMA).parquet(escape_glob(path))

    def rankings(
        self, seeds: Sequence[int], eligible_mask: np.ndarray, length: int | None = None
    ) -> dict[int, np.ndarray]:
        """Return the top-ranked rows in ``eligible_mask`` for each seed row.

        At least one row must be eligible. Each result is a non-empty prefix of the full ranking,
        with ties broken by ascending row id. If given, ``length`` is an approximate limit on the
        rows per ranking; a lower limit means fewer documents need scoring.
        """
        max_depth = (
            len(eligible_mask)
            if length is None
            else length // self._n_shards + _EXTRA_HITS
        )
        depth = min(max_depth, max(HITS_PER_SEARCH // (len(seeds) * self._n_shards), 1))
        hits_by_task = self._search(self._queries_of(seeds), eligible_mask, depth)
        # The merged ranking could have gaps below the lowest hit of a task with truncated results.
        cutoffs = np.max(
            [hits.min(axis=1) for hits in hits_by_task], axis=0, initial=_NO_HIT + 1
        )
        return {
            seed: ~np.sort(hits[hits >= cutoff])[::-1] & _ROW_MASK
            for seed, hits, cutoff in zip(seeds, np.hstack(hits_by_task), cutoffs)
        }

    def _topics_of(self, tokenised_df: DataFrame, n_docs: int) -> Topics:
        sample_df = tokenised_df.filter(
            F.col("row_id") % (n_docs // _SAMPLE_DOCS + 1) == 0
        )
        ids_prefix = F.substring("ids", 1, _SAMPLE_TOKENS * self._stored_as.itemsize)
        sample = _decode_arrays(
            sample_df.select(ids_prefix).toArrow()[0], self._stored_as
        )
        min_fraction = max(_DOCS_AT_ONCE / max(n_docs, 1), 1 / MAX_TOPICS)
        return Topics.fitted(sample, self._corpus, min_fraction)

    def _queries_of(self, seeds: Sequence[int]) -> pa.Table:
        """Look up the ``terms``, ``topic`` and ``slack`` of each seed."""
        # Column.isin would make one JVM call per value.
        is_seed = F.expr(f"row_id IN ({', '.join(f'{seed:d}L' for seed in seeds)})")
        seeds_df = self._docs.filter(is_seed).select(
            "row_id", "terms", "topic", "slack"
        )
        with _override_spark_conf(seeds_df.sparkSession, _SHARD_READ_CONF):
            queries = seeds_df.toArrow().sort_by("row_id")
        return queries.take(np.searchsorted(queries["row_id"].to_numpy(), seeds))

    def _search(
        self, queries: pa.Table, eligible_mask: np.ndarray, depth: int
    ) -> list[np.ndarray]:
        """Return each task's top ``depth`` hits, with one row per query."""
        # Broadcast only plain values: this library may not be installed on the workers.
        broadcast = self._shards.sparkSession.sparkContext.broadcast(
            (queries, np.packbits(eligible_mask))
        )
        create_search = partial(_TopKSearch, corpus=self._corpus, depth=depth)

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            release_memory()
            blocks = (block for batch in batches for block in batch.to_struct_array())
            yield pa.record_batch(
                {"hits": [create_search(*broadcast.value).best_hits(blocks).tobytes()]}
            )

        try:
            with _override_spark_conf(self._shards.sparkSession, _BLOCK_READ_CONF):
                hits_by_task = self._shards.mapInArrow(
                    search_partition, "hits binary"
                ).toArrow()["hits"]
        finally:
            broadcast.destroy()
        return [
            np.frombuffer(hits.as_buffer(), _HIT_DTYPE).reshape(-1, depth)
            for hits in hits_by_task
        ]


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if (previous := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous)
            spark.conf.set(key, value)
        yield


def _decode_arrays(column: pa.Array, stored_as: np.dtype) -> list[np.ndarray]:
    return [np.frombuffer(buffer, stored_as) for buffer in column.to_pylist()]


def _count_terms(
    batches: Iterable[pa.RecordBatch],
    corpus: CorpusStatistics,
    topics: Topics,
    stored_as: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Compute each row's distinct ``terms``, their ``counts`` and its score bound (``ceiling``).

    When the row is used as a query, terms outside its ``topic`` add at most ``slack`` to any score.
    """
    release_memory()
    for batch in batches:
        rows = []
        for ids in _decode_arrays(batch["ids"], stored_as):
            # NumPy's fast sort is available on more CPUs for 32-bit than for 16-bit integers.
            terms, counts = term_counts(ids.astype(np.uint32))
            ceiling = corpus.ceiling(terms, counts, len(ids))
            counts = counts.astype(select_id_dtype(counts.max() + 1))
            serialised = terms.astype(stored_as).tobytes(), counts.tobytes()
            rows.append((*topics.placed(terms, corpus), ceiling, *serialised))
        yield pa.record_batch(
            [batch["row_id"], *map(list, zip(*rows))],
            ["row_id", "topic", "slack", "ceiling", "terms", "counts"],
        )


class _BlockBuilder:
    """Builds the rows of a shard, each holding a block of documents that are scored together.

    ``rank`` is a block's position within its topic, so each topic's best block can be read first.
    """

    def __init__(self, corpus: CorpusStatistics, topics: Topics) -> None:
        self._corpus = corpus
        self._topics = topics
        self._ranks = Counter()

    def new(self, topic: int, rows: np.ndarray, postings: Postings) -> pa.RecordBatch:
        """Build a block with document score ``ceilings`` per topic vocabulary, then overall."""
        weights = postings.weights(self._corpus, np.float64)
        topic_masks = np.repeat(
            self._topics.vocabularies[:, postings.terms], postings.sizes, axis=1
        )
        weight_sums = [
            np.bincount(postings.docs, weights * mask) for mask in (*topic_masks, True)
        ]
        block = {
            "topic": [topic],
            "rows": [rows],
            "ceilings": [(np.concatenate(weight_sums) * _MARGIN).astype(np.float32)],
            "postings": [postings.to_bytes()],
        }
        return self.ranked(pa.record_batch(block))

    def ranked(self, block: pa.RecordBatch) -> pa.RecordBatch:
        topic = block["topic"][0].as_py()
        self._ranks[topic] += 1
        return block.add_column(0, "rank", pa.array([self._ranks[topic]]))


def _build_inverted_index(
    batches: Iterable[pa.RecordBatch],
    corpus: CorpusStatistics,
    topics: Topics,
    stored_as: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Build index blocks from documents sorted by topic and descending ceiling."""
    builder = _BlockBuilder(corpus, topics)
    for batch in slice_batches_by_size(batches, "terms", _TERM_BYTES_PER_CHUNK):
        for topic_rows in np.split(
            np.arange(len(batch)), find_run_starts(batch["topic"].to_numpy())[1:]
        ):
            for block_rows in np.array_split(
                topic_rows, -(-len(topic_rows) // _DOCS_AT_ONCE)
            ):
                docs = batch.take(block_rows)
                terms = _decode_arrays(docs["terms"], stored_as)
                # Each document's counts use the smallest dtype that fits its maximum count.
                counts = [
                    np.frombuffer(buffer, f"<u{len(buffer) // len(doc_terms)}")
                    for buffer, doc_terms in zip(docs["counts"].to_pylist(), terms)
                ]
                postings = Postings.of(terms, counts)
                yield builder.new(
                    docs["topic"][0].as_py(), docs["row_id"].to_numpy(), postings
                )


def _compact_blocks(
    batches: Iterable[pa.RecordBatch],
    wanted_bits: np.ndarray,
    corpus: CorpusStatistics,
    topics: Topics,
) -> Iterator[pa.RecordBatch]:
    """Filter blocks to eligible rows, merging the resulting partial blocks within each topic."""
    eligible_mask = np.unpackbits(wanted_bits).view(bool)
    builder = _BlockBuilder(corpus, topics)
    pending_by_topic = defaultdict(list)

    def flush_topic(topic: int) -> Iterator[pa.RecordBatch]:
        if parts := pending_by_topic.pop(topic, None):
            rows, postings = zip(*parts)
            yield builder.new(topic, np.concatenate(rows), Postings.joined(postings))

    def fits_in_block(parts: Sequence[Postings]) -> bool:
        n_docs = sum(len(part.lengths) for part in parts)
        term_bytes = sum(len(part.docs) * part.terms.itemsize for part in parts)
        return n_docs <= _DOCS_AT_ONCE and term_bytes <= _TERM_BYTES_PER_CHUNK

    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        topic, rows = block["topic"][0].as_py(), block["rows"][0].values.to_numpy()
        if eligible_mask[rows].all():
            yield from flush_topic(topic)
            yield builder.ranked(block.drop_columns("rank"))
        elif eligible_mask[rows].any():
            postings = Postings.from_bytes(block["postings"][0].as_py()).only(
                eligible_mask[rows]
            )
            if not fits_in_block(
                [postings, *(part for _, part in pending_by_topic[topic])]
            ):
                yield from flush_topic(topic)
            pending_by_topic[topic].append((rows[eligible_mask[rows]], postings))
    for topic in list(pending_by_topic):
        yield from flush_topic(topic)


class _Block:
    """A stored block's eligible ``docs`` and their ceilings. Postings are deserialised lazily."""

    def __init__(self, record: pa.StructScalar, eligible_mask: np.ndarray) -> None:
        self.rank = record["rank"].as_py()
        self.topic = record["topic"].as_py()
        self.rows = record["rows"].values.to_numpy()
        self._postings = record["postings"]
        self.docs = np.flatnonzero(eligible_mask[self.rows])
        ceilings = record["ceilings"].values.to_numpy().reshape(-1, len(self.rows))
        self.topic_ceilings, self.ceilings = np.vsplit(
            ceilings.take(self.docs, axis=1), [-1]
        )

    @cached_property
    def postings(self) -> Postings:
        return Postings.from_bytes(self._postings.as_py())

    def mask(self, docs: np.ndarray) -> np.ndarray:
        return np.bincount(docs, minlength=len(self.rows)) > 0


class _ScreenedBlock(NamedTuple):
    """A block with approximate scores of its candidate ``docs`` for the queries in ``asking``."""

    block: _Block
    docs: np.ndarray
    asking: np.ndarray
    step: np.float32
    step_table: np.ndarray


class _TopKSearch:
    """Finds the top ``depth`` hits per query among the eligible rows of one task's blocks."""

    def __init__(
        self,
        queries: pa.Table,
        wanted_bits: np.ndarray,
        corpus: CorpusStatistics,
        depth: int,
    ) -> None:
        self._queries = QueryBatch(
            _decode_arrays(queries["terms"], select_id_dtype(len(corpus.idf))), corpus
        )
        self._topics = queries["topic"].to_numpy()
        self._slacks = (queries["slack"].to_numpy() * _MARGIN).astype(np.float32)
        self._wanted = np.unpackbits(wanted_bits).view(bool)
        self._corpus = corpus
        self._hits = np.full((len(queries), depth), _NO_HIT, _HIT_DTYPE)
        # Score lower bounds of distinct documents. Column 0 is the minimum score for a top-k hit.
        self._assured = np.zeros((len(queries), depth), np.float32)

    def best_hits(self, records: Iterable[pa.StructScalar]) -> np.ndarray:
        """Return one row of hits per query. Block order affects only the run time."""
        blocks = (_Block(record, self._wanted) for record in records)
        blocks = (block for block in blocks if len(block.docs))
        while chunk := list(islice(blocks, _BLOCKS_AT_ONCE)):
            pending = [
                screened
                for visit in self._visits(chunk)
                for screened in self._screen(*visit)
            ]
            while pending:
                self._settle(pending.pop())
        return self._hits

    def _visits(self, blocks: Sequence[_Block]) -> Iterator[tuple[_Block, np.ndarray]]:
        """Pair all blocks and queries. Early same-topic hits let a query prune most other blocks."""
        top_blocks = [block for block in blocks if block.rank == 1]
        yield from (
            (block, np.flatnonzero(self._topics == block.topic)) for block in top_blocks
        )
        yield from (
            (block, np.flatnonzero(self._topics != block.topic)) for block in top_blocks
        )
        all_query_ids = np.arange(len(self._topics))
        yield from ((block, all_query_ids) for block in blocks if block.rank > 1)

    def _screen(self, block: _Block, query_ids: np.ndarray) -> Iterator[_ScreenedBlock]:
        """Prune documents by upper bound for ``query_ids`` and approximately score the rest."""
        max_ceilings = (
            block.topic_ceilings.max(axis=1, keepdims=True),
            block.ceilings.max(),
        )
        query_ids = query_ids[self._in_reach(query_ids, *max_ceilings)[:, 0]]
        candidate_mask = self._in_reach(query_ids, block.topic_ceilings, block.ceilings)
        for query_mask, doc_mask in _group_candidate_pairs(candidate_mask):
            active_query_ids = query_ids[query_mask]
            docs = block.docs[doc_mask]
            postings = block.postings
            is_screened = block.mask(docs)
            if 2 * len(docs) < len(block.rows):
                postings = postings.only(is_screened)
                is_screened = is_screened[docs]
            shard = QuantizedShard(
                postings, is_screened, block.ceilings.max(), self._corpus
            )
            approx_scores = shard.step_table(self._queries, active_query_ids)
            step = shard.step
            has_candidates = approx_scores.max(axis=1) >= self._steps_needed(
                active_query_ids, step
            )
            if has_candidates.any():
                active_query_ids = active_query_ids[has_candidates]
                approx_scores = approx_scores[has_candidates]
                maxima = _max_pool_columns(
                    approx_scores, _SCORES_PER_HIT * self._assured.shape[1]
                )
                self._assured[active_query_ids] = _merge_top_k(
                    self._assured[active_query_ids], maxima * step - step
                )
                yield _ScreenedBlock(block, docs, active_query_ids, step, approx_scores)

    def _in_reach(
        self, query_ids: np.ndarray, topic_ceilings: np.ndarray, ceilings: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-document mask of the upper bounds that meet the top-k threshold."""
        bounds = topic_ceilings[self._topics[query_ids]] + self._slacks[query_ids, None]
        return np.minimum(bounds, ceilings, out=bounds) >= self._assured[query_ids, :1]

    def _steps_needed(self, query_ids: np.ndarray, step: np.float32) -> np.ndarray:
        """Return the minimum quantized score that a top-k hit can have for each query."""
        min_steps = (
            self._assured[query_ids, 0] / step - self._queries.sizes[query_ids] - 1
        )
        return min_steps.clip(0, np.iinfo(np.uint16).max).astype(np.uint16)

    def _settle(self, screened: _ScreenedBlock) -> None:
        """Compute exact scores for the candidates that approximate scoring could not prune."""
        block, docs, query_ids, step, approx_scores = screened
        for query_mask, doc_mask in _group_candidate_pairs(
            approx_scores >= self._steps_needed(query_ids, step)[:, None]
        ):
            self._score(block, query_ids[query_mask], docs[doc_mask])

    def _score(self, block: _Block, query_ids: np.ndarray, docs: np.ndarray) -> None:
        index = IndexShard.from_postings(
            block.postings.only(block.mask(docs)), self._corpus
        )
        hits = np.empty((len(query_ids), len(docs)), _HIT_FIELDS_DTYPE)
        hits["score"] = index.sums(self._queries, query_ids)
        hits["inverted_row"] = ~block.rows[docs].astype(np.uint32)
        self._hits[query_ids] = _merge_top_k(
            self._hits[query_ids], hits.view(_HIT_DTYPE)
        )


def _group_candidate_pairs(
    candidate_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query (row) and document (column) masks that together cover all candidate pairs."""
    densities = (
        np.bitwise_count(np.packbits(candidate_mask, axis=1)).sum(axis=1)
        / candidate_mask.shape[1]
    )
    # Score queries with many candidates separately so they do not add work for selective queries.
    for query_mask in (
        densities > _UNDECIDED_SHARE,
        (densities > 0) & (densities <= _UNDECIDED_SHARE),
    ):
        if query_mask.any():
            yield query_mask, candidate_mask[query_mask].any(axis=0)


def _max_pool_columns(table: np.ndarray, width: int) -> np.ndarray:
    """Max-pool each row into ``width`` columns and append any leftover columns unchanged."""
    n_pooled = table.shape[1] // width * width
    if not n_pooled:
        return table
    pooled = table[:, :n_pooled].reshape(len(table), -1, width).max(axis=1)
    return np.hstack((pooled, table[:, n_pooled:]))


def _merge_top_k(top_k: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Merge ``candidates`` into ``top_k``, keeping the k largest values per row, minimum first."""
    merged = np.hstack((top_k, candidates))
    merged.partition(candidates.shape[1], axis=1)
    return merged[:, candidates.shape[1] :]
