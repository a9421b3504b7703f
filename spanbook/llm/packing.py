"""Pack lexically similar documents into training sequences.

Each window starts with a seed document and is filled with the unused documents that have the
highest BM25 scores for that seed across the corpus. The document that overflows is split and seeds
the next window in its lane. Lanes fill one window at a time in round-robin order, so one index scan
serves all their seeds. Once all documents are used, the partial windows are concatenated, so only
the last sequence needs padding.

Executors tokenise, score and split documents. The driver determines their order from the rankings
and a few numbers per document. Exact score bounds prune only a fraction of the unused documents for
each seed, so the cost is quadratic in the corpus size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanbook.llm.arrays import (
    slice_batches_by_size,
    distinct,
    lengths_to_offsets,
    expand_ranges,
    release_memory,
)
from spanbook.llm.bm25 import CorpusStatistics
from spanbook.llm.retrieval import CorpusIndex, select_id_dtype
from spanbook.llm.tokens import Encoder
from spanbook.operators.numbering import with_sequential_ids
from spanbook.sources.scratch import materialise_with_cleanup

SHARD_TOKENS = 1 << 21
# More lanes mean fewer index scans, but each lane leaves a partial window at the end.
WINDOWS_PER_LANE = 16
MAX_LANES = 1024
# Top-k search is faster for small k, so request a multiple of the depth that lanes recently used.
_RANKING_RESERVE = 4
_MIN_RANKING_DEPTH = 128
# Prune used documents from the index once unused ones hold less than this fraction of its tokens.
_SHRINK_RATIO = 2 / 3
# At or below this many unused tokens, too few searches remain to justify pruning.
_LAST_TOKENS = 1 << 22
_SLICE_BYTES = 8 << 20
# Splitting upcasts the stored ids and holds several copies in memory, so it uses smaller batches.
_CUT_BYTES = 1 << 19
_ID_BYTES = 4

_PIECE_SCHEMA = (
    "doc_id long, row_id long, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = 2048,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    Each document is encoded as its token ids followed by ``eos_id``; null or empty text yields only
    ``eos_id``. Returns one row per piece: ``doc_id``, ``doc_tokens``, its ``start`` and ``length``
    in the document, its ``sequence_id`` and ``offset`` in that sequence, and ``token_ids`` as
    little-endian unsigned 32-bit values. All rows are packed, including duplicates and rows without
    an id, and ``row_id`` identifies each one. Score ties go to the earlier row.

    ``shard_tokens`` sets the size of each run of sequences whose ids share their upper 32 bits. It
    also sets the index shard size, up to one shard per core. It does not affect which documents are
    packed together.
    """
    if window < 1:
        raise ValueError("a window has at least one token")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = max(eos_id, Encoder(definition).largest_id) + 1
    spark = docs.sparkSession
    tokenised = materialise_with_cleanup(
        spark, lambda: _tokenize_documents(docs, definition, eos_id, vocab_size)
    )
    segments = materialise_with_cleanup(
        spark,
        lambda: _assign_token_offsets(tokenised, vocab_size, window, shard_tokens),
    )

    def split_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slice_batches_by_size(batches, "ids", _CUT_BYTES):
            yield _split_at_window_boundaries(
                batch,
                select_id_dtype(vocab_size),
                window,
                max(shard_tokens // window, 1),
            )

    rows = tokenised.select("doc_id", "row_id", "doc_tokens", "ids")
    return rows.join(segments, "row_id").mapInArrow(split_segments, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces by ``sequence_id`` into ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select("sequence_id", token_ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )


def padded(packed: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Pad rows from :func:`assemble_sequences` to ``window``; ``n_tokens`` is the unpadded length.

    Sequences whose length is a power of two can be batched as is and are not padded.
    """
    n_tokens = F.col("n_tokens")
    padded_ids = F.rpad(
        "token_ids", _ID_BYTES * window, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    needs_padding = (n_tokens < window) & (F.bit_count(n_tokens) != 1)
    with_counts = packed.withColumn(
        "n_tokens", F.floor(F.octet_length("token_ids") / _ID_BYTES)
    )
    return with_counts.withColumn(
        "token_ids", F.coalesce(F.when(needs_padding, padded_ids), "token_ids")
    )


def _tokenize_documents(
    docs: DataFrame, definition: str, eos_id: int, vocab_size: int
) -> DataFrame:
    """Tokenise each row into ``ids`` and assign it a ``row_id``.

    The first row of each batch also stores the document frequencies for that batch.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse the broadcast value across tasks, which preserves the encoder's word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
            frequencies = np.zeros(vocab_size, np.int64)
            rows = []
            for text_ids in encoder.encode(batch["text"]):
                ids = np.concatenate(
                    (text_ids, [eos_id]), dtype=np.int32, casting="unsafe"
                )
                frequencies[distinct(ids)] += 1
                rows.append(
                    (len(ids), ids.astype(select_id_dtype(vocab_size)).tobytes())
                )
            terms = np.flatnonzero(frequencies)
            nulls = [None] * (len(batch) - 1)
            columns = [
                *map(list, zip(*rows)),
                [terms, *nulls],
                [frequencies[terms], *nulls],
            ]
            yield pa.record_batch(
                [batch["doc_id"], *columns],
                ["doc_id", "doc_tokens", "ids", "terms", "frequencies"],
            )

    schema = "doc_id long, doc_tokens long, ids binary, terms array<long>, frequencies array<long>"
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return with_sequential_ids(texts.mapInArrow(encode_batches, schema), "row_id")


def _compute_corpus_statistics(
    tokenised: DataFrame, vocab_size: int
) -> CorpusStatistics:
    doc_counts = (
        tokenised.select(F.inline(F.arrays_zip("terms", "frequencies")))
        .groupBy("terms")
        .agg(F.sum("frequencies").alias("n_docs"))
        .toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[doc_counts["terms"].to_numpy()] = doc_counts["n_docs"].to_numpy()
    n_docs, n_tokens = tokenised.agg(F.count("*"), F.sum("doc_tokens")).first()
    return CorpusStatistics.of(frequencies, n_docs, n_tokens or 0)


def _assign_token_offsets(
    tokenised: DataFrame, vocab_size: int, window: int, shard_tokens: int
) -> DataFrame:
    """Return row segments (``row_id``, ``start``, ``length``) with global token offset ``place``.

    The full windows of all lanes come first, followed by their partial windows.
    """
    sizes = tokenised.select("row_id", "doc_tokens").toArrow()
    lengths = sizes.sort_by("row_id")["doc_tokens"].to_numpy()
    index = CorpusIndex(
        tokenised, _compute_corpus_statistics(tokenised, vocab_size), shard_tokens
    )
    full, partial = [], []
    for lane in _fill_lanes(lengths, index, window):
        rows = np.array(lane.rows, np.int64)
        split_offsets = (
            lane.n_tokens // window * window - lengths_to_offsets(lengths[rows])[:-1]
        )
        full_window_tokens = np.clip(split_offsets, 0, lengths[rows])
        full.append(np.stack((rows, np.zeros_like(rows), full_window_tokens)))
        partial.append(
            np.stack((rows, full_window_tokens, lengths[rows] - full_window_tokens))
        )
    row, start, length = np.hstack([part[:, part[2] > 0] for part in full + partial])
    columns = {
        "row_id": row,
        "start": start,
        "length": length,
        "place": lengths_to_offsets(length)[:-1],
    }
    return tokenised.sparkSession.createDataFrame(pa.table(columns))


@dataclass
class _Lane:
    """A stream of concatenated rows, where ``seed`` is the row that starts the last window."""

    rows: list[int] = field(default_factory=list)
    n_tokens: int = 0
    seed: int = -1


def _fill_lanes(lengths: np.ndarray, index: CorpusIndex, window: int) -> list[_Lane]:
    """Assign every row to a lane.

    If no row overflows into a window, it is seeded with the earliest unused row.
    """
    n_lanes = np.clip(lengths.sum() // (window * WINDOWS_PER_LANE), 1, MAX_LANES)
    lanes = [_Lane() for _ in range(n_lanes)]
    unused, n_unused = np.ones(len(lengths), bool), len(lengths)
    unused_rows = (row for row in range(len(lengths)) if unused[row])

    def append_row(lane: _Lane, row: int) -> None:
        nonlocal n_unused
        if lengths[row] > -lane.n_tokens % window:
            lane.seed = row
        lane.rows.append(row)
        lane.n_tokens += int(lengths[row])
        unused[row], n_unused = False, n_unused - 1

    def ensure_seeded(lane: _Lane) -> None:
        while n_unused and lane.n_tokens % window == 0:
            append_row(lane, next(unused_rows))

    for lane in lanes:
        ensure_seeded(lane)
    rankings, lane_cycle, recent_depth = {}, cycle(lanes), 0
    n_indexed = lengths.sum()
    while n_unused:
        lane = next(lane_cycle)
        seed = lane.seed
        while n_unused and lane.seed == seed:
            # Refresh the rankings of all lanes when a seed is new or has exhausted its ranking.
            if seed not in rankings:
                if (
                    _LAST_TOKENS
                    < (unused_tokens := lengths[unused].sum())
                    < _SHRINK_RATIO * n_indexed
                ):
                    index.keep_only(unused)
                    n_indexed = unused_tokens
                top_k = max(_RANKING_RESERVE * recent_depth, _MIN_RANKING_DEPTH)
                rankings = index.rankings(
                    [other.seed for other in lanes], unused, top_k
                )
                recent_depth //= 2
            ranking = rankings.pop(seed)
            for rank in np.flatnonzero(unused[ranking]):
                append_row(lane, int(ranking[rank]))
                ensure_seeded(lane)
                if lane.seed != seed:
                    break
            recent_depth = max(
                recent_depth, len(ranking) if lane.seed == seed else int(rank)
            )
    return lanes


def _split_at_window_boundaries(
    segments: pa.RecordBatch, stored_as: np.dtype, window: int, sequences_per_run: int
) -> pa.RecordBatch:
    """Split segments into pieces at window boundaries."""
    starts, lengths, positions = (
        segments[name].to_numpy() for name in ("start", "length", "place")
    )
    n_pieces = (positions + lengths - 1) // window - positions // window + 1
    segment_idx = np.repeat(np.arange(len(segments)), n_pieces)
    sequence = expand_ranges(positions // window, n_pieces)
    position = np.maximum(positions[segment_idx], sequence * window)
    length = (
        np.minimum((positions + lengths)[segment_idx], (sequence + 1) * window)
        - position
    )
    start = starts[segment_idx] + position - positions[segment_idx]
    ids = [
        np.frombuffer(buffer, stored_as).astype("<u4")
        for buffer in segments["ids"].to_pylist()
    ]
    run, run_offset = np.divmod(sequence, sequences_per_run)
    return pa.record_batch(
        {
            **{
                name: segments[name].take(segment_idx)
                for name in ("doc_id", "row_id", "doc_tokens")
            },
            "start": start,
            "length": length,
            "sequence_id": run << 32 | run_offset,
            "offset": position % window,
            "token_ids": [
                ids[i][offset : offset + n].tobytes()
                for i, offset, n in zip(segment_idx, start, length)
            ],
        }
    )
