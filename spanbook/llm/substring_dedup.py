"""Substring deduplication: remove long repeated passages using recompression anchors.

Identical word windows have the same anchor symbol, and consecutive windows usually share an anchor.
Each text is split into segments (runs of windows with one anchor), and only those are shuffled.

* If an anchor occurs only once, its windows are unique.
* If all segments with the same anchor are identical, all their windows are duplicates.
* Otherwise, e.g. at the boundaries of a repeated passage, windows are compared individually.

Word sequences are compared by anchor and a 64-bit fingerprint. Counts are partially aggregated
before the shuffle, occurrences are never compared pairwise, and adaptive query execution splits
the skewed join partitions caused by frequent passages.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanbook.llm.arrays import (
    RollingHash,
    Words,
    slice_batches_by_size,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
)
from spanbook.llm.documents import ROW_KEY_SCHEMA, select_keyed_texts
from spanbook.llm.recompression import select_window_anchors
from spanbook.sources.scratch import materialise_with_cleanup, materialise

_SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a duplicated sequence of ``window`` consecutive words.

    All occurrences are removed, including repeats within a single text. Duplicates are detected on
    the original input. Returns one row per row of ``docs``, with ``doc_id``, ``n_words``,
    ``n_removed`` and ``text`` (the remaining words joined by single spaces). Duplicate rows count
    as separate occurrences. IDs may be null or non-unique.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_keyed_texts(docs)
    repeated_segments = materialise_with_cleanup(
        docs.sparkSession, partial(_find_repeated_windows, texts, window)
    )
    return texts.join(repeated_segments, "row_key", "left").mapInArrow(
        partial(_remove_segments, window=window),
        "doc_id long, n_words long, n_removed long, text string",
    )


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the repeated ``segments`` (``first`` window, ``n_windows``) for each row key."""
    shared_segments = materialise_with_cleanup(
        texts.sparkSession, partial(_find_shared_segments, texts, window)
    )
    candidate_segments = _group_segments_by_text(
        shared_segments.filter(~F.col("all_alike")), "first", "n_windows", "anchor"
    )
    candidate_windows = materialise(
        texts.join(candidate_segments, "row_key").mapInArrow(
            partial(_expand_windows, window=window),
            f"{ROW_KEY_SCHEMA}, first int, anchor long, content long",
        )
    )
    duplicate_keys = materialise(
        candidate_windows.groupBy("anchor", "content").count().filter("count > 1")
    )
    repeated_windows = candidate_windows.join(
        duplicate_keys, ["content", "anchor"], "left_semi"
    )
    repeated_segments = repeated_windows.select(
        "row_key", "first", F.lit(1).alias("n_windows")
    ).unionByName(
        shared_segments.filter("all_alike").select("row_key", "first", "n_windows")
    )
    return _group_segments_by_text(repeated_segments, "first", "n_windows")


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return segments that share an anchor, with ``all_alike`` set if all of them are identical."""
    schema = f"{ROW_KEY_SCHEMA}, first int, n_windows int, anchor long, content long"
    segments = materialise(
        texts.mapInArrow(partial(_extract_segments, window=window), schema)
    )
    shared_anchors = materialise(
        segments.groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            (F.min("content") == F.max("content")).alias("all_alike"),
        )
        .filter("n > 1")
        .drop("n")
    )
    return segments.drop("content").join(shared_anchors, "anchor")


def _group_segments_by_text(segments: DataFrame, *fields: str) -> DataFrame:
    # collect_set bounds the array size by the text length, regardless of duplicate rows.
    return (
        segments.groupBy("row_key.doc_id", "row_key.text_hash")
        .agg(F.collect_set(F.struct(*fields)).alias("segments"))
        .select(F.struct("doc_id", "text_hash").alias("row_key"), "segments")
    )


def _extract_segments(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
        words = Words(batch["text"])
        windows_per_text = np.maximum(words.counts - window + 1, 0)
        if not windows_per_text.any():
            continue
        hashes = words.hashes()
        anchor_indices, symbol_hashes = select_window_anchors(hashes, window)
        starts = expand_ranges(words.offsets[:-1], windows_per_text)
        run_starts = find_run_starts(anchor_indices[starts])
        n_windows = np.diff(run_starts, append=len(starts))
        starts = starts[run_starts]
        row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(row_indices),
                "first": (starts - words.offsets[row_indices]).astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
                "anchor": symbol_hashes[anchor_indices[starts]].view(np.int64),
                "content": _hash_ranges(hashes, starts, n_windows + window - 1),
            }
        )


def _expand_windows(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
        words = Words(batch["text"])
        row_indices, first, n_windows, anchor = _flatten_segments(batch)
        row_indices = np.repeat(row_indices, n_windows)
        first = expand_ranges(first, n_windows)
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(row_indices),
                "first": first.astype(np.int32),
                "anchor": np.repeat(anchor, n_windows),
                "content": _hash_ranges(
                    words.hashes(), words.offsets[row_indices] + first, window
                ),
            }
        )


def _remove_segments(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
        words = Words(batch["text"])
        row_indices, first, n_windows = _flatten_segments(batch)
        starts = words.offsets[row_indices] + first
        size = len(words.values) + 1
        start_counts = np.bincount(starts, minlength=size)
        end_counts = np.bincount(starts + n_windows + window - 1, minlength=size)
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        offsets = lengths_to_offsets(keep_mask)[words.offsets]
        remaining_words = pa.ListArray.from_arrays(
            offsets, words.values.filter(keep_mask)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["row_key"].field("doc_id"),
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(offsets),
                "text": pc.binary_join(
                    remaining_words, pa.scalar(" ", words.values.type)
                ),
            }
        )


def _flatten_segments(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Flatten a batch's segments into an array of row indices followed by one array per field."""
    segment_counts = pc.list_value_length(batch["segments"]).fill_null(0).to_numpy()
    fields = [field.to_numpy() for field in batch["segments"].flatten().flatten()]
    return [np.repeat(np.arange(len(batch)), segment_counts), *fields]


def _hash_ranges(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    return RollingHash(hashes).of(starts, starts + lengths).view(np.int64)
