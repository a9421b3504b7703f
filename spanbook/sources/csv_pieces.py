"""Split large CSV files at record boundaries so they can be read in parallel.

Spark reads a multiline CSV file in a single task, because a line break does not necessarily end a
record. This module scans each byte range for both initial states, inside and outside quotes, then
propagates the quote state from range to range to find the actual record boundaries.
"""

import posixpath
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanbook.runtime import register_pickle_by_value
from spanbook.sources.scratch import materialise
from spanbook.sources.task_files import new_file, open_seekable

register_pickle_by_value(__name__)

PIECE_BYTES = 16 << 20


def split_csv_files(files: DataFrame, line_sep: bytes, folder: str) -> DataFrame:
    """Copy the records of ``files`` (``file``, ``length``) into small headerless chunk files.

    Returns each ``file`` that has records and the ``subfolder`` of ``folder`` holding its chunks.
    """
    chunk_size = PIECE_BYTES

    def scan_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_seekable(row["file"]) as stream:
                end = _find_next_line_start(
                    stream, min(row["start"] + chunk_size, row["length"]), line_sep
                )
                start = (
                    _find_next_line_start(stream, row["start"], line_sep)
                    if row["start"]
                    else 0
                )
                stream.seek(start)
                scan_results = _scan_both_quote_states(
                    stream.read(end - start), start, line_sep
                )
            yield pa.RecordBatch.from_pylist([{**row, "cases": scan_results}])

    def write_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk_path = posixpath.join(
                    folder, row["subfolder"], f"{row['start']}.csv"
                )
                with open_seekable(row["file"]) as source, new_file(
                    chunk_path
                ) as target:
                    source.seek(row["start"])
                    target.write(source.read(row["end"] - row["start"]))
            yield batch.select(["file", "subfolder"])

    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(chunk_size))
    ranges_df = files.select("file", "length", F.explode(start_offsets).alias("start"))
    num_partitions = ranges_df.count()
    cases_ddl = "cases array<struct<cut: long, ends_quoted: boolean>>"
    return materialise(
        ranges_df.repartition(num_partitions, "file", "start")
        .mapInArrow(scan_ranges, f"file string, length long, start long, {cases_ddl}")
        .groupBy("file")
        .applyInArrow(_resolve_split_boundaries, "file string, start long, end long")
        .repartition(num_partitions, "file", "start")
        .withColumn("subfolder", F.sha2("file", 256))
        .mapInArrow(write_chunks, "file string, subfolder string")
        .distinct()
    )


def _find_next_line_start(stream: BinaryIO, offset: int, line_sep: bytes) -> int:
    """Return the start of the first line after ``offset``, or the end of the file."""
    stream.seek(offset)
    while (line := stream.readline()) and not line.endswith(line_sep):
        pass
    return stream.tell()


def _scan_both_quote_states(
    lines: bytes, start: int, line_sep: bytes
) -> list[dict[str, int | bool]]:
    """Scan ``lines`` at offset ``start``, assuming they begin first outside, then inside quotes.

    In each result, ``cut`` is the offset where the first record ends, or -1 if none does.
    """
    data = np.frombuffer(lines, np.uint8)
    is_line_start = np.concatenate(([True], data == ord("\n")))
    if line_sep == b"\r\n":
        is_line_start[1:] &= np.concatenate(([False], data == ord("\r")))[:-1]
    line_starts = np.flatnonzero(is_line_start)[1:]

    # Doubled quotes leave the state unchanged. An unpaired quote toggles it where a field can
    # start. Anywhere else it closes a quoted field, or is a literal in an unquoted one.
    runs = np.flatnonzero(
        np.diff(data == ord('"'), prepend=False, append=False)
    ).reshape(-1, 2)
    quotes = runs[(runs[:, 1] - runs[:, 0]) % 2 == 1, 0]
    can_open = is_line_start[quotes] | (data[quotes - 1] == ord(","))
    indices = np.arange(len(quotes))
    num_quotes_before = np.searchsorted(quotes, line_starts)
    results = []
    for begins_quoted in (False, True):
        last_closed = np.maximum.accumulate(
            np.where(can_open, -1 - begins_quoted, indices)
        )
        is_quoted = np.concatenate(([begins_quoted], (indices - last_closed) % 2 == 1))
        record_ends = start + line_starts[~is_quoted[num_quotes_before]]
        results.append(
            {
                "cut": int(record_ends[0]) if len(record_ends) else -1,
                "ends_quoted": bool(is_quoted[-1]),
            }
        )
    return results


def _resolve_split_boundaries(stretches: pa.Table) -> pa.Table:
    """Compute a file's chunk offsets from its scanned ranges. The first split ends the header."""
    rows = stretches.sort_by("start").to_pylist()
    split_offsets = {rows[0]["length"]}
    is_quoted = False
    for row in rows:
        scan_result = row["cases"][is_quoted]
        split_offsets.add(scan_result["cut"])
        is_quoted = scan_result["ends_quoted"]
    bounds = np.array(sorted(split_offsets - {-1}))
    files = pa.repeat(rows[0]["file"], len(bounds) - 1)
    return pa.table({"file": files, "start": bounds[:-1], "end": bounds[1:]})
