"""Read and write WARC archives of web pages, storing duplicate payloads as revisit records.

Tasks stream the files directly; see :mod:`spanbook.sources.task_files` for supported locations.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanbook.llm.arrays import slice_batches_by_size
from spanbook.llm.expressions import null_to_empty
from spanbook.llm.warc_records import Record, WarcError, encode_record, read_records
from spanbook.operators.skew import Lookup
from spanbook.sources.files import FileSystem, escape_glob
from spanbook.sources.scratch import materialise
from spanbook.sources.task_files import new_file, open_file

FILE_BYTES = 256 << 20
_SLICE_BYTES = 4 << 20
_MANIFEST = "manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters exempt from percent-encoding in a URI, in addition to letters and digits.
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response and the rest as revisits. Null ids sort last, and rows
    tied for the smallest id are all responses. Null html is written as an empty payload, and a
    null url as ``about:blank``.

    Returns the manifest, one row per ``file``. It is written to ``output_dir`` once all files are
    complete and excludes orphaned files from failed task attempts.
    """
    spark = pages.sparkSession
    output_dir = FileSystem(spark, output_dir).qualified(output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    digests = materialise(
        hashed_pages.withColumn("n_bytes", F.octet_length("payload")).drop("payload")
    )
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("has_no_id"), "page_id", "url")
    )
    originals = materialise(
        digests.filter(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
        .drop("n_rows")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches_by_size(batches, "payload", _SLICE_BYTES)
        members = (
            _encode_page_record(page, date)
            for batch in slices
            for page in batch.to_pylist()
        )
        for first_member in members:
            path = posixpath.join(output_dir, f"pages-{uuid.uuid4().hex}.warc.gz")
            n_records, n_bytes = _write_file(
                path, chain([first_member], members), file_bytes
            )
            yield pa.record_batch(
                {"file": [path], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    records = Lookup(originals).join(
        hashed_pages, ["digest"], "left", keys_from=digests
    )
    manifest = records.mapInArrow(
        write_partition, "file string, n_records long, n_bytes long"
    )
    manifest.write.parquet(posixpath.join(output_dir, _MANIFEST))
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest of the files that :func:`write_archives` wrote to ``archive_dir``."""
    return spark.read.parquet(escape_glob(posixpath.join(archive_dir, _MANIFEST)))


def read_archives(files: DataFrame) -> DataFrame:
    """Read the archives listed in the ``file`` column, returning one row per record.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to_record``,
    ``page_id``, ``url``, ``date``, ``payload_digest`` and ``payload`` (empty for a revisit).
    Files are not split across tasks. A corrupt record fails the job, reporting its file and offset.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path in (path for batch in batches for path in batch["file"].to_pylist()):
            for record in _read_file(path):
                rows.append(_record_to_row(path, record))
                n_bytes += len(record.payload) + 1024
                if n_bytes > _SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    n_partitions = max(files.count(), 1)
    partitioned_files = files.select("file").repartitionByRange(n_partitions, "file")
    return partitioned_files.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id is added as ``refers_to``.

    These values are null if the response is missing from ``records``. Materialise ``records``
    first, as it is scanned several times.
    """
    referenced_ids = (
        records.select(F.col("refers_to_record").alias("record_id")).dropna().distinct()
    )
    responses = materialise(
        records.filter(F.col("record_type") != "revisit")
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.first(F.struct("page_id", *columns)).alias("response"))
    )
    is_revisit = F.col("record_type") == "revisit"
    response = F.col("response")
    updates = {
        name: F.when(is_revisit, response[name]).otherwise(F.col(name))
        for name in columns
    }
    joined = Lookup(responses).join(records, ["refers_to_record"], "left")
    return joined.withColumns({**updates, "refers_to": response["page_id"]}).drop(
        "response"
    )


def _encode_page_record(page: dict[str, Any], date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = str(page["page_id"])
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_CHARACTERS),
            "WARC-Refers-To-Date": date,
        }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    )
    return encode_record(
        fields, http_header.encode() + (b"" if is_revisit else page["payload"])
    )


def _record_id(page: dict[str, Any], digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    capture_hash = hashlib.sha256(
        repr((page["page_id"], page["url"], digest, date)).encode()
    )
    return f"<{uuid.UUID(bytes=capture_hash.digest()[:16], version=5).urn}>"


def _record_to_row(path: str, record: Record) -> dict[str, Any]:
    fields = record.fields
    return {
        "file": path,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": fields.get("warc-payload-digest"),
        "payload": record.payload,
    }


def _write_file(path: str, members: Iterator[bytes], max_bytes: int) -> tuple[int, int]:
    """Write gzip members until ``max_bytes`` is reached; return the record and byte counts."""
    n_records = n_bytes = 0
    with new_file(path) as stream:
        for member in members:
            stream.write(member)
            n_records, n_bytes = n_records + 1, n_bytes + len(member)
            if n_bytes >= max_bytes:
                break
    return n_records, n_bytes


def _read_file(path: str) -> Iterator[Record]:
    with open_file(path) as stream:
        try:
            yield from read_records(stream)
        except WarcError as error:
            raise WarcError(f"{path}: {error}") from error
