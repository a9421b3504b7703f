"""Round-trip tests for WARC archives, using synthetic pages and some deliberately corrupted archives."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1
from io import BytesIO

import pytest

from spanbook.llm import queries, queries_sql
from spanbook.llm.warc import (
    read_archives,
    read_manifest,
    resolve_revisits,
    write_archives,
)
from spanbook.llm.warc_records import WarcError, encode_record, read_records
from spanbook.sources.scratch import materialise
from tests.llm.corpus import generate_text, run_sql, with_clashing_columns
from tests.support import assert_same_rows, create_df

PAGES = [
    *(
        (page_id, f"http://a.example/{page_id}", generate_text(page_id % 20, 40))
        for page_id in range(60)
    ),
    *[(60, "http://a.example/", "é" * 50), (61, "http://a.example/", "é" * 50)],
    *[(62, "http://a.example/", "x" * 99), (63, "http://a.example/", "x" * 99)],
    *[
        (64, None, None),
        (65, "", ""),
        (None, None, generate_text(0, 40)),
        (None, None, generate_text("own", 40)),
    ],
    *[(66, "http://a.example/\r\nWARC-Type: é", "WARC/1.1\r\n\r\n\x00" * 20)] * 2,
    (67, "http://a.example/", "WARC/1.1\r\n\r\n\x00" * 20),
    (68, "http://a.example/long", generate_text("long", 200_000)),
]


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "page_id bigint, url string, html string")
    )


def test_query_matches_reference_sql(spark, sample_tables, tmp_path):
    rows = [
        *PAGES,
        *((100 + page_id, *rest) for page_id, *rest in sample_tables.rows("pages")),
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = run_sql(
        queries_sql.ARCHIVED_PAGES, "pages", f"{tmp_path}/pages.parquet/*.parquet"
    )
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_payloads_round_trip_despite_orphaned_partial_file(
    spark, tmp_path, shuffled_lookups
):
    output_dir = tmp_path / "crawl 100%"
    write_archives(pages(spark, PAGES), str(output_dir), file_bytes=2000)
    archives = list(output_dir.glob("*.warc.gz"))
    assert len(archives) > 10
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archives
    )
    (output_dir / "left-behind.warc.gz").write_bytes(archives[0].read_bytes()[:-9])

    records_df = materialise(read_archives(read_manifest(spark, str(output_dir))))
    assert_same_rows(
        resolve_revisits(records_df, "payload").selectExpr(
            "page_id", "string(payload)"
        ),
        [(page_id, html or "") for page_id, _, html in PAGES],
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


def test_record_offsets_locate_gzip_members_of_any_size():
    rng = random.Random(0)
    blocks = [b"", rng.randbytes(100_000), bytes(3_000_000), b"\r\n\r\n"]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    records = list(read_records(BytesIO(archive)))
    assert [record.payload for record in records] == blocks
    for record in records:
        assert (
            next(read_records(BytesIO(archive[record.offset :]))).payload
            == record.payload
        )


def test_reads_record_from_third_party_writer():
    digest = b32encode(sha1(b"hello").digest())
    header = (
        b"WARC/1.0\r\nwarc-block-digest: sha1:%b\r\nNote: a\r\n b\r\ncontent-length: 5"
    )
    [record] = read_records(
        BytesIO(gzip.compress(header % digest + b"\r\n\r\nhello\r\n\r\n"))
    )
    assert (record.payload, record.fields["note"]) == (b"hello", "a b")


VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"hello")


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new), mtime=0)


CORRUPT_RECORDS = {
    "ends inside": VALID_RECORD[:-3],
    "incorrect data check": VALID_RECORD[:-8] + bytes(4) + VALID_RECORD[-4:],
    "have the digest sha256": make_modified_record(b"hello", b"jello"),
    "have the digest sha1": encode_record({"WARC-Payload-Digest": "sha1:00"}, b"hello"),
    "does not end where": make_modified_record(b"Length: 5", b"Length: 4"),
    "shorter than": make_modified_record(b"Length: 5", b"Length: 50"),
    "no Content-Length": make_modified_record(b"Length: 5", b"Length: -5"),
    "WARC version": make_modified_record(b"WARC/", b"ARC/"),
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_corrupt_record_error_includes_offset(complaint):
    with pytest.raises(WarcError, match=f"at byte {len(VALID_RECORD)} .*{complaint}"):
        list(read_records(BytesIO(VALID_RECORD + CORRUPT_RECORDS[complaint])))
