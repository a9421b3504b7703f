"""Test hash-index deduplication against a reference that groups by text."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanbook.llm import queries, queries_sql
from spanbook.llm.exact_dedup import (
    KEY_BITS,
    Directory,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    open_index,
)
from tests.llm.corpus import documents, make_edge_case_documents, generate_text, run_sql
from tests.support import assert_same_rows, collect_tuples

ROWS = [
    *make_edge_case_documents(),
    *((doc_id, generate_text(doc_id % 40, 30)) for doc_id in range(100)),
    *((doc_id, "a flood of copies") for doc_id in range(100, 200)),
    *enumerate(["Case", "case", "case ", "é", "e\u0301", "case"], start=200),
]


def compute_expected_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for doc_id in ids:
            yield doc_id, canonical_id, len(ids), doc_id == canonical_id, sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(
    "hash_bits", [KEY_BITS, 2], ids=["full keys", "colliding keys"]
)
def test_groups_documents_by_identical_text(spark, hash_bits):
    result_df = find_exact_duplicates(
        documents(spark, ROWS), bucket_bytes=500, hash_bits=hash_bits
    )
    assert_same_rows(result_df.drop("row_key"), compute_expected_duplicates(ROWS))


def test_keeps_one_row_per_text(spark, shuffled_lookups):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {(row[0], row[4]) for row in compute_expected_duplicates(ROWS) if row[3]}
    assert_same_rows(
        deduped_df.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)),
        expected,
    )


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = Directory()
    quarter = 1 << KEY_BITS - 2
    depths = []
    for bucket in (0, 0, 2 * quarter):
        directory.split(np.array([bucket]))
        depths.append(directory.local_depths.tolist())
    assert depths == [[1, 1], [2, 2, 1, 1], [2, 2, 2, 2]]
    assert directory.buckets_of(np.array([5, 3 * quarter + 5])).tolist() == [
        0,
        3 * quarter,
    ]


def test_index_bounds_bucket_size_and_filters_seen_texts(spark, tmp_path):
    rows = [(doc_id, generate_text(max(doc_id, 400), 10)) for doc_id in range(1200)]
    index = build_index(documents(spark, rows), str(tmp_path), bucket_bytes=300)
    sizes_df = index.entries.groupBy("bucket").agg(F.sum(F.octet_length("text")))
    assert (
        index.directory.depth > 8
        and max(size for _, size in collect_tuples(sizes_df)) <= 300
    )
    assert index.entries.filter("text IS NOT NULL").count() == 800
    assert index.entries.filter("link IS NOT NULL").count() < 810

    incoming_df = documents(spark, [(1, rows[0][1]), (2, "new")])
    assert collect_tuples(
        open_index(spark, str(tmp_path)).unseen(incoming_df).select("doc_id")
    ) == [(2,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_tables):
    path = medium_tables.path("documents")
    assert_same_rows(
        queries.exact_duplicate_groups(spark, medium_tables.folder),
        run_sql(queries_sql.EXACT_DUPLICATE_GROUPS, "documents", path),
    )
