"""Test search pruning and check that rankings match the reference BM25 scores."""

import os
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest

from spanbook.llm import bm25, retrieval
from spanbook.llm.bm25 import IndexShard, Postings
from tests.llm.test_packing import (
    compute_reference_bm25_scores,
    build_corpus_statistics,
)
from tests.support import create_df, session_settings


def build_corpus_index(spark, docs, shard_tokens):
    rows = [(n, len(doc), np.array(doc, "<u2").tobytes()) for n, doc in enumerate(docs)]
    tokenised_df = create_df(
        spark, rows, "row_id bigint, doc_tokens bigint, ids binary"
    )
    return retrieval.CorpusIndex(
        tokenised_df, build_corpus_statistics(docs), shard_tokens
    )


def make_mixed_documents():
    """Generate documents of varied length, including duplicates, one with no shared terms and one with many terms."""
    rng = np.random.default_rng(1)
    docs = [(rng.zipf(1.2, 3 + n) % 2500).tolist() for n in range(150)]
    return [[2999], list(range(2500)), *docs, *[docs[40]] * 40]


def make_bilingual_documents():
    """Generate 60 documents of 30 tokens and 60 of 90 tokens; the groups share only term 0."""
    rng = np.random.default_rng(2)
    short_docs = [[0, *rng.integers(1, 40, 29).tolist()] for _ in range(60)]
    return short_docs + [[0, *rng.integers(300, 400, 89).tolist()] for _ in range(60)]


def test_search_prunes_documents_that_cannot_reach_top_k(spark, monkeypatch):
    rng = np.random.default_rng(0)
    related_docs = [rng.integers(0, 60, 50).tolist() for _ in range(40)]
    unrelated_docs = [[n, *rng.integers(100, 3000, 200).tolist()] for n in range(40)]
    short_docs = [[n % 60, 60] for n in range(200)]
    docs = related_docs + unrelated_docs + short_docs
    monkeypatch.setattr(retrieval, "_DOCS_AT_ONCE", 20)
    monkeypatch.setattr(retrieval, "HITS_PER_SEARCH", 20)
    index = build_corpus_index(spark, docs, shard_tokens=10**6)

    def from_bytes(data):
        postings = Postings.from_bytes(data)
        if postings.lengths.max() == 2:
            raise AssertionError("documents too short to be hits were read")
        return postings

    def from_postings(postings, corpus_stats):
        if set(postings.lengths) != {50}:
            raise AssertionError("unrelated documents were scored in full")
        return IndexShard.from_postings(postings, corpus_stats)

    monkeypatch.setattr(retrieval, "Postings", SimpleNamespace(from_bytes=from_bytes))
    monkeypatch.setattr(
        retrieval, "IndexShard", SimpleNamespace(from_postings=from_postings)
    )
    rankings = index.rankings([0, 1], np.ones(len(docs), bool))
    scores = compute_reference_bm25_scores(docs)
    for query_id in (0, 1):
        assert (
            rankings[query_id].tolist() == np.argsort(-scores[query_id])[:10].tolist()
        )


def test_search_skips_documents_in_another_language(spark, monkeypatch):
    docs = make_bilingual_documents()
    monkeypatch.setattr(retrieval, "_DOCS_AT_ONCE", 20)
    index = build_corpus_index(spark, docs, shard_tokens=10**6)

    def from_bytes(data):
        postings = Postings.from_bytes(data)
        if postings.lengths.max() > 30:
            raise AssertionError("documents in the other language were read")
        return postings

    monkeypatch.setattr(retrieval, "Postings", SimpleNamespace(from_bytes=from_bytes))
    rankings = index.rankings([0, 1], np.ones(len(docs), bool), 2)
    scores = compute_reference_bm25_scores(docs)
    for query_id in (0, 1):
        assert (
            rankings[query_id].tolist() == np.argsort(-scores[query_id])[:10].tolist()
        )


def test_finds_cross_topic_hits_as_index_shrinks(spark, monkeypatch):
    docs = make_bilingual_documents()
    docs += [
        docs[n] + docs[60 + n][: 9 * n] for n in range(10)
    ] + make_mixed_documents()[:40]
    monkeypatch.setattr(retrieval, "_DOCS_AT_ONCE", 8)
    index = build_corpus_index(spark, docs, shard_tokens=8000)
    scores = compute_reference_bm25_scores(docs).round(9)
    row_ids = np.arange(len(docs))
    candidate_mask = row_ids >= 0
    for removed_mask in (
        row_ids < 0,
        row_ids % 7 == 0,
        row_ids % 2 == 0,
        row_ids < 60,
        row_ids != 61,
    ):
        candidate_mask = candidate_mask & ~removed_mask
        index.keep_only(candidate_mask)
        rankings = index.rankings(row_ids[::-1].tolist(), candidate_mask, 10)
        for query_id in row_ids:
            expected = sorted(
                row_ids[candidate_mask], key=lambda row_id: -scores[query_id, row_id]
            )
            assert 0 < len(rankings[query_id])
            assert rankings[query_id].tolist() == expected[: len(rankings[query_id])]
    assert index.rankings([0], row_ids >= 0)[0].tolist() == [61]


def test_each_task_searches_one_shard_regardless_of_file_splits(spark):
    docs = make_mixed_documents()
    index = build_corpus_index(spark, docs, shard_tokens=5000)
    min_file_size = min(
        os.path.getsize(urlparse(uri).path) for uri in index._shards.inputFiles()
    )
    split_conf = {"spark.sql.files.maxPartitionBytes": str(min_file_size - 100)}
    with session_settings(spark, split_conf):
        hits_by_task = index._search(
            index._queries_of([2]), np.ones(len(docs), bool), len(docs)
        )
        assert {name: spark.conf.get(name) for name in split_conf} == split_conf
    n_hits = [np.count_nonzero(hits) for hits in hits_by_task]
    assert len(n_hits) == 4 and min(n_hits) > 30 and sum(n_hits) == len(docs)


def test_top_k_rankings_are_prefixes_of_full_rankings(spark, monkeypatch):
    docs = make_mixed_documents()
    monkeypatch.setattr(retrieval, "_DOCS_AT_ONCE", 11)
    monkeypatch.setattr(retrieval, "_BLOCKS_AT_ONCE", 2)
    index = build_corpus_index(spark, docs, shard_tokens=8000)
    scores = compute_reference_bm25_scores(docs).round(9)
    row_ids = np.arange(len(docs))
    for top_k, candidate_mask in (
        (1, row_ids >= 0),
        (30, row_ids % 3 > 0),
        (30, row_ids == 5),
    ):
        rankings = index.rankings(row_ids.tolist(), candidate_mask, top_k)
        for query_id in row_ids:
            expected = sorted(
                row_ids[candidate_mask], key=lambda row_id: -scores[query_id, row_id]
            )
            assert 0 < len(rankings[query_id]) < top_k + 30
            assert rankings[query_id].tolist() == expected[: len(rankings[query_id])]


@pytest.mark.parametrize("every", [1, 2, 5, 7, 1000])
def test_quantized_scores_are_within_error_bound(every):
    docs = make_mixed_documents()
    corpus_stats = build_corpus_statistics(docs)
    row_ids = np.arange(len(docs))
    terms, counts = zip(*(bm25.term_counts(np.array(doc)) for doc in docs))
    upper_bounds = [*map(corpus_stats.ceiling, terms, counts, map(len, docs))]
    scores = compute_reference_bm25_scores(docs)
    assert upper_bounds == pytest.approx(scores.max(axis=0))

    candidate_mask = row_ids % every == 0
    queries = bm25.QueryBatch(terms, corpus_stats)
    shard = bm25.QuantizedShard(
        bm25.Postings.of(terms, counts), candidate_mask, max(upper_bounds), corpus_stats
    )
    quantization_error = scores[:, candidate_mask] / shard.step - shard.step_table(
        queries, row_ids
    )
    assert (quantization_error > -0.1).all() and (
        quantization_error < queries.sizes[:, None] + 0.1
    ).all()
