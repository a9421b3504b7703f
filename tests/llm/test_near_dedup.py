"""Test the MinHash similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from spanbook.llm import crowds, queries
from spanbook.llm.minhash import SimilarityConfig
from spanbook.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    compute_expected_near_duplicates,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    words,
)
from tests.support import assert_same_rows

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record how many rows each ``stray_tiles`` call assigns to tiles for pairwise comparison."""
    original_stray_tiles = crowds.stray_tiles
    counts = []

    def stray_tiles_spy(*args):
        tiles_df = original_stray_tiles(*args)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(crowds, "stray_tiles", stray_tiles_spy)
    return counts


def test_query_matches_brute_force_groups(spark, medium_tables):
    expected = compute_expected_near_duplicates(
        load_sample_documents(medium_tables), 3, 85
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, medium_tables.folder), expected
    )


def test_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    base_words = words(generate_text("edge", 102))
    chain_words = words(generate_text("chain", 400))
    rows = [
        *make_edge_case_documents(),
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:87])),
        (3, " ".join(base_words[16:])),
        *enumerate(["ONE", "one two", "One\n\ttwo", "two one", "É", "é"], start=10),
        *(
            (100 + step * 7 % 60, " ".join(chain_words[step * 5 :][:100]))
            for step in range(60)
        ),
        (None, " ".join(base_words)),
    ]
    expected = compute_expected_near_duplicates(rows, 3, 85)
    assert (2, 85, 1, False) in expected and (3, 84, 3, True) in expected
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), STRICT_SIMILARITY).drop("row_key"),
        expected,
    )


@pytest.mark.parametrize("block_docs", [4, 40])
def test_finds_all_matches_in_hot_bucket_spanning_many_blocks(
    spark, shuffled_lookups, block_docs
):
    original = generate_text("flood", 150)
    texts = [apply_random_edits(original, seed, 1 + seed % 5) for seed in range(150)]
    texts += [
        apply_random_edits(text, 1000 + seed, 2)
        for seed, text in enumerate(texts[4::5])
    ]
    rows = list(enumerate(reversed(texts)))
    expected = compute_expected_near_duplicates(rows, 3, 85)
    assert 10 < len({row[2] for row in expected}) < 100
    result_df = find_near_duplicates(
        documents(spark, rows), STRICT_SIMILARITY, block_docs
    )
    assert_same_rows(result_df.drop("row_key"), expected)


def test_variants_similar_only_to_original_skip_pairwise_comparison(spark, tiled_rows):
    original = generate_text("star", 300)
    rows = list(
        enumerate(
            [*(apply_random_edits(original, seed, 6) for seed in range(600)), original]
        )
    )
    assert (
        find_near_duplicates(documents(spark, rows), STRICT_SIMILARITY)
        .filter("kept")
        .count()
        == 1
    )
    assert sum(tiled_rows) == 0


def test_pages_sharing_long_boilerplate_skip_pairwise_comparison(spark, tiled_rows):
    def make_page(doc_id):
        unique_words = (f"page{doc_id}word{i}" for i in range(5 + doc_id * 11 % 56))
        return " ".join([generate_text("notice", 200), *unique_words])

    rows = [(doc_id, make_page(doc_id)) for doc_id in range(300)]
    expected = compute_expected_near_duplicates(rows, 3, 85)
    assert 100 < len({row[2] for row in expected}) < 200
    result_df = find_near_duplicates(
        documents(spark, rows), STRICT_SIMILARITY, block_docs=16
    )
    assert_same_rows(result_df.drop("row_key"), expected)
    assert sum(tiled_rows) == 0


def test_finds_all_matches_for_texts_with_only_common_clauses(spark, tiled_rows):
    def make_contract(doc_id):
        rng = random.Random(doc_id)
        clauses = sorted(rng.sample(range(24), rng.randint(3, 7)))
        suffix = generate_text(f"own {doc_id}", rng.choice([0, 0, 6, 14, 22]))
        return " ".join(
            [
                generate_text("preamble", 120),
                *(generate_text(clause, 12) for clause in clauses),
                suffix,
            ]
        )

    rows = [(doc_id, make_contract(doc_id)) for doc_id in range(240)]
    expected = compute_expected_near_duplicates(rows, 3, 85)
    assert 100 < len({row[2] for row in expected}) < 238
    result_df = find_near_duplicates(
        documents(spark, rows), STRICT_SIMILARITY, block_docs=6
    )
    assert_same_rows(result_df.drop("row_key"), expected)
    assert sum(tiled_rows) > 0


def test_keeps_one_row_per_group(spark):
    rows = [
        *make_edge_case_documents(),
        *((n, apply_random_edits(generate_text(n % 3, 200), n, 1)) for n in range(12)),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    reference_rows = compute_expected_near_duplicates(rows, 5, 80)
    expected = {row[:2] for row, reference in zip(rows, reference_rows) if reference[3]}
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_signature_match_counts_have_binomial_mean_and_variance():
    match_counts = []
    for seed in range(400):
        tokens = words(generate_text(seed, 3002 if seed % 40 == 0 else 202))
        texts = [
            " ".join(tokens),
            " ".join(tokens[: (len(tokens) - 2) * 85 // 100 + 2]),
        ]
        signature_a, signature_b = map(
            STRICT_SIMILARITY.signature, STRICT_SIMILARITY.hashed_sets(pa.array(texts))
        )
        match_counts.append((signature_a == signature_b).sum())
    assert np.mean(match_counts) == pytest.approx(96 * 0.85, abs=0.6)
    assert np.var(match_counts) == pytest.approx(96 * 0.85 * 0.15, rel=0.25)
    assert min(match_counts) >= STRICT_SIMILARITY.min_matches


def test_rejects_signature_too_short_for_threshold():
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(percent=30, coordinates=8)
