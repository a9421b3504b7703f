"""Test substring deduplication against a brute-force count of every window."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spanbook.llm import queries, queries_sql
from spanbook.llm.arrays import splitmix64
from spanbook.llm.recompression import select_window_anchors
from spanbook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    run_sql,
    words,
)
from tests.support import assert_same_rows


def compute_expected_substring_dedup(rows, window):
    def get_ngrams(tokens):
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    tokenised_docs = [words(row[1]) for row in rows]
    ngram_counts = Counter(
        ngram for tokens in tokenised_docs for ngram in get_ngrams(tokens)
    )
    for row, tokens in zip(rows, tokenised_docs):
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(tokens))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        ]
        yield row[0], len(tokens), len(removed_positions), " ".join(remaining_words)


@pytest.mark.parametrize("window", [1, 12, 35])
def test_removes_exactly_the_words_in_repeated_windows(spark, window):
    rng = random.Random(window)
    passages = [generate_text(f"passage {length}", length) for length in range(30, 42)]
    texts = [
        *(
            f"{generate_text(n, n)} {passages[n // 2]} {generate_text(n + 900, 9)}"
            for n in range(24)
        ),
        *(
            f"{generate_text(n + 50, rng.randrange(60))}\n{generate_text('common', 60)}"
            for n in range(60)
        ),
        *(apply_random_edits(generate_text("near", 300), n, 3) for n in range(10)),
        *(generate_text(n + 200, 500, vocabulary=2) for n in range(6)),
        f"{generate_text('twice', 40)} between {generate_text('twice', 40)}",
        *("a " * 35, "b " * 36, "c " * 20 + "d " * 15, "c " * 25 + "d " * 18),
        *("e f " * 18, "g h " * 19, "i j k " * 400),
    ]
    rows = [*make_edge_case_documents(), *enumerate(texts)]
    deduped_df = remove_repeated_passages(documents(spark, rows), window)
    assert_same_rows(deduped_df, compute_expected_substring_dedup(rows, window))


small_vocabulary_documents = st.lists(st.integers(1, 4), max_size=40)


@given(
    small_vocabulary_documents.filter(len),
    small_vocabulary_documents,
    small_vocabulary_documents,
)
def test_window_anchor_is_independent_of_surrounding_tokens(window, prefix, suffix):
    def get_anchor(sequence, start):
        anchor_indices, anchor_hashes = select_window_anchors(
            splitmix64(np.array(sequence, np.uint64)), len(window)
        )
        return anchor_hashes[anchor_indices[start]]

    assert get_anchor(prefix + window + suffix, len(prefix)) == get_anchor(window, 0)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_sql(
        queries_sql.REPEATED_PASSAGES, "documents", sample_tables.path("documents")
    )
    assert_same_rows(queries.repeated_passages(spark, sample_tables.folder), expected)
