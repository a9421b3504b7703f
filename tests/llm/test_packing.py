"""Test that packing round-trips the tokenizer output and index scores match the BM25 formula."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from spanbook.llm import bm25, packing, retrieval
from spanbook.llm.bm25 import CorpusStatistics, IndexShard
from spanbook.llm.packing import pack_documents, padded, assemble_sequences
from spanbook.llm.queries import get_default_tokenizer_path, packed_pieces
from spanbook.llm.tokens import Encoder
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def plain_words(ids_of):
    """Return single-token words sorted by token ID."""
    vocabulary = Tokenizer.from_file(get_default_tokenizer_path()).get_vocab()
    words = filter(str.isalpha, sorted(vocabulary, key=vocabulary.get))
    return [word for word in words if len(word) > 3 and len(ids_of(word)) == 2]


def group_and_validate_pieces(pieces, key_col, offset_col):
    """Group pieces by ``key_col`` and assert that no group has gaps or overlaps."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [p[offset_col] for p in group] == [
            0,
            *accumulate(p.length for p in group[:-1]),
        ]
    return groups


def unpack_token_ids(pieces):
    return tuple(
        np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()
    )


def compute_reference_bm25_scores(docs):
    """Return the BM25 score of each document (column), using each document as a query (row)."""
    term_freqs = [Counter(doc) for doc in docs]
    avg_length = sum(map(len, docs)) / len(docs)
    doc_freqs = Counter(term for tf in term_freqs for term in tf)

    def score_term(term, tf):
        idf = math.log(
            1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_length))
        )

    doc_weights = [{term: score_term(term, tf) for term in tf} for tf in term_freqs]
    return np.array(
        [
            [sum(weights.get(t, 0) for t in query) for weights in doc_weights]
            for query in term_freqs
        ]
    )


def build_corpus_statistics(docs):
    doc_freqs = np.bincount([term for doc in docs for term in set(doc)])
    return CorpusStatistics.of(doc_freqs, len(docs), sum(map(len, docs)))


def build_index_shard(docs, corpus):
    return IndexShard(
        np.concatenate(docs), np.array([len(doc) for doc in docs]), corpus
    )


def test_query_packs_each_token_once_with_minimal_padding(spark, medium_tables, ids_of):
    pieces = packed_pieces(spark, medium_tables.folder).collect()
    by_document = group_and_validate_pieces(pieces, "doc_id", "start")
    for doc_id, text, _ in load_sample_documents(medium_tables):
        ids = np.array(ids_of(text), "<u4")
        assert sum(piece.length for piece in by_document[doc_id]) == len(ids)
        for piece in by_document[doc_id]:
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
            assert piece.doc_tokens == len(ids)
    by_sequence = group_and_validate_pieces(pieces, "sequence_id", "offset")
    sizes = sorted(
        sum(piece.length for piece in group) for group in by_sequence.values()
    )
    assert set(sizes[1:]) == {2048}


def test_edge_case_rows_round_trip_across_shards(spark, ids_of):
    rows = [*make_edge_case_documents(), *[(1, generate_text("flood", 30))] * 300]
    packed_df = pack_documents(
        documents(spark, rows), get_default_tokenizer_path(), 1, 128, shard_tokens=4000
    )
    pieces = packed_df.collect()
    by_row = group_and_validate_pieces(pieces, "row_id", "start")
    restored = [(group[0].doc_id, unpack_token_ids(group)) for group in by_row.values()]
    assert Counter(restored) == Counter((row[0], tuple(ids_of(row[1]))) for row in rows)
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 1}) > 5

    windows = {
        key: unpack_token_ids(group)
        for key, group in group_and_validate_pieces(
            pieces, "sequence_id", "offset"
        ).items()
    }
    assert max(map(len, windows.values())) == 128
    assert {
        row.sequence_id: unpack_token_ids([row])
        for row in assemble_sequences(packed_df).collect()
    } == windows


def test_packs_same_topic_documents_together(spark):
    topics = [
        "apple pear plum cherry",
        "tiger lion wolf bear",
        "piano violin flute drum",
    ]
    rows = [
        (n, f"the {topics[n % 3]} and {topics[n % 3].split()[n % 4]}")
        for n in range(120)
    ]
    packed_df = pack_documents(
        documents(spark, rows), get_default_tokenizer_path(), 1, window=32
    )
    windows = assemble_sequences(packed_df).collect()
    assert len(windows) == 30
    assert all(
        len({doc_id % 3 for doc_id in window.doc_ids}) == 1 for window in windows
    )


def test_retrieves_nearest_neighbour_across_shards(spark, ids_of, plain_words):
    # All texts share the same most frequent word, so only the other words identify the duplicates.
    texts = [
        " ".join(plain_words[-1:] * 5 + plain_words[n % 8 * 10 :][:10])
        for n in range(16)
    ]
    neighbour_scores = compute_reference_bm25_scores([*map(ids_of, texts)]) * (
        1 - np.eye(16)
    )
    assert neighbour_scores.argmax(axis=1).tolist() == [(n + 8) % 16 for n in range(16)]
    docs_df = documents(spark, list(enumerate(texts)))
    packed_df = pack_documents(
        docs_df, get_default_tokenizer_path(), 1, window=32, shard_tokens=128
    )
    windows = sorted(
        window.doc_ids for window in assemble_sequences(packed_df).collect()
    )
    assert windows == [[n, n + 8] for n in range(8)]


def test_always_selects_highest_scoring_unused_document(
    spark, ids_of, plain_words, monkeypatch
):
    # A low hit limit exhausts the rankings, forcing seed documents to be queried again.
    monkeypatch.setattr(retrieval, "HITS_PER_SEARCH", 24)
    texts = (
        random.Random(n % 50).choices(plain_words[:150], k=5 + n % 25)
        for n in range(70)
    )
    rows = list(enumerate(map(" ".join, texts)))
    docs = [ids_of(text) for _, text in rows]
    window_size = sum(map(len, docs)) // 33
    scores = compute_reference_bm25_scores(docs).round(9)
    unused = list(range(len(docs)))
    streams = [[], []]

    def append_document(stream, row):
        unused.remove(row)
        stream += [row] * len(docs[row])
        if unused and len(stream) % window_size == 0:
            append_document(stream, unused[0])

    def get_window_start(stream):
        return len(stream) // window_size * window_size

    for stream in streams:
        append_document(stream, unused[0])
    while unused:
        for stream in streams:
            start = get_window_start(stream)
            while unused and get_window_start(stream) == start:
                append_document(
                    stream, max(unused, key=lambda row: scores[stream[start], row])
                )
    expected = [row for stream in streams for row in stream[: get_window_start(stream)]]
    expected += [
        row for stream in streams for row in stream[get_window_start(stream) :]
    ]

    packed_df = pack_documents(
        documents(spark, rows), get_default_tokenizer_path(), 1, window_size, 1000
    )
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    assert [piece.doc_id for piece in pieces for _ in range(piece.length)] == expected


def test_search_does_not_rebuild_inverted_index(spark, monkeypatch):
    rng = np.random.default_rng(0)
    docs = [(rng.zipf(1.2, 5 + n % 60) % 3000).tolist() for n in range(200)]
    docs += [docs[7]] * 3 + [[1] * 70_000]
    corpus = build_corpus_statistics(docs)
    rows = [(n, len(doc), np.array(doc, "<u2").tobytes()) for n, doc in enumerate(docs)]
    tokenized_df = create_df(
        spark, rows, "row_id bigint, doc_tokens bigint, ids binary"
    )
    # Give each task several blocks and more hits than its result limit.
    monkeypatch.setattr(retrieval, "_DOCS_AT_ONCE", 16)
    monkeypatch.setattr(retrieval, "HITS_PER_SEARCH", 120)
    index = retrieval.CorpusIndex(tokenized_df, corpus, shard_tokens=50_000)

    def fail_if_called(ids):
        raise AssertionError("tokens were counted during a search")

    monkeypatch.setattr(bm25, "term_counts", fail_if_called)
    seeds = [0, 7, 203]
    candidate_mask = np.arange(len(docs)) % 3 > 0
    rankings = index.rankings(seeds, candidate_mask)
    scores = compute_reference_bm25_scores(docs).round(9)
    for seed in seeds:
        expected = sorted(
            np.flatnonzero(candidate_mask), key=lambda row: -scores[seed, row]
        )
        assert len(rankings[seed]) >= 20
        assert rankings[seed].tolist() == expected[: len(rankings[seed])]


def test_pruning_used_documents_from_index_preserves_output(
    spark, plain_words, monkeypatch
):
    texts = (
        random.Random(n).choices(plain_words[n % 2 * 80 :][:90], k=20)
        for n in range(60)
    )
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    expected = sorted(
        pack_documents(docs_df, get_default_tokenizer_path(), 1, 128, 500).collect()
    )
    original_keep_only = retrieval.CorpusIndex.keep_only
    retained_counts = []

    def keep_only_spy(index, candidate_mask):
        retained_counts.append(candidate_mask.sum())
        original_keep_only(index, candidate_mask)

    monkeypatch.setattr(retrieval.CorpusIndex, "keep_only", keep_only_spy)
    monkeypatch.setattr(retrieval, "_DOCS_AT_ONCE", 6)
    monkeypatch.setattr(packing, "_LAST_TOKENS", 0)
    assert (
        sorted(
            pack_documents(docs_df, get_default_tokenizer_path(), 1, 128, 500).collect()
        )
        == expected
    )
    assert len(retained_counts) >= 3


def test_batch_scores_match_per_query_scores():
    rng = np.random.default_rng(0)
    docs = [(rng.zipf(1.2, 40) % 3000).tolist() for _ in range(100)]
    docs += [list(range(1500))] * 10
    scores = build_index_shard(docs, build_corpus_statistics(docs)).score_table(
        [np.unique(doc) for doc in docs]
    )
    assert scores == pytest.approx(compute_reference_bm25_scores(docs))


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(documents(spark, []), get_default_tokenizer_path(), 1).count()
        == 0
    )


def test_scores_match_bm25_formula():
    docs = [[0, 1, 1, 2], [1, 3], [2, 2, 2, 3, 3, 4]]
    corpus = CorpusStatistics.of(np.array([1, 2, 2, 2, 1]), n_docs=3, n_tokens=12)
    index = IndexShard(np.concatenate(docs), np.array([4, 2, 6]), corpus)

    def score_term(doc, term):
        count = doc.count(term)
        return (
            math.log(1 + 1.5 / 2.5)
            * count
            * 2.2
            / (count + 1.2 * (0.25 + 0.75 * len(doc) / 4))
        )

    expected = [score_term(doc, 1) + score_term(doc, 3) for doc in docs]
    assert index.scores(np.array(docs[1])) == pytest.approx(expected)


def test_scores_all_terms_of_long_query():
    rare = list(range(20))
    common = list(range(20, 200))
    docs = [rare * 3 + common, rare, common, common, [200], [201]]
    scores = build_index_shard(docs, build_corpus_statistics(docs)).scores(
        np.array(docs[0])
    )
    assert scores == pytest.approx(compute_reference_bm25_scores(docs)[0])
    assert scores[2] > scores[1]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_tokenizer_ids(name, by_word):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, max_known_words=8)
    assert encoder.goes_by_word == by_word
    texts = [
        None,
        "",
        "It's 'll ΟΔΟΣ İ e \u0301",
        "a<|endoftext|>b  \x85 \u200b",
        "日本 12,5\x0b!",
    ]
    for batch in (texts, texts[::-1], [" "], ["~ a~b c"], texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(batch))] == expected


def test_case_and_punctuation_variants_share_cache_entry(ids_of):
    encoder = Encoder(Path(get_default_tokenizer_path()).read_text(encoding="utf-8"))
    text = "Tables tables, TABLES. tables. Tables, tables"
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)[:-1]
    assert sorted(encoder._words.to_pylist()) == ["", ",", ".", "tables"]


@pytest.mark.parametrize(
    "alter",
    [
        lambda tokenizer: None,
        lambda tokenizer: tokenizer.add_tokens(["ab."]),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.BertNormalizer()
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
    ],
    ids=["as_given", "added_word", "cased", "without_accents", "marks_in_words"],
)
def test_stem_and_suffix_encoding_matches_whole_word_encoding(alter):
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    alter(tokenizer)
    # Synthetic input: random letters, accents, punctuation and other symbols.
    alphabet = [*"abstABSéÉßÿñÞ×İΣ\u0301'7~-.,:;!?\xa0", *" " * 8, "<|endoftext|>"]
    texts = ["".join(random.Random(n).choices(alphabet, k=n)) for n in range(300)]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in Encoder(tokenizer.to_str()).encode(pa.array(texts))
    ] == expected


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(n, np.arange(n, dtype="<u4").tobytes()) for n in (1, 3, 4, 6, 8)]
    padded_df = padded(
        create_df(spark, rows, "sequence_id bigint, token_ids binary"), 300, window=8
    )
    ids = {
        row.n_tokens: np.frombuffer(row.token_ids, "<u4").tolist()
        for row in padded_df.collect()
    }
    assert ids == {
        1: [0],
        3: [0, 1, 2, 300, 300, 300, 300, 300],
        4: [0, 1, 2, 3],
        6: [0, 1, 2, 3, 4, 5, 300, 300],
        8: [0, 1, 2, 3, 4, 5, 6, 7],
    }
