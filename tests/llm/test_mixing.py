"""Test that source mixing meets its targets and preserves the input text."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from spanbook.llm.mixing import (
    MixConfig,
    mix_sources,
    permute_indexes,
    allocate_by_weight,
)
from spanbook.llm.queries import source_mix, stepped_weights
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    load_sample_documents,
    words,
)
from tests.support import assert_same_rows, largest_partition_share, collect_tuples


def compute_expected_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    weights = stepped_weights(
        sorted(sizes, key=lambda source: (source is None, source))
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        per_weight = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * per_weight > 3 * sizes[s]
        }
        if not over_cap:
            return sizes, capped | {
                s: weight * per_weight for s, weight in uncapped.items()
            }
        capped |= over_cap


def assert_meets_targets(usage, rows):
    sizes, targets = compute_expected_targets(rows)
    expected = [
        (n, len(words(text)), sizes[s], float(targets[s])) for n, text, s in rows
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    sampled_counts = Counter()
    for row in usage:
        sampled_counts[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def test_query_meets_per_source_targets(spark, medium_tables):
    usage = source_mix(spark, medium_tables.folder).collect()
    assert_meets_targets(usage, load_sample_documents(medium_tables))


def test_mix_of_edge_case_rows_is_independent_of_input_order(spark):
    rows = [
        *make_edge_case_documents(),
        (1, "", "wordless"),
        (2, "a b", "😀"),
        (3, "c", "\uffff"),
    ]
    rows += [(4, "a flood of one row", "c")] * 500
    mix = mix_sources(documents(spark, rows), stepped_weights)
    usage = mix.usage().collect()
    assert_meets_targets(usage, rows)
    reordered_mix = mix_sources(
        documents(spark, rows[::-1]).repartition(3), stepped_weights
    )
    assert_same_rows(reordered_mix.usage(), usage)

    mixed_df = mix.documents()
    assert mixed_df.columns == mix.docs.columns
    assert sum(len(words(row.text)) for row in mixed_df.collect()) == sum(
        row.taken for row in usage
    )


def test_duplicate_rows_do_not_skew_text_lookup(spark, plain_shuffles):
    rows = [(0, "flood", "a")] * 6000 + [(n, f"word{n}", "a") for n in range(1, 6000)]
    mixed_df = mix_sources(documents(spark, rows), {"a": 1}).documents()
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), rows)
    assert largest_partition_share(mixed_df) < 0.25


def test_blocks_and_documents_contain_sampled_words(spark):
    rows = [
        (n, "\n".join(f"{n}:{i}" for i in range(n % 37)), "abbbbbbccc"[n % 10])
        for n in range(900)
    ]
    config = MixConfig(block_words=8, shard_blocks=10)
    mix = mix_sources(documents(spark, rows), {"a": 1, "b": 2, "c": 1}, config)
    blocks = mix.blocks().collect()
    mixed_docs = mix.documents().collect()
    word_counts = Counter(word for block in blocks for word in words(block.text))
    assert word_counts == Counter(
        word for row in mixed_docs for word in words(row.text)
    )
    assert all(row.text in rows[row.doc_id][1] for row in mixed_docs)
    for doc_id, n_sampled in collect_tuples(mix.usage().select("doc_id", "taken")):
        assert n_sampled == sum(word_counts[word] for word in words(rows[doc_id][1]))

    epochs = defaultdict(set)
    for _, text, source in rows:
        epochs[source] |= {word_counts[word] for word in words(text)}
    assert epochs == {"a": {2, 3}, "b": {0, 1}, "c": {0, 1}}
    assert sum(len(words(block.text)) != 8 for block in blocks) <= 5
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    b_per_shard = list(
        Counter(block.shard for block in blocks if block.source == "b").values()
    )
    assert (
        np.mean(b_per_shard) == pytest.approx(5, abs=0.2)
        and 1.5 < np.var(b_per_shard) < 3.5
    )


def test_empty_input_returns_no_rows(spark):
    mix = mix_sources(documents(spark, []), stepped_weights)
    assert mix.usage().count() == mix.documents().count() == 0


def test_redistributes_allocation_above_cap():
    assert allocate_by_weight(100, [1, 1, 2, 0], [10, 28, 500, 500]) == pytest.approx(
        [10, 28, 62, 0]
    )
    assert allocate_by_weight(100, [1, 1], [10, 20]) == [10, 20]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_yields_valid_permutation(size):
    permutations = [
        permute_indexes(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2**63)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or permutations[0] != permutations[1]
