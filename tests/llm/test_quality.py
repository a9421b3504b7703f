"""Test quality metrics against a Python reference, and host filtering on synthetic hosts."""

import re
from collections import Counter

import numpy as np
import pytest

from spanbook.llm.quality import drop_low_quality, fit_beta_prior, evaluate_quality
from spanbook.llm.queries import quality_verdicts
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    words,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    )


def test_query_metrics_match_python_reference(spark, medium_tables, tmp_path):
    texts = [
        "a a a",
        "a a a a",
        "x\n \nx\n \nx\r\nx",
        *(generate_text(n, 60, 2 + n) for n in range(12)),
    ]
    rows = [
        *load_sample_documents(medium_tables),
        *make_edge_case_documents(),
        *enumerate(texts, start=5000),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    results = quality_verdicts(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:7] for row in results], [(row[0], *counts(row[1])) for row in rows]
    )
    assert not any(row.kept and row.base_failed for row in results)

    quality_labels = {
        doc_id: quality for doc_id, quality, _ in medium_tables.rows("labels")
    }
    base_passed_rows = [row for row in results if not row.base_failed]
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept) for row in base_passed_rows
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_host_is_rejected_only_with_sufficient_evidence(spark, shuffled_lookups):
    host_stats = {f"site {n}": (40, 2 + n % 5) for n in range(12)}
    host_stats |= {"spam": (40, 36), "unlucky": (3, 2), None: (40, 36)}
    rows = [
        (100 * host_index + n, "junk" if n < n_failed else generate_text(n, 60), host)
        for host_index, (host, (n_docs, n_failed)) in enumerate(host_stats.items())
        for n in range(n_docs)
    ]
    docs_df = documents(spark, rows)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [row for row in rows if row[1] != "junk" and row[2] != "spam"]
    assert_same_rows(filtered_df.select("doc_id", "text", "source"), expected)


def test_keeps_clean_documents_when_host_failure_rates_are_equally_high(spark):
    rows = [
        (n, "junk" if n % 10 else generate_text(n, 60), f"site {n % 3}")
        for n in range(300)
    ]
    filtered_df = (
        evaluate_quality(documents(spark, rows)).filter("kept").select("doc_id")
    )
    assert sorted(collect_tuples(filtered_df)) == [(n,) for n in range(0, 300, 10)]


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 200, 4000)
    n_failed = rng.binomial(n_docs, rng.beta(4, 16, len(n_docs)))
    hosts_df = create_df(
        spark, zip(n_docs.tolist(), n_failed.tolist()), "n_docs bigint, n_failed bigint"
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 20), rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).count() == 0
