"""Test PII detection against reference regular expressions and on held-out sentences.

All addresses, numbers and keys here are synthetic.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanbook.llm.boosting import BoostedTrees
from spanbook.llm.pii import find_personal_data, fit_detector
from spanbook.llm.pii_examples import generate_synthetic_examples
from spanbook.llm.queries import personal_data_spans
from tests.llm.corpus import documents, make_edge_case_documents, load_sample_documents
from tests.support import assert_same_rows, collect_tuples


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_query_reports_validated_spans(spark, medium_tables):
    texts = {doc_id: text for doc_id, text, _ in load_sample_documents(medium_tables)}
    rows = personal_data_spans(spark, medium_tables.folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_validated_pii_spans(texts[row.doc_id])
        labels = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(labels).encode()).hexdigest()
        assert set(labels) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])


def test_validated_spans_match_reference_on_fuzzed_and_large_texts(spark, detector):
    rng = random.Random(0)
    fragments = "a@b.c @ . + - ( 😀 _ x 1.2.3.4 255 0256 007 4111111111111111 +1234567 89".split()
    texts = ["".join(rng.choices([*fragments, " ", "\n"], k=12)) for _ in range(2000)]
    texts += [
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "é 10.0.0.1; " * 3000,
        "a@b.c+d@e.f_g@h.i",
    ]
    pii_df = find_personal_data(documents(spark, list(enumerate(texts))), detector)
    assert_same_rows(
        pii_df.select("doc_id", F.inline("spans"))
        .filter("certain")
        .drop("probability", "certain"),
        [
            (doc_id, *span)
            for doc_id, text in enumerate(texts)
            for span in find_validated_pii_spans(text)
        ],
    )


def test_redaction_depends_on_context(spark, detector):
    redactions = {
        "\ufeff😀 Write to ann@mail.example.": "\ufeff😀 Write to <EMAIL>.",
        "I am jo.doe [at] post [dot] org, yes": "I am <EMAIL>, yes",
        "Email me at jo.doe@post.example": "Email me at <EMAIL>",
        "Email me at jo.doe(at)post.org": "Email me at <EMAIL>",
        "Please call 2025550143 today": "Please call <PHONE> today",
        "Dial (202) 555-0143 or +44 20 7946 0000": "Dial <PHONE> or <PHONE>",
        "My card: 1234 5678 9012 3456.": "My card: <CARD>.",
        "SSN 078-05-1120 was lost": "SSN <SSN> was lost",
        "seen from 2001:db8::ff00:42 twice": "seen from <IP> twice",
        f'token = "{"0a1b" * 10}"': 'token = "<SECRET>"',
        "4111111111111111@10.0.0.1 overlaps": "<EMAIL> overlaps",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        f"see commit {'0a1b' * 10} for more",
        "On 2021-03-04 we sold 1.250.000 units, version 2.0.",
        "We met at home. Then at noon we left.",
    ]
    redactions |= dict(zip(non_pii_texts, non_pii_texts))
    pii_df = find_personal_data(documents(spark, list(enumerate(redactions))), detector)
    assert sorted(collect_tuples(pii_df.select("doc_id", "redacted"))) == [
        *enumerate(redactions.values())
    ]


def test_recall_and_precision_on_held_out_sentences(spark, detector):
    examples = generate_synthetic_examples(spark, 3000, seed=1).collect()
    rows = [(doc_id, example.text) for doc_id, example in enumerate(examples)]
    results = find_personal_data(documents(spark, rows), detector).collect()
    pii_doc_ids = {doc_id for doc_id, example in enumerate(examples) if example.spans}
    model_flagged_ids = {
        row.doc_id for row in results if any(not span.certain for span in row.spans)
    }
    assert len(
        pii_doc_ids & {row.doc_id for row in results if row.spans}
    ) >= 0.97 * len(pii_doc_ids)
    assert len(pii_doc_ids & model_flagged_ids) >= 0.97 * len(model_flagged_ids)


def test_edge_case_documents_are_not_redacted(spark, detector):
    pii_df = find_personal_data(documents(spark, make_edge_case_documents()), detector)
    expected = [(doc_id, text or "") for doc_id, text, _ in make_edge_case_documents()]
    assert_same_rows(pii_df.select("doc_id", "redacted"), expected)
    assert find_personal_data(documents(spark, []), detector).collect() == []


def test_boosted_tree_margins_match_between_spark_and_numpy(spark):
    features = np.random.default_rng(0).integers(0, 6, (500, 4))
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 3)
    trees = BoostedTrees.fit(features[:400], labels[:400], n_trees=10, depth=3)
    test_df = spark.createDataFrame(zip(features[400:].tolist()), "features array<int>")
    margins = np.ravel(collect_tuples(test_df.select(trees.margin(F.col("features")))))
    assert margins == pytest.approx(trees.margins(features[400:]))
    assert ((margins > 0) == labels[400:]).all()
