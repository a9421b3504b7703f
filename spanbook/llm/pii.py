"""Detect and redact personally identifiable information (PII).

Strict patterns find certain matches. Looser patterns generate many more candidate spans, which
boosted trees score on format and context and a calibrated threshold per kind filters. The trees are
evaluated as a Spark expression, so a corpus is redacted in a single JVM scan without a shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanbook.llm.boosting import BoostedTrees, logistic, fit_platt_scaling
from spanbook.llm.expressions import (
    Slicer,
    bind,
    null_to_empty,
    prefix_scan,
    with_slices,
)
from spanbook.llm.pii_candidates import (
    CERTAIN_RECOGNIZERS,
    CANDIDATE_RECOGNIZERS,
    KINDS,
    features,
    find_spans,
)
from spanbook.operators.barrier import with_pushdown_barrier

MAX_TRAINING_SPANS = 50_000


@dataclass(frozen=True)
class Detector:
    """A PII classifier: boosted trees, Platt scaling parameters and a threshold per kind."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def probability(self, span: Column) -> Column:
        """Return the calibrated probability that a candidate span is PII of its kind."""
        slope, intercept = self.calibration
        return 1 / (
            1 + F.exp(-slope * bind(features(span), self.trees.margin) - intercept)
        )

    def threshold(self, kind: Column) -> Column:
        """Return the minimum probability at which a span of ``kind`` is redacted."""
        return F.map_from_arrays(
            F.lit(KINDS), F.lit([self.thresholds[k] for k in KINDS])
        )[kind]


def fit_detector(
    labelled: DataFrame, precision: float = 0.98, max_spans: int = MAX_TRAINING_SPANS
) -> Detector:
    """Fit a detector on ``text`` and its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Trains on a pseudorandom sample of at most ``max_spans`` candidate spans. A quarter of them are
    held out to calibrate the scores and to select, for each kind, the lowest threshold of at least
    0.5 that achieves ``precision``.
    """
    span = F.col("span")

    def is_match(true_span: Column) -> Column:
        overlap = F.least(span["end"], true_span["end"]) - F.greatest(
            span["start"], true_span["start"]
        )
        return (true_span["kind"] == span["kind"]) & (
            5 * overlap >= 4 * (true_span["end"] - true_span["start"])
        )

    sample = (
        with_pushdown_barrier(labelled.select("text", "spans"), "text", "spans")
        .withColumn(
            "span", F.explode(find_spans(null_to_empty("text"), CANDIDATE_RECOGNIZERS))
        )
        .select(
            F.xxhash64("text").alias("lot"),
            "span",
            F.coalesce(F.exists("spans", is_match), F.lit(False)).alias("label"),
        )
        .orderBy("lot", "span", "label")
        .limit(max_spans)
        .select("lot", "span.kind", "label", features(span))
        .collect()
    )
    if len({row.label for row in sample}) < 2:
        raise ValueError(
            "the texts must hold both personal data and spans that only look like it"
        )
    text_hashes, kinds, labels, inputs = map(np.array, zip(*sample))
    held_out = text_hashes % 4 == 0
    trees = BoostedTrees.fit(inputs[~held_out], labels[~held_out])

    kinds, labels, margins = (
        kinds[held_out],
        labels[held_out],
        trees.margins(inputs[held_out]),
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probabilities = logistic(slope * margins + intercept)
    thresholds = {
        k: _select_threshold(probabilities[kinds == k], labels[kinds == k], precision)
        for k in KINDS
    }
    return Detector(trees, (slope, intercept), thresholds)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return the ``doc_id``, PII ``spans`` and ``redacted`` text for each row of ``docs``.

    Each span has a ``kind``, a code point range ``[start, end)``, a ``probability`` and a
    ``certain`` flag. Spans are sorted by start, then longest first. Spans flagged ``certain`` are
    always kept; others are dropped if contained in an earlier span. In the redacted text,
    overlapping spans are merged into one placeholder such as ``<EMAIL>``. Rows are processed
    independently, and null text is treated as empty.
    """
    text = F.col("text")

    def with_score(span: Column, probability: Column, is_certain: bool) -> Column:
        score_fields = probability.alias("probability"), F.lit(is_certain).alias(
            "certain"
        )
        return F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end")),
            *score_fields,
        )

    certain = F.transform(
        find_spans(text, CERTAIN_RECOGNIZERS),
        lambda span: with_score(span, F.lit(1.0), True),
    )
    candidates = F.transform(
        find_spans(text, CANDIDATE_RECOGNIZERS),
        lambda span: with_score(span, detector.probability(span), False),
    )
    accepted = F.filter(
        candidates, lambda s: s["probability"] >= detector.threshold(s["kind"])
    )
    spans = bind(_sort_spans(F.concat(certain, accepted)), _drop_nested_spans)
    with_spans = docs.select("doc_id", null_to_empty("text").alias("text")).withColumn(
        "spans", spans
    )
    return with_pushdown_barrier(with_spans, "spans").select(
        "doc_id", "spans", _redact_spans(text, F.col("spans")).alias("redacted")
    )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in [
        0.5,
        *np.unique(probabilities[(probabilities >= 0.5) & ~labels]) + 1e-9,
    ]:
        selected = labels[probabilities >= threshold]
        if selected.sum() >= precision * len(selected):
            break
    return float(threshold)


def _sort_spans(spans: Column) -> Column:
    def with_sort_key(span: Column) -> Column:
        sort_key = span["start"], -span["end"], ~span["certain"], -span["probability"]
        return F.struct(*sort_key, span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, plus a final entry covering all spans."""
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def _drop_nested_spans(spans: Column) -> Column:
    return bind(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans, lambda s, i: s["certain"] | (s["end"] > max_ends[i])
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact_text(slice_text: Slicer) -> Column:
        def redact_segment(max_end: Column, i: Column) -> Column:
            span = F.get(spans, i)
            placeholder = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(span.isNull(), slice_text(max_end, F.length(text))).when(
                span["start"] >= max_end,
                F.concat(slice_text(max_end, span["start"]), placeholder),
            )

        return F.concat_ws("", F.transform(_running_max_end(spans), redact_segment))

    return F.when(F.size(spans) == 0, text).otherwise(with_slices(text, redact_text))
