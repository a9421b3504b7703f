"""Rule-based quality filtering of documents and their hosts.

A host whose documents mostly fail the rules is rejected entirely. Its failure rate is first shrunk
towards the corpus mean, under a beta prior fitted to all hosts, so that a small host is not
rejected for a few bad pages. Everything runs in the JVM, and evaluation never shuffles the text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanbook.llm.documents import row_key
from spanbook.llm.expressions import (
    WORD_PATTERN,
    bind,
    null_to_empty,
    total,
    split_words,
)
from spanbook.operators.skew import Lookup
from spanbook.sources.scratch import materialise

# Characters common in markup and spam but rare in prose.
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = 4.0, 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds and the maximum failure rate per host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_duplicate_line_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_mean_word_length: int = 25
    max_host_failure_rate: float = 0.5

    def broken(self) -> Column:
        """Return the names of the rules that a row from :func:`measure` fails."""
        n_words = F.col("n_words")
        n_lines = F.col("n_lines")
        rules = {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * n_lines,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "long_words": F.col("word_chars") > self.max_mean_word_length * n_words,
        }
        return F.array_compact(
            F.array(*(F.when(fails, name) for name, fails in rules.items()))
        )


def evaluate_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the :func:`measure` columns and the filtering decision for each row of ``docs``.

    A row is ``kept`` if it has no ``broken_rules`` and its host is not ``host_rejected``. Null text
    has no words and fails as too short. Rows with a null host are subject only to the per-document
    rules. Duplicate rows are each counted.
    """
    metrics = materialise(
        measure(docs, host).withColumn("broken_rules", rules.broken())
    )
    host_stats = materialise(evaluate_hosts(metrics, rules.max_host_failure_rate))
    return (
        Lookup(host_stats.select("host", "host_failure_rate", "host_rejected"))
        .join(metrics, ["host"], "left")
        .fillna({"host_rejected": False})
        .withColumn("kept", (F.size("broken_rules") == 0) & ~F.col("host_rejected"))
    )


def drop_low_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_quality` keeps, with all their columns."""
    rejected_keys = Lookup(
        evaluate_quality(docs, host, rules).filter("NOT kept").select("row_key")
    ).table
    return docs.join(
        rejected_keys, row_key(docs) == rejected_keys["row_key"], "left_anti"
    )


def measure(docs: DataFrame, host: str | Column) -> DataFrame:
    """Return ``doc_id``, ``host``, ``row_key`` and the metrics used by the quality rules.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines containing a word,
    ``n_dup_lines`` those that duplicate an earlier line, and ``n_repeat_words`` the words covered
    by trigrams that occur more than once in the text.
    """

    def compute_word_metrics(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    def compute_line_metrics(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines)))
            .cast("long")
            .alias("n_dup_lines"),
        )

    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return docs.select(
        "doc_id",
        (F.col(host) if isinstance(host, str) else host).alias("host"),
        row_key(docs).alias("row_key"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        bind(split_words("text"), compute_word_metrics).alias("words"),
        bind(lines, compute_line_metrics).alias("lines"),
    ).select("doc_id", "host", "row_key", "n_symbols", "words.*", "lines.*")


def evaluate_hosts(metrics: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute ``n_docs``, ``n_failed``, ``host_failure_rate`` and ``host_rejected`` per ``host``.

    A host is rejected if its smoothed failure rate exceeds the threshold and is over two standard
    deviations above the corpus mean. If all hosts are equally bad, the host carries no signal.
    """
    host_counts = materialise(
        metrics.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("broken_rules") > 0).alias("n_failed"),
        )
    )
    prior_mean, prior_strength = fit_beta_prior(host_counts)
    posterior_strength = F.col("n_docs") + prior_strength
    rate = (F.col("n_failed") + prior_mean * prior_strength) / posterior_strength
    stddev = F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_rejected = (rate > max_failure_rate) & (rate - 2 * stddev > prior_mean)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit the prior mean and strength (alpha + beta) by the method of moments (Kleinman, 1973).

    The more overdispersed the host failure rates, the weaker the prior.
    """
    n = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = host_counts.agg(
        F.count("*"), F.sum(n), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n)
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not n_hosts:
        return 0.0, max_strength
    mean = n_failed / n_docs
    variance = mean * (1 - mean)
    overdispersion = weighted_sum_sq_rates - n_failed * mean - variance * (n_hosts - 1)
    if overdispersion <= 0:
        return mean, max_strength
    strength = (
        variance * (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)) / overdispersion - 1
    )
    return mean, min(max(strength, min_strength), max_strength)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted as longs, with a hash in the high bits and the position in the low bits. Only
    those sharing a hash are re-sorted as strings, so the count is exact with few string comparisons.
    """

    def encode_ngram(word: Column, pos: Column) -> Column:
        next_words = (words[pos + offset] for offset in range(1, REPEAT_WINDOW))
        return F.shiftleft(F.xxhash64(word, *next_words), 32) + pos

    def decode_ngram(encoded: Column) -> Column:
        pos = encoded.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = F.concat_ws(
            " ", *(words[pos + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("window"), pos.alias("at"))

    def count_newly_covered(starts: Column) -> Column:
        ngram_size = F.lit(REPEAT_WINDOW)
        return F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), ngram_size)
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = _find_duplicates_by_key(
        F.transform(first_words, encode_ngram),
        lambda encoded: F.shiftright(encoded, 32),
    )
    repeated = _find_duplicates_by_key(
        F.transform(candidates, decode_ngram), lambda candidate: candidate["window"]
    )
    return total(bind(F.sort_array(repeated["at"]), count_newly_covered))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements with a duplicate ``key``, which must be their primary sort key."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            prev_value = F.get(sorted_values, i - 1)
            next_value = F.get(sorted_values, i + 1)
            return (key(value) == key(prev_value)) | (key(value) == key(next_value))

        return F.filter(sorted_values, is_duplicate)

    return bind(F.sort_array(values), keep_duplicates)
