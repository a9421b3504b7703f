"""Queries that apply the corpus operators to whole tables and report counts and digests.

Each query takes ``(spark, data_dir)`` and reads ``<data_dir>/<table>.parquet``. The digests allow
two runs to be compared without storing their text.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.llm import chat, warc
from spanbook.llm.exact_dedup import find_exact_duplicates
from spanbook.llm.html_extraction import extract_main_text
from spanbook.llm.minhash import SimilarityConfig
from spanbook.llm.mixing import Source, mix_sources
from spanbook.llm.near_dedup import find_near_duplicates
from spanbook.llm.packing import pack_documents
from spanbook.llm.pii import find_personal_data, fit_detector
from spanbook.llm.pii_candidates import CERTAIN_RECOGNIZERS, KINDS
from spanbook.llm.pii_examples import generate_synthetic_examples
from spanbook.llm.quality import evaluate_quality
from spanbook.llm.substring_dedup import remove_repeated_passages
from spanbook.sources.files import escape_glob
from spanbook.sources.landed import table_path
from spanbook.sources.scratch import materialise, scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(escape_glob(table_path(data_dir, table_name)))


def get_default_tokenizer_path() -> str:
    """Return the tokenizer file path, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def stepped_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign weights to ``sources`` by cycling through 1, 2 and 3."""
    return dict(zip(sources, cycle([1, 2, 3])))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    ).drop("row_key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; report words removed and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=35
    )
    return deduplicated.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def round_trip_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and report their turns and loss-masked text.

    Long conversations are formatted and parsed in parts. SHA-256 digests cannot be combined across
    parts, so the parsed text is concatenated at the end, only for hashing. Counts are summed over
    the parts, with the begin marker counted once per conversation.
    """

    def concat_parts(name: str) -> Column:
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", "lines", "loss")))
        return F.concat_ws("", sorted_parts[name]).alias(name)

    formatted = F.col("formatted")
    count_cols = ["n_turns", "formatted_chars", "loss_chars"]
    extra_begin_chars = F.when(F.col("part") > 0, len(chat.INSTRUCT.begin)).otherwise(0)
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    derived_cols = {
        "n_turns": F.size("turns").cast("long"),
        "formatted_chars": F.length(formatted).cast("long") - extra_begin_chars,
        "lines": F.concat_ws("", lines),
        "loss": F.concat_ws(
            "", chat.extract_masked_texts(formatted, F.col("loss_mask"))
        ),
    }
    parts = (
        chat.format_conversations(turns)
        .withColumn("turns", chat.INSTRUCT.parse(formatted))
        .withColumns(derived_cols)
        .withColumn("loss_chars", F.length("loss").cast("long"))
    )
    reassembled = (
        parts.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            concat_parts("lines"),
            concat_parts("loss"),
        )
    )
    return reassembled.unionByName(
        parts.filter("is_whole").select(reassembled.columns)
    ).select(
        "conv_id",
        "n_turns",
        F.sha2("lines", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, get_default_tokenizer_path(), END_OF_DOCUMENT_ID)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of those marked ``certain``."""

    def serialise_spans(spans: Column) -> Column:
        def to_sortable_label(span: Column) -> Column:
            label = F.concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "label"
            )
            return F.struct(
                F.array_position(F.lit(KINDS), span["kind"]), span["start"], label
            )

        return F.concat_ws(
            ",", F.sort_array(F.transform(spans, to_sortable_label))["label"]
        )

    def count_certain_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    docs = read_corpus_table(spark, data_dir, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(
        docs, fit_detector(generate_synthetic_examples(spark))
    ).select(
        "doc_id",
        *(count_certain_spans(recognizer.kind) for recognizer in CERTAIN_RECOGNIZERS),
        F.sha2(serialise_spans(certain_spans), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each record."""
    files = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), scratch_path(spark)
    )
    records = warc.read_archives(files).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to_record",
    )
    return warc.resolve_revisits(materialise(records), "payload_bytes").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it is too short or repetitive, and if it is kept."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit(["too_short", "repeated_words"])
    )
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.concat_ws(",", "broken_rules").alias("broken_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with stepped weights and report the number of words used from each document."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"), stepped_weights
    ).usage()


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document kept from that group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )
