"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the full output of the previous
stage. All stages except the last preserve the ``documents`` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.llm.exact_dedup import drop_exact_duplicates
from spanbook.llm.mixing import mix_sources
from spanbook.llm.near_dedup import drop_near_duplicates
from spanbook.llm.packing import pack_documents
from spanbook.llm.quality import drop_low_quality
from spanbook.llm.queries import (
    END_OF_DOCUMENT_ID,
    get_default_tokenizer_path,
    read_corpus_table,
    stepped_weights,
)
from spanbook.sources.scratch import materialise_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    mixed_df = mix_sources(docs, stepped_weights).documents()
    if "n_chars" not in mixed_df.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack lexically similar ones together, returning one row per chunk."""
    return pack_documents(docs, get_default_tokenizer_path(), END_OF_DOCUMENT_ID)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
