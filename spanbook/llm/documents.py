"""Helpers for joining operator results, which omit the text, back to the source documents.

IDs may be null or duplicated, so the join key is ``row_key``: the ID plus a hash of the text.
Rows share a key only if both values match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanbook.operators.skew import Lookup
from spanbook.sources.scratch import materialise

ROW_KEY_SCHEMA = "row_key struct<doc_id: long, text_hash: long>"


def row_key(docs: DataFrame) -> Column:
    """Build the join key for ``docs``. It is a struct, so it matches even if the ID is null."""
    fields = docs["doc_id"].cast("long").alias("doc_id"), F.xxhash64(
        docs["text"]
    ).alias("text_hash")
    return F.struct(*fields)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and ``text`` for every row."""
    return docs.select(row_key(docs).alias("row_key"), "text")


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept``, with all columns, deduplicated by row key.

    ``verdicts`` must have ``row_key`` and ``kept`` for every row. Only rows with duplicate keys
    go through the deduplication aggregate.
    """
    dropped_or_duplicate_keys = materialise(
        verdicts.groupBy("row_key")
        .agg(F.count_if("kept").alias("n_kept"))
        .filter("n_kept != 1")
    )

    def join_on_row_key(keys: Lookup, how: str) -> DataFrame:
        return docs.join(keys.table, row_key(docs) == keys.table["row_key"], how)

    unique_docs = join_on_row_key(Lookup(dropped_or_duplicate_keys), "left_anti")
    duplicate_keys = Lookup(dropped_or_duplicate_keys.filter("n_kept > 1"))
    if duplicate_keys.is_empty:
        return unique_docs
    duplicates = join_on_row_key(duplicate_keys, "left_semi")
    row_struct = F.struct("*")
    deduplicated = duplicates.groupBy(row_key(duplicates)).agg(
        F.min_by(row_struct, F.to_json(row_struct)).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
