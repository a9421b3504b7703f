"""Exact deduplication using an extendible hash index (Fagin et al., TODS 1979).

Each text is keyed by its hash, and the key's leading bits select its bucket. The directory starts
with one bucket and splits any that exceed the byte limit, doubling when a split needs another bit.
Each bucket is a key range handled by one reduce task, which resolves collisions by chaining and
detects duplicates by comparing bytes. The hash determines partitioning only, never equality.

Each map task deduplicates its own rows before the shuffle, so even a text that makes up a third of
the table is sent to its reducer only once per map task.
"""

import hashlib
import json
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.llm.arrays import slice_batches_by_size
from spanbook.llm.documents import ROW_KEY_SCHEMA, filter_by_verdicts, row_key
from spanbook.llm.expressions import null_to_empty
from spanbook.operators.skew import Lookup
from spanbook.sources.files import FileSystem, escape_glob
from spanbook.sources.scratch import materialise_with_cleanup, materialise, scratch_path

KEY_BITS = 62
# The directory has at most 2 ** MAX_DEPTH one-byte slots, enough for 512 TiB in full buckets.
MAX_DEPTH = 22
BUCKET_BYTES = 128 << 20
# Loads are aggregated with this many more prefix bits than evenly loaded buckets would need.
_SPARE_BITS = 2
_SLICE_BYTES = 4 << 20
_BUCKETS, _DIRECTORY = "buckets", "directory.json"


class Directory:
    """Maps the leading ``depth`` bits of a key to a bucket, identified by its smallest key."""

    def __init__(self, local_depths: Sequence[int] = (0,)) -> None:
        self.local_depths = np.array(local_depths, np.int8)
        self.depth = len(local_depths).bit_length() - 1

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket ID for each key."""
        unused_bits = KEY_BITS - self.local_depths[
            keys >> (KEY_BITS - self.depth)
        ].astype(np.int64)
        return keys >> unused_bits << unused_bits

    def split(self, buckets: np.ndarray) -> None:
        """Split the given buckets in two, first doubling the directory if any has only one slot."""
        if (self.local_depths[buckets >> (KEY_BITS - self.depth)] == self.depth).any():
            self.local_depths = np.repeat(self.local_depths, 2)
            self.depth += 1
        slot_keys = np.arange(len(self.local_depths)) << (KEY_BITS - self.depth)
        self.local_depths[np.isin(self.buckets_of(slot_keys), buckets)] += 1

    def overfull(
        self, keys: np.ndarray, loads: np.ndarray, capacity: int
    ) -> np.ndarray:
        """Return the buckets where the total load of ``keys`` exceeds ``capacity``."""
        buckets, bucket_indices = np.unique(self.buckets_of(keys), return_inverse=True)
        return buckets[np.bincount(bucket_indices, loads, len(buckets)) > capacity]


@dataclass(frozen=True)
class HashIndex:
    """An index stored as key-sorted Parquet files in a shared folder, one entry per indexed row.

    A text is identified by ``key`` and ``link``, its position in the key's collision chain. The
    text itself is stored only in its first entry.
    """

    directory: Directory
    entries: DataFrame
    hash_bits: int

    def verdicts(self) -> DataFrame:
        """Return one verdict per indexed row; see :func:`find_exact_duplicates`."""
        join_keys = ["key", "task", "task_link"]
        duplicate_keys = materialise(
            self.entries.filter("link IS NULL").select(join_keys).distinct()
        )
        chained = self.entries.filter("link IS NOT NULL").drop("text")
        representatives = Lookup(duplicate_keys).join(chained, join_keys, "left_semi")
        duplicates = Lookup(
            materialise(representatives.select(*join_keys, "link", "text_sha256"))
        ).join(
            self.entries.filter("link IS NULL").select("row_key", *join_keys),
            join_keys,
            "inner",
        )
        rows = chained.select(duplicates.columns).unionByName(duplicates)

        doc_id = F.col("row_key.doc_id")
        groups = rows.groupBy("key", "link").agg(
            F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size")
        )
        duplicate_groups = Lookup(materialise(groups.filter("group_size > 1")))
        keep_id = F.coalesce("keep_id", doc_id)
        return duplicate_groups.join(rows, ["key", "link"], "left").select(
            doc_id.alias("doc_id"),
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            doc_id.eqNullSafe(keep_id).alias("kept"),
            "text_sha256",
            "row_key",
        )

    def unseen(self, docs: DataFrame) -> DataFrame:
        """Return the rows of a new batch whose text is not in the index."""
        indexed = self.entries.filter("text IS NOT NULL")
        text = null_to_empty(docs["text"])
        join_condition = (_key(text, self.hash_bits) == indexed["key"]) & (
            text == indexed["text"]
        )
        return docs.join(indexed, join_condition, "left_anti")


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, hash_bits: int = KEY_BITS
) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose texts are byte-identical.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest ID), ``group_size``,
    ``kept``, ``text_sha256`` and ``row_key``. Null and empty texts form one group. Duplicate rows
    are all counted and get the same verdict. A row with a null ID is kept only if every ID in its
    group is null.
    """
    spark = docs.sparkSession
    return materialise_with_cleanup(
        spark,
        lambda: build_index(
            docs, scratch_path(spark), bucket_bytes, hash_bits
        ).verdicts(),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping exactly one row with the largest ID in each group."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs))


def build_index(
    docs: DataFrame,
    index_path: str,
    bucket_bytes: int = BUCKET_BYTES,
    hash_bits: int = KEY_BITS,
) -> HashIndex:
    """Index all of ``docs`` at a new ``index_path``. Fewer ``hash_bits`` give longer chains."""
    spark = docs.sparkSession
    text = null_to_empty("text")
    keyed_docs = docs.select(
        row_key(docs).alias("row_key"),
        _key(text, hash_bits).alias("key"),
        text.alias("text"),
    )
    directory = grow_directory(keyed_docs, bucket_bytes)

    def deduplicate_map_side(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, positions, texts in _assign_chain_positions(batches):
            partition_ids = np.full(
                len(batch), TaskContext.get().partitionId(), np.int32
            )
            buckets = directory.buckets_of(batch["key"].to_numpy())
            yield _with_columns(
                batch,
                task=partition_ids,
                task_link=positions,
                bucket=buckets,
                text=texts,
            )

    def deduplicate_reduce_side(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, positions, texts in _assign_chain_positions(batches):
            digests = [
                _sha256(text)
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield _with_columns(
                batch,
                link=positions,
                text_sha256=pa.array(digests, pa.string()),
                text=texts,
            )

    base_schema = f"{ROW_KEY_SCHEMA}, key long, task int, task_link int, bucket long"
    # Sort in a total order so that a retried task assigns the same chain positions.
    sorted_docs = keyed_docs.sortWithinPartitions("key", "text", "row_key")
    map_output = sorted_docs.mapInArrow(
        deduplicate_map_side, f"{base_schema}, text string"
    )
    # Duplicates resolved map-side can go to any reducer, so spread them across partitions.
    partition_key = F.when(F.col("text").isNotNull(), F.col("bucket")).otherwise(
        F.xxhash64("row_key", "task")
    )
    entries = (
        map_output.repartition(partition_key)
        .sortWithinPartitions("key", "task", "task_link")
        .mapInArrow(
            deduplicate_reduce_side,
            f"{base_schema}, link int, text_sha256 string, text string",
        )
    )
    entries.write.parquet(posixpath.join(index_path, _BUCKETS))
    # Write the directory file last so that its presence marks the index as complete.
    metadata = json.dumps(
        {"hash_bits": hash_bits, "local_depths": directory.local_depths.tolist()}
    )
    FileSystem(spark, index_path).publish_text(
        posixpath.join(index_path, _DIRECTORY), metadata
    )
    return open_index(spark, index_path)


def open_index(spark: SparkSession, index_path: str) -> HashIndex:
    """Load the index that :func:`build_index` wrote to ``index_path``."""
    metadata = json.loads(
        FileSystem(spark, index_path).read_text(posixpath.join(index_path, _DIRECTORY))
    )
    entries = spark.read.parquet(escape_glob(posixpath.join(index_path, _BUCKETS)))
    return HashIndex(
        Directory(metadata["local_depths"]), entries, metadata["hash_bits"]
    )


def grow_directory(keyed_docs: DataFrame, bucket_bytes: int) -> Directory:
    """Split buckets until none exceeds ``bucket_bytes`` of text, counting each key once.

    Small inputs use smaller buckets so that every shuffle partition gets several. Only totals per
    key prefix are collected to the driver, at most 2 ** MAX_DEPTH of them.
    """
    key_sizes = materialise(
        keyed_docs.groupBy("key").agg((F.max(F.octet_length("text")) + 1).alias("size"))
    )
    num_partitions = int(
        keyed_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_bytes = key_sizes.agg(F.sum("size")).first()[0] or 0
    capacity = min(bucket_bytes, max(total_bytes // (4 * num_partitions), 1 << 16))

    directory = Directory()
    initial_depth = (total_bytes // capacity).bit_length() + _SPARE_BITS
    for depth in [*range(initial_depth, MAX_DEPTH, _SPARE_BITS), MAX_DEPTH]:
        prefix = F.shiftleft(F.shiftright("key", KEY_BITS - depth), KEY_BITS - depth)
        # A single long text cannot be split across buckets, so cap its load at half a bucket.
        load = F.sum(F.least("size", F.lit(capacity // 2)))
        prefix_loads = key_sizes.groupBy(prefix).agg(load).toArrow()
        prefixes, loads = (column.to_numpy() for column in prefix_loads.columns)
        while len(overfull := directory.overfull(prefixes, loads, capacity)):
            if directory.depth == depth:
                break
            directory.split(overfull)
        else:
            break
    return directory


def _key(text: Column, hash_bits: int) -> Column:
    leading_bits = F.shiftrightunsigned(F.xxhash64(text), 64 - hash_bits)
    return F.shiftleft(leading_bits, KEY_BITS - hash_bits)


def _assign_chain_positions(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, pa.Array]]:
    """Yield each batch, its collision chain positions, and its texts with repeats set to null.

    Input must be sorted by key. Rows with null text get a null position. Only the current key's
    chain is held in memory.
    """
    current_key, chain = None, []
    for batch in slice_batches_by_size(batches, "text", _SLICE_BYTES):
        positions = [None] * len(batch)
        first_indices = [None] * len(batch)
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        for i, (key, text) in enumerate(zip(batch["key"].to_pylist(), texts)):
            if text is None:
                continue
            if key != current_key:
                current_key, chain = key, []
            if text not in chain:
                chain.append(text)
                first_indices[i] = i
            positions[i] = chain.index(text)
        yield batch, pa.array(positions, pa.int32()), batch["text"].take(
            pa.array(first_indices, pa.int32())
        )


def _with_columns(
    batch: pa.RecordBatch, **new_columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    unchanged = {
        name: batch[name] for name in batch.column_names if name not in new_columns
    }
    return pa.record_batch(unchanged | new_columns)


def _sha256(text: bytes | None) -> str | None:
    return None if text is None else hashlib.sha256(text).hexdigest()
