"""Mix sources according to target weights, in blocks with a fixed word count.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples its slot count per source from a multinomial distribution. Sampling
   consumes the source quotas, so shard composition is random but the totals are fixed.
3. A keyed permutation, different for each epoch, maps a source's n-th slot to a block. No block
   repeats until all others have been used, and tasks do not need to coordinate.
4. Slots are joined to blocks by index.

These steps shuffle only metadata. Texts are fetched at the end in a single join.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanbook.llm.arrays import expand_ranges, splitmix64
from spanbook.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bind,
    extract_matches,
    split_words,
)
from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.sources.scratch import materialise

# The mix plan has one row per source and is broadcast to every task.
MAX_SOURCES = 100_000
_SHARDS_PER_DRAW = 64

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# A non-empty row is uniquely identified by its word range within its source.
_POSITION_COLUMNS = ["source_number", "offset", "size"]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``share`` of all words to sample, epoch limit, and block and shard sizes."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A sampled mix: the row ``layout`` of ``docs`` and the ``pieces`` sampled from those rows."""

    docs: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the word usage of each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        sampled_counts = self.pieces.groupBy(_POSITION_COLUMNS).agg(
            F.sum("length").alias("taken")
        )
        return (
            self.layout.join(sampled_counts, _POSITION_COLUMNS, "left")
            .fillna({"taken": 0})
            .select("key.doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return training blocks: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``text``."""
        pieces = self._with_text(self.pieces, "shard", "slot")
        part = F.struct("offset", "row.doc_id", "text")
        return (
            pieces.groupBy("shard", "slot", "row.source")
            .agg(F.sort_array(F.collect_list(part)).alias("parts"))
            .withColumn("doc_ids", F.col("parts.doc_id"))
            .withColumn("text", F.concat_ws("\n", "parts.text"))
            .drop("parts")
        )

    def documents(self) -> DataFrame:
        """Return the mix with the schema of ``docs``, repeating a row per epoch that samples it.

        If an epoch samples only part of a row, each contiguous word range becomes its own row.
        """
        running_window = Window.partitionBy(*_POSITION_COLUMNS).orderBy(
            "epoch", "start"
        )
        segment_id = (
            F.col("start") + F.col("length") - F.sum("length").over(running_window)
        )
        segments = (
            self.pieces.withColumn("stretch", segment_id)
            .groupBy(*_POSITION_COLUMNS, "key", "epoch", "stretch")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"))
        )
        row = F.col("row").withField("text", F.col("text"))
        return self._with_text(segments).select(row.alias("row")).select("row.*")

    def _with_text(self, pieces: DataFrame, *extra_cols: str) -> DataFrame:
        """Add each piece's full input ``row`` and ``text`` slice, splitting each text only once."""
        text = F.col("row.text")
        row_pieces = F.col("pieces")

        def is_full_row(piece: Column) -> Column:
            return piece["length"] == F.col("size")

        def slice_pieces(words: Column) -> Column:
            def add_text(piece: Column) -> Column:
                part = F.concat_ws(
                    "", F.slice(words, piece["start"] + 1, piece["length"])
                )
                piece_text = F.when(is_full_row(piece), text).otherwise(
                    F.btrim(part, F.lit(" \t\n\v\f\r"))
                )
                return piece.withField("text", piece_text)

            return F.transform(row_pieces, add_text)

        rows = self.docs.select(
            _content_key(self.docs).alias("key"), F.struct("*").alias("row")
        )
        words = F.when(
            ~F.forall(row_pieces, is_full_row),
            extract_matches(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"),
        )
        # Sort so that a row's salt is deterministic across task retries.
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("start", "length", *extra_cols))
        )
        grouped = pieces.groupBy(*_POSITION_COLUMNS, "key").agg(
            sorted_pieces.alias("pieces")
        )
        hot_keys = find_hot_keys(self.layout, ["key"])
        joined = salted_join(
            grouped, rows.dropDuplicates(["key"]), ["key"], "inner", hot_keys
        )
        return joined.select("row", "offset", F.inline(bind(words, slice_pieces)))


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> Mix:
    """Sample a mix of ``docs`` (``doc_id``, ``text``, ``source``) using per-source ``weights``.

    ``weights`` is a mapping from source to weight, or a callable that builds one from the list of
    all sources, sorted by code point with null last. Sources without a weight are excluded. Each
    source contributes its target, rounded to a whole word. Null is treated as a regular source,
    rows without words are never sampled, and duplicate rows count as separate documents. The result
    is deterministic for the same rows and seed.
    """
    spark = docs.sparkSession
    size = F.size(split_words("text")).cast("long").alias("size")
    rows = materialise(docs.select(_content_key(docs).alias("key"), "source", size))
    source_stats = (
        rows.groupBy("source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    names = [row.source for row in source_stats]
    sizes = [row.size for row in source_stats]
    source_weights = weights(names) if callable(weights) else weights
    targets = allocate_by_weight(
        config.share * sum(sizes),
        [source_weights.get(name, 0) for name in names],
        [config.max_epochs * size for size in sizes],
    )
    plan = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_number": np.arange(len(names)),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(targets, pa.float64()),
            "n_buckets": pa.array(
                [math.isqrt(row.n_rows) for row in source_stats], pa.int64()
            ),
        }
    )
    same_source = F.col("source").eqNullSafe(F.col("name"))
    planned = rows.join(F.broadcast(spark.createDataFrame(plan)), same_source)
    layout = materialise(_assign_word_offsets(planned.drop("name"), config.seed))
    slots = _build_slots(
        spark, np.array(sizes, np.int64), np.rint(targets).astype(np.int64), config
    )
    return Mix(
        docs, layout, _join_slots_to_documents(layout, slots, config.block_words)
    )


def allocate_by_weight(
    amount: float, weights: Sequence[float], caps: Sequence[float]
) -> list[float]:
    """Allocate ``amount`` in proportion to ``weights``, redistributing any excess over a cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("a weight is negative")
    shares = [0.0] * len(weights)
    cap_ratios = sorted(
        (caps[i] / weight, i) for i, weight in enumerate(weights) if weight
    )
    remaining_weight = math.fsum(weights)
    for _, i in cap_ratios:
        shares[i] = min(
            float(caps[i]), amount * weights[i] / max(remaining_weight, weights[i])
        )
        amount = amount - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def permute_indexes(
    indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index to its position in a keyed permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, cycle walking until the result is in range.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    positions = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = positions[pending] >> bits
        right = positions[pending] & mask
        for step in range(4):
            left, right = (
                right,
                left ^ splitmix64(splitmix64(keys[pending] + step) + right) & mask,
            )
        positions[pending] = left << bits | right
        pending = pending[positions[pending] >= sizes[pending]]
    return positions.astype(np.int64)


def _content_key(docs: DataFrame) -> Column:
    """Build a join key shared only by rows that are equal in every column."""
    metadata_json = F.to_json(F.struct("*").dropFields("text"))
    return F.struct(
        docs["doc_id"], F.xxhash64(docs["text"], metadata_json).alias("hash")
    )


def _assign_word_offsets(rows: DataFrame, seed: int) -> DataFrame:
    """Add the ``offset`` of each row's first word within its source.

    The cumulative sum is computed at two levels, across and within buckets, which limits each
    window partition to roughly the square root of the source's row count.
    """

    def preceding_size(*partition_cols: str, order: str | Column) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_keys = ["source_number", "bucket"]
    row_hash = F.xxhash64(F.lit(seed), "key", "copy")
    # Number duplicate rows so that they are also distributed across buckets.
    copies = rows.groupBy(rows.columns).count()
    copies = copies.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "count", "n_buckets"))
    )
    last = F.least(F.col("first") + F.col("n_buckets") - 1, "count")
    rows = (
        copies.withColumn("copy", F.explode(F.sequence("first", last)))
        .withColumn("bucket", F.pmod(row_hash, "n_buckets"))
        .drop("count", "first", "n_buckets")
    )
    bucket_starts = (
        rows.groupBy(bucket_keys)
        .agg(F.sum("size").alias("size"))
        .select(
            *bucket_keys,
            preceding_size("source_number", order="bucket").alias("bucket_start"),
        )
    )
    offset = F.col("bucket_start") + preceding_size(
        *bucket_keys, order=F.struct(row_hash, "key", "copy")
    )
    with_offsets = rows.join(bucket_starts, bucket_keys).withColumn("offset", offset)
    return with_offsets.drop("bucket", "bucket_start", "copy")


def _build_slots(
    spark: SparkSession, sizes: np.ndarray, targets: np.ndarray, config: MixConfig
) -> DataFrame:
    """Return one row per shard slot, with its source, epoch, block and number of words to use."""
    block_words = config.block_words
    epoch_blocks = -(-sizes // block_words)
    full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = full_epochs * epoch_blocks - (-remainder // block_words)
    n_draws = math.ceil(quotas.sum() / (config.shard_blocks * _SHARDS_PER_DRAW))

    def generate_shards(draw: int) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([config.seed, draw])
        used = quotas * draw // n_draws
        end = quotas * (draw + 1) // n_draws
        for shard_index in range(_SHARDS_PER_DRAW):
            is_last = shard_index == _SHARDS_PER_DRAW - 1
            counts = (
                end - used
                if is_last
                else _sample_counts(rng, config.shard_blocks, end - used)
            )
            if not counts.any():
                return
            source = np.repeat(np.arange(len(counts)), counts)
            epoch, position = np.divmod(
                expand_ranges(used, counts), epoch_blocks[source]
            )
            used = used + counts

            # A source's last block may be partial. Keep it last in each epoch so totals stay exact.
            n_full = sizes[source] // block_words
            keys = splitmix64(
                splitmix64((source << 32 | epoch).astype(np.uint64)) + config.seed
            )
            block = position.copy()
            is_full = position < n_full
            block[is_full] = permute_indexes(
                position[is_full], n_full[is_full], keys[is_full]
            )
            epoch_words = np.minimum(
                sizes[source], targets[source] - epoch * sizes[source]
            )
            yield pa.record_batch(
                {
                    "shard": np.full(
                        len(source), draw * _SHARDS_PER_DRAW + shard_index
                    ),
                    "slot": rng.permutation(len(source)),
                    "source_number": source,
                    "epoch": epoch,
                    "block": block,
                    "n_words": np.minimum(
                        block_words, epoch_words - position * block_words
                    ),
                }
            )

    def generate_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for draw in batch["id"].to_pylist():
                yield from generate_shards(draw)

    schema = "shard long, slot long, source_number long, epoch long, block long, n_words long"
    # Materialise, or Spark would estimate the slots' size from the input range and broadcast them.
    return materialise(
        spark.range(n_draws, numPartitions=max(n_draws, 1)).mapInArrow(
            generate_slots, schema
        )
    )


def _sample_counts(
    rng: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to the remaining ``quotas``, resampling any excess."""
    counts = np.zeros_like(quotas)
    while (open_slots := min(n_slots, quotas.sum()) - counts.sum()) > 0:
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(open_slots, capacity / capacity.sum()), capacity
        )
    return counts


def _join_slots_to_documents(
    layout: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Return one row per slot and document in its block, with ``start`` and ``length`` in words."""
    offset = F.col("offset")
    end = F.col("offset") + F.col("size")
    blocks = F.expr(
        f"sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words})"
    )
    block_start = F.col("block") * block_words
    overlap_start = F.greatest(offset, block_start)
    length = F.least(end, block_start + F.col("n_words")) - overlap_start
    return (
        layout.filter("size > 0")
        .select("key", *_POSITION_COLUMNS, F.explode(blocks).alias("block"))
        .join(slots, ["source_number", "block"])
        .withColumns({"start": overlap_start - offset, "length": length})
        .filter("length > 0")
        .drop("n_words")
    )
