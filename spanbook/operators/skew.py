"""Hot key detection and salted joins for skewed data.

A key is hot when its row count exceeds the average shuffle partition size. Hot keys are detected
from a fixed-size sample. Sampling only affects how rows are partitioned, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this are not worth salting, regardless of their share of the table.
MIN_HOT_ROWS = 2_000
# Keys below this size are salted only if they dominate the table, regardless of partition count.
SMALL_GROUP_ROWS = 100_000
DOMINANT_SHARE = 1 / 8
# Caps the partition count used for the threshold, and therefore the number of hot keys.
MAX_SHARES = 10_000
# Salt buckets are smaller than an average partition because several can hash to the same one.
SALTS_PER_SHARE = 4
MIN_SALTS = 128
SAMPLED_ROWS_PER_SALT = 50
# Approximate number of input rows sampled to estimate the row count after an explode.
PILOT_ROWS = 2_000
# Maximum size of a broadcast lookup table, measured as serialised JSON.
MAX_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class HotKeys:
    """Hot values of ``key`` in a table. ``pieces`` maps each key hash to its salt bucket count."""

    key: Sequence[str]
    pieces: Mapping[int, int]
    sample_fraction: float

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds_row(self) -> Column:
        """Return a predicate matching rows with a hot key. Null is treated as a regular key."""
        return F.expr(f"{self._hash_sql()} IN ({', '.join(map(str, self.pieces))})")

    def pieces_of_row(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        map_entries = ", ".join(
            f"{key_hash}L, {n_salts}" for key_hash, n_salts in self.pieces.items()
        )
        return F.when(
            self.holds_row(), F.expr(f"map({map_entries})[{self._hash_sql()}]")
        ).otherwise(1)

    def _hash_sql(self) -> str:
        # A SQL string sends thousands of literals to the JVM in one call instead of one call each.
        columns = ", ".join(f"`{name}`" for name in self.key)
        return f"xxhash64({columns})"

    def narrowed(self, rows: DataFrame, key: Sequence[str]) -> "HotKeys":
        """Find hot values of a finer-grained ``key``, which can only be skewed if this key is."""
        return find_hot_keys(rows, key) if self else self


def find_hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    min_rows: int = MIN_HOT_ROWS,
    min_piece: int = 1,
) -> HotKeys:
    """Find the hot values of ``key``. This evaluates ``rows`` twice, so pass a plain scan."""
    return _find_hot_keys_in_sample(
        rows, lambda sample: sample, rows.count(), key, min_rows, min_piece
    )


def find_hot_keys_after_explode(
    explode: Callable[[DataFrame], DataFrame], rows: DataFrame, key: Sequence[str]
) -> HotKeys:
    """Find the hot keys of ``explode(rows)``, an expensive one-to-many transformation.

    ``rows`` is sampled first, so the transformation never runs on an entire large table.
    """
    fraction = PILOT_ROWS / max(rows.count(), PILOT_ROWS)
    estimated_total = explode(rows.sample(fraction, seed=0)).count() / fraction
    return _find_hot_keys_in_sample(
        rows, explode, estimated_total, key, MIN_HOT_ROWS, min_piece=1
    )


def _find_hot_keys_in_sample(
    rows: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    total: float,
    key: Sequence[str],
    min_rows: int,
    min_piece: int,
) -> HotKeys:
    """Estimate the hot keys of ``step(rows)`` from a sample, given its ``total`` row count."""
    n_partitions = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SHARES
    )
    hot_threshold = max(
        total / n_partitions, min(total * DOMINANT_SHARE, SMALL_GROUP_ROWS), min_rows
    )
    if total <= hot_threshold:
        return HotKeys(key, {}, sample_fraction=1.0)
    rows_per_salt = max(
        hot_threshold / max(SALTS_PER_SHARE, MIN_SALTS / n_partitions), min_piece
    )
    fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_salt)
    hot_key_counts = (
        step(rows.sample(fraction, seed=0))
        .groupBy(F.xxhash64(*key).alias("hash"))
        .agg((F.count("*") / fraction).alias("n_rows"))
        .filter(F.col("n_rows") >= hot_threshold)
        .orderBy(F.desc("n_rows"), "hash")
        .take(n_partitions)
    )
    return HotKeys(
        key,
        {row.hash: round(row.n_rows / rows_per_salt) for row in hot_key_counts},
        fraction,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    left_hot_keys: HotKeys | None,
    right_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Equi-join on the ``on`` columns, salting hot keys to distribute them across tasks.

    Each row with a key that is hot on its own side gets one salt value, and matching rows on the
    other side are replicated once per salt. All other rows join as usual. ``how`` must be ``inner``
    or a left join variant; only inner joins support salting the right side.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_hot_keys and how != "inner"
    ):
        raise ValueError(f"copied rows would show in the result of a {how} join")
    salt_cols = []
    if left_hot_keys:
        salt_cols.append("_left_salt")
        left = _add_salt(left, left_hot_keys, salt_cols[-1])
        right = _replicate_for_salts(right, left_hot_keys, salt_cols[-1])
    if right_hot_keys:
        salt_cols.append("_right_salt")
        left = _replicate_for_salts(left, right_hot_keys, salt_cols[-1])
        right = _add_salt(right, right_hot_keys, salt_cols[-1])
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def _add_salt(rows: DataFrame, hot_keys: HotKeys, salt_col: str) -> DataFrame:
    # Row content and input partition ID are stable across task retries, unlike rand() or row
    # position. The partition ID lets duplicate rows receive different salts.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *rows.columns), hot_keys.pieces_of_row()
    )
    return rows.withColumn(
        salt_col, F.when(hot_keys.holds_row(), salt.cast("int")).otherwise(0)
    )


def _replicate_for_salts(
    rows: DataFrame, hot_keys: HotKeys, salt_col: str
) -> DataFrame:
    return rows.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), hot_keys.pieces_of_row() - 1))
    )


class Lookup:
    """A materialised lookup table whose size is measured once to choose a join strategy.

    Small tables are broadcast. Otherwise, both sides are shuffled and hot keys on the larger side
    are salted. Both strategies return the same rows.
    """

    def __init__(self, table: DataFrame) -> None:
        n_bytes = (
            table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        )
        self.is_empty = n_bytes == 0
        self.is_small = n_bytes <= MAX_BROADCAST_BYTES
        self.table = F.broadcast(table) if self.is_small else table

    def renamed(self, **column_mapping: str) -> "Lookup":
        """Return a copy of this lookup with renamed columns."""
        lookup = copy(self)
        lookup.table = self.table.withColumnsRenamed(column_mapping)
        return lookup

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` with the lookup table.

        ``keys_from`` is an optional cheaper scan with the same keys, used for hot key detection.
        """
        if self.is_small:
            return rows.join(self.table, list(on), how)
        hot_keys = find_hot_keys(rows if keys_from is None else keys_from, on)
        return salted_join(rows, self.table, on, how, hot_keys)


def ensure_parallelism(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition an under-partitioned scan by ``columns`` before expensive per-row work.

    Inputs with at least ``defaultParallelism`` partitions are returned without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism, *columns)
    )
