"""Assign sequential row ids without moving all rows to a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanbook.sources.scratch import materialise

# monotonically_increasing_id stores the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33


def with_sequential_ids(df: DataFrame, id_col: str, first: int = 0) -> DataFrame:
    """Add consecutive ids starting at ``first``. Rows are materialised to keep the ids stable."""
    indexed_df = materialise(df.withColumn(id_col, F.monotonically_increasing_id()))
    indexed_df = indexed_df.withColumn("_part", F.shiftright(id_col, _ROW_OFFSET_BITS))
    # There is one row per partition, so both the global window and the broadcast stay small.
    preceding_count = F.sum("count").over(Window.orderBy("_part")) - F.col("count")
    partition_offsets = (
        indexed_df.groupBy("_part")
        .count()
        .select(
            "_part",
            (preceding_count - F.shiftleft("_part", _ROW_OFFSET_BITS)).alias("_shift"),
        )
    )
    joined_df = indexed_df.join(F.broadcast(partition_offsets), "_part")
    return joined_df.withColumn(id_col, F.col(id_col) + F.col("_shift") + first).drop(
        "_part", "_shift"
    )
