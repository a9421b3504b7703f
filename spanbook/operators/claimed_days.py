"""Attribute each day to the first period that covers it, without exploding to one row per day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanbook.schemas import DATE_COLUMNS

_DAYS_PER_WORD = 64
_DAYS_PER_BLOCK = 4 * _DAYS_PER_WORD


def count_newly_covered_days(
    periods: DataFrame, person_col: str, order_col: str
) -> DataFrame:
    """Count each period's ``fresh_days``: those not covered by the same person's earlier periods.

    ``periods`` must be valid, with a non-null ``person_col`` and a unique ``order_col``, which keys
    the result. Periods that cover no new days are omitted. Dates are split into blocks and a
    period's days in each block are encoded as a bitmask, so prior coverage is a cumulative OR.
    Identical masks are deduplicated, as only the earliest can cover new days, which bounds the
    rows per block by the square of the block length.
    """
    start, end = (F.unix_date(name) for name in DATE_COLUMNS)
    offset = F.col("block") * _DAYS_PER_BLOCK
    blocks = F.sequence(
        F.floor(start / _DAYS_PER_BLOCK), F.floor(end / _DAYS_PER_BLOCK)
    )
    block_ranges = (
        periods.withColumn("block", F.explode(blocks))
        .groupBy(
            person_col,
            "block",
            F.greatest(start - offset, F.lit(0)).cast("int").alias("low"),
            F.least(end - offset, F.lit(_DAYS_PER_BLOCK - 1)).cast("int").alias("high"),
        )
        .agg(F.min(order_col).alias(order_col))
    )
    masks = {
        f"word_{shift}": _range_bitmask(F.col("low") - shift, F.col("high") - shift)
        for shift in range(0, _DAYS_PER_BLOCK, _DAYS_PER_WORD)
    }
    block_window = Window.partitionBy(person_col, "block").orderBy(order_col)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)

    def count_new_bits(mask_col: str) -> Column:
        covered_mask = F.coalesce(F.bit_or(mask_col).over(preceding_window), F.lit(0))
        return F.bit_count(F.col(mask_col).bitwiseAND(F.bitwise_not(covered_mask)))

    return (
        block_ranges.withColumns(masks)
        .select(order_col, sum(map(count_new_bits, masks)).alias("fresh_days"))
        .filter(F.col("fresh_days") > 0)
        .groupBy(order_col)
        .agg(F.sum("fresh_days").cast("int").alias("fresh_days"))
    )


def _range_bitmask(low: Column, high: Column) -> Column:
    """Return a 64-bit mask with bits ``low`` through ``high`` set, ignoring out-of-range bits."""
    low = F.greatest(low, F.lit(0))
    high = F.least(high, F.lit(_DAYS_PER_WORD - 1))
    all_ones = F.lit(-1).cast("bigint")
    mask = F.call_function(
        "shiftrightunsigned", all_ones, _DAYS_PER_WORD - 1 - (high - low)
    )
    return F.when(low <= high, F.call_function("shiftleft", mask, low)).otherwise(0)
