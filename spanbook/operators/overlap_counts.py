"""Count overlaps among each person's periods without enumerating pairs.

A period from s to e:

* overlaps those that start on or before e, except those that end before s;
* is contained in those that start earlier and end on or after e, and in longer ones starting at s;
* contains those that end on or before e, except those that start earlier.

The first count needs only running counts of starts and ends. The other two depend on the end dates
of periods that start earlier, so a person's start dates are recursively bisected into a binary
tree. Any two start dates fall into opposite halves of the same branch at exactly one level, so
each period sums the counts from the earlier half of its branch across the levels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanbook.schemas import DATE_COLUMNS
from spanbook.sources.scratch import materialise


def count_overlaps(periods: DataFrame, person_col: str) -> DataFrame:
    """Count how many other periods each period overlaps, is contained in and contains.

    ``periods`` must be distinct and valid with a non-null ``person_col``, and is read twice. For n
    periods there are n log n intermediate rows, and no group exceeds one row per calendar day.
    """
    levels = F.sequence(F.lit(0), F.length(F.bin("last_start_no")) - 1)
    tree_path = F.call_function("shiftright", F.col("start_no"), F.col("level"))
    periods_by_level = (
        materialise(_with_running_counts(periods, person_col))
        .withColumn("level", F.explode(levels))
        .withColumns(
            {"branch": F.shiftright(tree_path, 1), "is_later": tree_path % 2 == 1}
        )
    )

    branch_key = [person_col, "level", "branch"]
    running_count = F.sum("n").over(
        Window.partitionBy(*branch_key).orderBy("period_end")
    )
    total_count = F.sum("n").over(Window.partitionBy(*branch_key))
    earlier_half_counts = (
        periods_by_level.groupBy(*branch_key, "period_end")
        .agg(F.count_if(~F.col("is_later")).alias("n"))
        .withColumns(
            {
                "not_after": running_count,
                "not_before": total_count - running_count + F.col("n"),
            }
        )
    )

    def sum_over_earlier_starts(count_col: str) -> Column:
        return F.sum(F.when(F.col("is_later"), F.col(count_col)).otherwise(0))

    # Force a sort-merge join: Spark underestimates exploded data and might broadcast it.
    return (
        periods_by_level.join(
            earlier_half_counts.hint("merge"), [*branch_key, "period_end"]
        )
        .groupBy(person_col, *DATE_COLUMNS)
        .agg(
            F.max("n_overlapping").alias("n_overlapping"),
            (sum_over_earlier_starts("not_before") + F.max("n_longer")).alias(
                "n_around"
            ),
            (F.max("ended") - sum_over_earlier_starts("not_after") - 1).alias(
                "n_inside"
            ),
        )
    )


def _with_running_counts(periods: DataFrame, person_col: str) -> DataFrame:
    """Add columns derived from each person's running counts of starts and ends per day."""
    day_window = Window.partitionBy(person_col).orderBy("day")
    is_start_day = F.col("starts") > 0
    daily_counts = (
        periods.select(
            person_col, F.posexplode(F.array(*DATE_COLUMNS)).alias("is_end", "day")
        )
        .groupBy(person_col, "day")
        .agg(F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
    )
    counts_at_start = daily_counts.select(
        person_col,
        F.col("day").alias("period_start"),
        (F.sum("ends").over(day_window) - F.col("ends")).alias("ended_before"),
        (F.count_if(is_start_day).over(day_window) - 1).alias("start_no"),
        (F.count_if(is_start_day).over(Window.partitionBy(person_col)) - 1).alias(
            "last_start_no"
        ),
    )
    counts_at_end = daily_counts.select(
        person_col,
        F.col("day").alias("period_end"),
        F.sum("starts").over(day_window).alias("started"),
        F.sum("ends").over(day_window).alias("ended"),
    )
    longest_first_window = Window.partitionBy(person_col, "period_start").orderBy(
        F.desc("period_end")
    )
    return (
        periods.select(person_col, *DATE_COLUMNS)
        .join(counts_at_end, [person_col, "period_end"])
        .join(counts_at_start, [person_col, "period_start"])
        .withColumn("n_overlapping", F.col("started") - F.col("ended_before") - 1)
        .withColumn("n_longer", F.row_number().over(longest_first_window) - 1)
        .drop("started", "ended_before")
    )
