"""Order form usage metrics: double submits and selection edits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.operators.sequences import Previous, Sequences
from spanbook.sources.landed import read_table

DOUBLE_SUBMIT_WINDOW = timedelta(seconds=60)


def find_double_submits(
    orders: DataFrame, max_gap: timedelta = DOUBLE_SUBMIT_WINDOW
) -> DataFrame:
    """Find orders that duplicate one at most ``max_gap`` earlier, with each chain's first order."""
    partition_by = ["name_on_order", "ingredients"]
    order_by = ["ordered_at", "order_id"]
    valid_orders = orders.dropna(subset=[*partition_by, "ordered_at"]).filter(
        F.col("name_on_order") != ""
    )
    sequences = Sequences(valid_orders, partition_by, order_by)
    ordered_at = F.col("ordered_at")
    is_duplicate = F.coalesce(
        ordered_at - F.col("previous_at") <= max_gap, F.lit(False)
    )

    with_previous = sequences.scan(valid_orders, previous_at=Previous(ordered_at))
    with_first_order = sequences.scan(
        with_previous, first=Previous(F.when(~is_duplicate, F.struct(order_by)))
    )
    return with_first_order.filter(is_duplicate).select(
        "order_id",
        F.col("first.order_id").alias("first_order_id"),
        (ordered_at - F.col("first.ordered_at")).cast("bigint").alias("seconds_after"),
    )


def count_selection_edits(runs: DataFrame) -> DataFrame:
    """Count the additions and removals of each fruit. Submitting resets the form to empty."""
    order_by = ["ran_at", "run_id"]
    valid_runs = runs.dropna(subset=["session_id", "selections"])
    states = valid_runs.select(
        "session_id", *order_by, "selections", "submitted"
    ).distinct()
    current = F.array_compact("selections")
    carried_forward = F.when(F.col("submitted"), F.array()).otherwise(current)
    previous = F.coalesce("before", F.array())

    def diff_selections(left: Column, right: Column, added: bool) -> Column:
        return F.struct(
            F.array_except(left, right).alias("fruits"), F.lit(added).alias("added")
        )

    edits = F.array(
        diff_selections(current, previous, added=True),
        diff_selections(previous, current, added=False),
    )
    return (
        Sequences(valid_runs, ["session_id"], order_by)
        .scan(states, before=Previous(carried_forward))
        .select("session_id", F.inline(edits))
        .withColumn("fruit_name", F.explode("fruits"))
        .groupBy("fruit_name")
        .agg(
            F.count_if("added").alias("n_added"),
            F.count_if(~F.col("added")).alias("n_removed"),
            # A session can only remove fruits it added, so there is no need to filter to additions.
            F.count_distinct("session_id").alias("n_sessions"),
        )
    )


def double_submit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders that are duplicates caused by a double submit."""
    return find_double_submits(read_table(spark, data_dir, "drink_orders"))


def form_selection_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often guests add each fruit to the form and remove it before ordering."""
    return count_selection_edits(read_table(spark, data_dir, "form_runs"))
