"""Maintenance jobs for the stored balances: deleting periods, deduplicating and rebuilding."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.jobs.load import BALANCES, working_balances
from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.plans.leave.backfill import replay_uploads
from spanbook.plans.leave.identity import owners
from spanbook.plans.leave.reconcile import exclude_periods
from spanbook.plans.leave.template import select_dated_rows
from spanbook.schemas import BALANCE_COLUMNS, TEMPLATE_PERIOD_KEY, STORED_PERIOD_KEY
from spanbook.sources.landed import read_tables
from spanbook.sources.scratch import materialise
from spanbook.sources.store import Replace, TableStore

log = logging.getLogger(__name__)

REBUILT_TABLE = "leave_balances_rebuilt"
# Deduplication keeps the row that sorts highest on these columns; nulls sort lowest.
_RECENCY_COLUMNS = [
    "updated_at",
    "created_at",
    "days_taken",
    "days_granted",
    "days_left",
    "active",
]


def withdraw_periods(
    store: TableStore, template: DataFrame, employees: DataFrame
) -> DataFrame:
    """Delete stored rows that match the template on employee and exact period dates.

    Returns the deleted periods with a ``rows_deleted`` count. Skips the commit if nothing matches.
    """
    balances = store.read(BALANCES)
    period_counts = balances.groupBy(STORED_PERIOD_KEY).agg(
        F.count("*").alias("rows_deleted")
    )
    hot_keys = find_hot_keys(balances, ["employee_id"])
    deleted_periods = materialise(
        salted_join(
            period_counts, owners(employees), ["employee_id"], "inner", hot_keys
        )
        .join(
            select_dated_rows(template).select(TEMPLATE_PERIOD_KEY).distinct(),
            TEMPLATE_PERIOD_KEY,
            "left_semi",
        )
        .select(period_counts.columns)
    )
    n_deleted = deleted_periods.agg(F.sum("rows_deleted")).first()[0] or 0
    if n_deleted:
        store.commit(
            {BALANCES: Replace(exclude_periods(balances, deleted_periods, hot_keys))}
        )
    log.info("%d rows deleted from %s", n_deleted, store.root)
    return deleted_periods


def deduplicate_periods(store: TableStore) -> DataFrame:
    """Keep the latest row for each stored period. All rows with a null key column are retained.

    Returns the deduplicated table with ``rows_removed``, the number of duplicates dropped per key.
    """
    balances = store.read(BALANCES)
    latest_df = (
        balances.dropna(subset=STORED_PERIOD_KEY)
        .groupBy(STORED_PERIOD_KEY)
        .agg(
            F.max(F.struct(_RECENCY_COLUMNS)).alias("row"),
            (F.count("*") - 1).alias("rows_removed"),
        )
        .select("*", "row.*")
        .select(*BALANCE_COLUMNS, "rows_removed")
    )
    null_key_df = balances.filter(F.greatest(*map(F.isnull, STORED_PERIOD_KEY)))
    deduplicated_df = materialise(
        latest_df.unionByName(null_key_df.withColumn("rows_removed", F.lit(0)))
    )
    store.commit({BALANCES: Replace(deduplicated_df.drop("rows_removed"))})
    return deduplicated_df


def rebuild_from_uploads(
    store: TableStore, template: DataFrame, employees: DataFrame
) -> DataFrame:
    """Replay the uploads in order over the balances and write the result to a separate table."""
    store.commit(
        {
            REBUILT_TABLE: Replace(
                replay_uploads(template, employees, store.read(BALANCES))
            )
        }
    )
    return store.read(REBUILT_TABLE)


def leave_keyed_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored periods deleted by withdrawing every period listed in the templates."""
    template, employees = read_tables(
        spark, data_dir, "leave_template_rows", "employees"
    )
    return withdraw_periods(working_balances(spark, data_dir), template, employees)


def stored_repeat_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances without the duplicates caused by appending after a failed delete."""
    return deduplicate_periods(working_balances(spark, data_dir))


def leave_backfill_by_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances as if each sheet were loaded in turn, with each row's source upload."""
    template, employees = read_tables(
        spark, data_dir, "leave_template_rows", "employees"
    )
    return rebuild_from_uploads(working_balances(spark, data_dir), template, employees)
