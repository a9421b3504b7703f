"""Reprocess rejected periods whose employee lookup failed because of email case or padding."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.functions.text import blank_to_null, normalize_email
from spanbook.jobs.load import (
    BALANCES,
    QUERY_RUN_TIME,
    REJECTS,
    changed_balances,
    load_batch,
    working_balances,
)
from spanbook.operators.intervals import classify_periods
from spanbook.operators.skew import Lookup
from spanbook.plans.leave.identity import owners
from spanbook.plans.leave.reconcile import STANDARD, LoadRules, plan_load
from spanbook.plans.leave.template import valid_periods
from spanbook.schemas import (
    DATE_COLUMNS,
    VALUE_COLUMNS,
    TEMPLATE_PERIOD_KEY,
    TEMPLATE_HEADERS,
    Verdict,
    require_headers,
)
from spanbook.sources.landed import read_tables
from spanbook.sources.scratch import materialise, scratch_scope
from spanbook.sources.store import Replace, TableStore

REPLAYED_REJECTS = "replayed_rejects"


def replay_rejects(
    template: DataFrame,
    employees: DataFrame,
    store: TableStore,
    run_time: datetime,
    rules: LoadRules = STANDARD,
) -> DataFrame:
    """Reload the last load's NO_EMPLOYEE rejects as a separate batch with corrected emails.

    An email is corrected if it matches exactly one employee address, ignoring case and padding.
    The rejects table has no balance values, so they are read from that load's ``template``. Each
    period's ``corrected_email`` and ``outcome`` are committed with the balances and returned. The
    rejects table is not modified, so replaying again produces the same periods.
    """
    with scratch_scope(store.spark):
        unmatched_df = store.read(REJECTS).filter(
            F.col("reason") == Verdict.NO_EMPLOYEE
        )
        candidates = materialise(
            unmatched_df.withColumn("folded", normalize_email("person_email"))
            .join(_get_unambiguous_emails(employees), "folded", "left")
            .select(*TEMPLATE_PERIOD_KEY, "corrected_email")
        )
        corrected_df = candidates.dropna(subset="corrected_email")
        batch = (
            valid_periods(_filter_rows_for_people(template, corrected_df))
            .join(corrected_df, TEMPLATE_PERIOD_KEY)
            .select(
                F.col("corrected_email").alias("person_email"),
                *DATE_COLUMNS,
                *VALUE_COLUMNS
            )
        )
        classified_df = classify_periods(batch, "person_email", figures=VALUE_COLUMNS)
        plan = plan_load(classified_df, employees, store.read(BALANCES), rules)

        rejected_df = plan.rejects().withColumnRenamed(
            "person_email", "corrected_email"
        )
        default_outcome = F.when(
            F.isnull("corrected_email"), Verdict.NO_EMPLOYEE
        ).otherwise("SAVED")
        outcomes = candidates.join(
            rejected_df, ["corrected_email", *DATE_COLUMNS], "left"
        ).select(
            *candidates.columns, F.coalesce("reason", default_outcome).alias("outcome")
        )
        store.commit(
            {
                REPLAYED_REJECTS: Replace(outcomes),
                **changed_balances(plan.change(run_time)),
            }
        )
    return store.read(REPLAYED_REJECTS)


def _filter_rows_for_people(template: DataFrame, people: DataFrame) -> DataFrame:
    """Return all template rows for ``people``, who can be validated independently of the rest.

    Rows are matched on a 32-bit hash of the email, so collisions may include a few other people.
    """
    require_headers(template.columns, TEMPLATE_HEADERS, "the template")
    hash_lookup = Lookup(
        materialise(people.select(F.hash("person_email").alias("hash")).distinct())
    )
    email_hash = F.hash(F.col("email_empleado").cast("string")).alias("hash")
    return hash_lookup.join(
        template.select(*TEMPLATE_HEADERS, email_hash), ["hash"], "left_semi"
    )


def _get_unambiguous_emails(employees: DataFrame) -> DataFrame:
    """Map each normalised email (``folded``) to its employee address, or to null if ambiguous."""
    email = blank_to_null("person_email")
    return (
        owners(employees)
        .groupBy(normalize_email(email).alias("folded"))
        .agg(
            F.when(F.min(email) == F.max(email), F.min(email)).alias("corrected_email")
        )
    )


def reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of correcting a load's unmatched emails and reloading a day later."""
    template, employees = read_tables(
        spark, data_dir, "leave_template_rows", "employees"
    )
    store = working_balances(spark, data_dir)
    load_batch(template, employees, store, QUERY_RUN_TIME)
    return replay_rejects(
        template, employees, store, QUERY_RUN_TIME + timedelta(days=1)
    )
