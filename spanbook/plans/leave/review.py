"""Queries for previewing a load before running it. None of them modifies the stored table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.functions.periods import covers
from spanbook.operators.skew import Lookup, find_hot_keys, salted_join
from spanbook.plans.leave.identity import join_email_owners, hot_emails, owners
from spanbook.plans.leave.reconcile import (
    STORED_DATES,
    Directory,
    LoadPlan,
    plan_dry_run,
)
from spanbook.plans.leave.template import (
    ARRIVAL_ORDER,
    select_dated_rows,
    get_latest_periods,
    valid_periods,
    validate,
)
from spanbook.schemas import (
    DATE_COLUMNS,
    VALUE_COLUMNS,
    LOAD_INPUTS,
    TEMPLATE_PERIOD_KEY,
    STORED_PERIOD_KEY,
    Verdict,
)
from spanbook.sources.landed import read_tables
from spanbook.sources.scratch import materialise

# An email with more owners than this is skewed. Its owners are split into buckets about this size.
OWNERS_PER_LIST = 128


def find_stored_periods(
    template: DataFrame, employees: DataFrame, balances: DataFrame
) -> DataFrame:
    """Return the stored rows that the batch's candidates are checked against."""
    candidate_emails = valid_periods(template).select("person_email").distinct()
    return (
        Directory(employees, balances)
        .with_stored_rows(candidate_emails, balances)
        .filter("checks")
        .withColumnsRenamed(dict(zip(STORED_DATES, DATE_COLUMNS)))
        .select("person_email", *STORED_PERIOD_KEY)
    )


def find_conflicts(
    template: DataFrame, employees: DataFrame, balances: DataFrame
) -> DataFrame:
    """Pair candidates with overlapping stored rows: COVERS if the row is covered, else PARTIAL."""
    conflict_type = F.when(covers(*STORED_DATES), "COVERS").otherwise("PARTIAL")
    return (
        Directory(employees, balances)
        .meetings(valid_periods(template), balances)
        .filter("checks")
        .select(
            *TEMPLATE_PERIOD_KEY,
            "employee_id",
            *STORED_DATES,
            conflict_type.alias("clash_type"),
        )
    )


def build_change_set(plan: LoadPlan) -> DataFrame:
    """Classify each employee period affected by the load as an INSERT, REPLACE or DELETE."""
    join_keys = [*STORED_PERIOD_KEY, "person_email"]
    inserts = plan.inserts().select(*join_keys, F.lit(True).alias("adds"))
    change_type = (
        F.when(F.col("adds").isNull(), "DELETE")
        .when(F.col("rows_deleted") > 0, "REPLACE")
        .otherwise("INSERT")
    )
    return (
        inserts.join(plan.deletes(), join_keys, "full")
        .fillna({"rows_deleted": 0})
        .select(*join_keys, change_type.alias("change_type"), "rows_deleted")
    )


def summarise_load(template: DataFrame, plan: LoadPlan) -> DataFrame:
    """Return one count per ``measure``, together accounting for every template row and change."""

    def label_counts(
        df: DataFrame, label: Column, n: Column | None = None
    ) -> DataFrame:
        return df.select(label.alias("what"), (F.lit(1) if n is None else n).alias("n"))

    def total(*labels: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("what").isin(*labels), F.col("n"))), F.lit(0)
        )

    totals = (
        label_counts(template, F.lit("sent"))
        .union(label_counts(plan.verdicts, F.lit("distinct")))
        .union(label_counts(plan.rejects(), F.col("reason")))
        .union(label_counts(plan.inserts(), F.lit("added")))
        .union(label_counts(plan.deletes(), F.lit("deleted"), F.col("rows_deleted")))
        .union(label_counts(plan.balances, F.lit("stored")))
        .agg(
            total("sent").alias("TEMPLATE_ROWS"),
            (total("sent") - total("distinct")).alias("REPEATS"),
            *[total(reason).alias(reason) for reason in Verdict.REJECTS],
            (total("distinct") - total(*Verdict.REJECTS)).alias("PERIODS_SAVED"),
            total("added").alias("ROWS_ADDED"),
            total("deleted").alias("ROWS_DELETED"),
            total("stored").alias("ROWS_BEFORE"),
            (total("stored", "added") - total("deleted")).alias("ROWS_AFTER"),
        )
    )
    return totals.unpivot([], totals.columns, "measure", "n")


def diff_against_stored(
    template: DataFrame, employees: DataFrame, balances: DataFrame
) -> DataFrame:
    """Compare the latest uploaded values with the stored values for each employee and period.

    A skewed email fans out to one row per owner and period, which can far exceed the input size.
    Only rows with a stored match are compared. The rest are emitted without shuffling or grouping.
    """
    latest_periods = get_latest_periods(
        select_dated_rows(template, keep=ARRIVAL_ORDER)
    ).drop("uploaded_at", "n_rows")
    stored = balances.dropna(subset=STORED_PERIOD_KEY).select(
        *STORED_PERIOD_KEY, *VALUE_COLUMNS
    )
    email_owners = owners(employees)
    email_key = ["person_email"]
    hot = hot_emails(template)
    n_buckets = F.ceil(F.count("*") / OWNERS_PER_LIST).alias("n_lists")
    skewed_emails = Lookup(
        materialise(
            email_owners.groupBy(email_key).agg(n_buckets).filter("n_lists > 1")
        )
    )
    if skewed_emails.is_empty:
        return _compared(join_email_owners(latest_periods, employees, hot), stored)

    latest_periods = materialise(latest_periods)
    bucket_id = F.pmod(F.xxhash64("employee_id"), "n_lists").alias("list")
    bucketed_owners = materialise(
        skewed_emails.join(email_owners, email_key, "inner").select(
            *email_owners.columns, bucket_id
        )
    )
    skewed_periods = materialise(skewed_emails.join(latest_periods, email_key, "inner"))
    stored_keys = stored.select(STORED_PERIOD_KEY)
    hot_employees = find_hot_keys(balances, ["employee_id"])
    existing_periods = materialise(
        salted_join(
            stored_keys, bucketed_owners, ["employee_id"], "inner", hot_employees
        ).distinct()
    )
    sent = join_email_owners(
        skewed_emails.join(latest_periods, email_key, "left_anti"), employees, hot
    )
    sent = sent.union(
        existing_periods.join(skewed_periods, TEMPLATE_PERIOD_KEY).select(sent.columns)
    )
    return _compared(sent, stored).unionByName(
        _find_template_only_rows(skewed_periods, bucketed_owners, existing_periods)
    )


def _find_template_only_rows(
    skewed_periods: DataFrame, bucketed_owners: DataFrame, existing_periods: DataFrame
) -> DataFrame:
    """Return TEMPLATE_ONLY rows for skewed emails: one per period and owner with no stored row."""
    bucket_keys = ["person_email", "list"]
    employee_ids = F.collect_set("employee_id")
    owners_by_bucket = bucketed_owners.groupBy(bucket_keys).agg(
        employee_ids.alias("owners")
    )
    existing_owners = existing_periods.groupBy(*bucket_keys, *DATE_COLUMNS).agg(
        employee_ids.alias("holders")
    )
    unmatched_ids = F.array_except("owners", F.coalesce("holders", F.array()))
    # Repartition explicitly: the data is small before the explode, so Spark would use one task.
    n_partitions = int(
        skewed_periods.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        skewed_periods.withColumn(
            "list", F.explode(F.sequence(F.lit(0), F.col("n_lists") - 1))
        )
        .join(existing_owners, [*bucket_keys, *DATE_COLUMNS], "left")
        .repartition(n_partitions, *bucket_keys)
        .join(owners_by_bucket.hint("shuffle_hash"), bucket_keys)
        .select(
            F.explode(unmatched_ids).alias("employee_id"),
            *DATE_COLUMNS,
            F.lit("TEMPLATE_ONLY").alias("status"),
            "row_id",
            F.lit(0).cast("bigint").alias("n_stored"),
        )
    )


def _compared(sent: DataFrame, stored: DataFrame) -> DataFrame:
    sent = sent.withColumn("active", F.col("active").cast("int")).select(
        *stored.columns, "row_id"
    )
    # Grouping both sides by key and value columns finds exact matches and deduplicates early.
    variants = (
        sent.unionByName(stored, allowMissingColumns=True)
        .groupBy(*STORED_PERIOD_KEY, *VALUE_COLUMNS)
        .agg(
            F.max("row_id").alias("row_id"),
            F.count_if(F.isnull("row_id")).alias("n_stored"),
        )
    )
    is_in_template = F.col("row_id").isNotNull()
    is_stored = F.col("n_stored") > 0
    status = (
        F.when(~is_in_template, "STORED_ONLY")
        .when(~is_stored, "TEMPLATE_ONLY")
        .when(F.col("agree"), "SAME")
        .otherwise("DIFFERENT")
    )
    return (
        variants.groupBy(STORED_PERIOD_KEY)
        .agg(
            F.bool_or(is_in_template & is_stored).alias("agree"),
            F.max("row_id").alias("row_id"),
            F.sum("n_stored").alias("n_stored"),
        )
        .select(*STORED_PERIOD_KEY, status.alias("status"), "row_id", "n_stored")
    )


def stored_periods_of_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored periods of only the people in the batch, regardless of batch size."""
    return find_stored_periods(*read_tables(spark, data_dir, *LOAD_INPUTS))


def clash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of a valid new period and a stored period that it overlaps or touches."""
    return find_conflicts(*read_tables(spark, data_dir, *LOAD_INPUTS))


def candidate_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid period against stored data as NEW, SUPERSEDES, CLASH or NO_EMPLOYEE."""
    template, employees, balances = read_tables(spark, data_dir, *LOAD_INPUTS)
    return plan_dry_run(valid_periods(template), employees, balances).outcomes()


def leave_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return the inserts, replacements and deletes it would make."""
    template, employees, balances = read_tables(spark, data_dir, *LOAD_INPUTS)
    return build_change_set(plan_dry_run(valid_periods(template), employees, balances))


def lost_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report potential data loss: stored rows that the load would delete without replacing."""
    template, employees, balances = read_tables(spark, data_dir, *LOAD_INPUTS)
    return plan_dry_run(valid_periods(template), employees, balances).lost_rows(
        "days_left"
    )


def leave_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the load's row counts: duplicates, rejects by reason, inserts and deletes."""
    template, employees, balances = read_tables(spark, data_dir, *LOAD_INPUTS)
    return summarise_load(
        template, plan_dry_run(validate(template), employees, balances)
    )


def template_stored_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-way diff between the latest template values and the stored table."""
    return diff_against_stored(*read_tables(spark, data_dir, *LOAD_INPUTS))
