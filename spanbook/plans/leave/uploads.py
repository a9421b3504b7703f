"""Upload reports: data quality, corrections, revision history and email counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanbook.functions.periods import truncate_to_month
from spanbook.operators.sequences import Next, Previous, Sequences, SumBefore
from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.plans.leave.template import (
    ARRIVAL_ORDER,
    normalise,
    select_valid_rows,
    validate,
)
from spanbook.schemas import VALUE_COLUMNS, TEMPLATE_PERIOD_KEY, Verdict
from spanbook.sources.landed import read_table
from spanbook.sources.scratch import materialise

# An email found in at least 1 in N template rows is too frequent to belong to a real person.
PLACEHOLDER_ONE_IN = 5_000
# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def _aggregate_uploads(template: DataFrame) -> DataFrame:
    return template.groupBy("upload_id").agg(
        F.min("uploaded_at").alias("uploaded_at"), F.count("*").alias("n_rows")
    )


def with_upload_time(df: DataFrame, template: DataFrame) -> DataFrame:
    """Add ``uploaded_at``, the earliest timestamp in each row's upload."""
    upload_times = _aggregate_uploads(template).drop("n_rows")
    return salted_join(
        df, upload_times, ["upload_id"], "inner", find_hot_keys(template, ["upload_id"])
    )


def score_uploads(template: DataFrame) -> DataFrame:
    """Validate each upload independently and count its periods by verdict."""
    count_columns = {
        f"n_{code.lower()}": code for code in (*Verdict.BATCH_REJECTS, Verdict.OK)
    }
    verdict_counts = (
        validate(template, batch=["upload_id"])
        .groupBy("upload_id")
        .agg(
            *[
                F.count_if(F.col("verdict") == code).alias(name)
                for name, code in count_columns.items()
            ]
        )
    )
    n_duplicates = F.col("n_rows") - sum(map(F.col, count_columns))
    return (
        _aggregate_uploads(template)
        .join(verdict_counts, "upload_id")
        .select(
            "upload_id",
            "uploaded_at",
            "n_rows",
            n_duplicates.alias("n_repeats"),
            *count_columns,
        )
    )


def follow_up_rejects(template: DataFrame) -> DataFrame:
    """For each person rejected in an upload, find the next upload where all their rows pass."""
    person_uploads = (
        validate(template, batch=["upload_id"])
        .dropna(subset="person_email")
        .groupBy("upload_id", "person_email")
        .agg(F.count_if(F.col("verdict") != Verdict.OK).alias("n_rejected"))
    )
    person_uploads = materialise(with_upload_time(person_uploads, template))
    order_by = ["uploaded_at", "upload_id"]
    is_valid = F.col("n_rejected") == 0
    return (
        Sequences(person_uploads, ["person_email"], order_by)
        .scan(person_uploads, fix=Next(F.when(is_valid, F.struct(order_by))))
        .filter(~is_valid)
        .select(
            "upload_id",
            "person_email",
            "n_rejected",
            F.col("fix.upload_id").alias("fixed_upload_id"),
            F.datediff("fix.uploaded_at", "uploaded_at").alias("days_to_fix"),
        )
    )


def build_revision_history(template: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each period's values, with a validity range per version."""
    histories = Sequences(
        normalise(template, keep=ARRIVAL_ORDER), TEMPLATE_PERIOD_KEY, ARRIVAL_ORDER
    )
    values = F.struct(VALUE_COLUMNS)
    changes = (
        histories.scan(
            select_valid_rows(template, keep=ARRIVAL_ORDER), before=Previous(values)
        )
        .filter(~values.eqNullSafe(F.col("before")))
        .drop("before")
    )
    versions = histories.scan(
        changes, n_earlier=SumBefore(F.lit(1)), valid_to=Next(F.col("uploaded_at"))
    )
    return versions.select(
        *TEMPLATE_PERIOD_KEY,
        (F.col("n_earlier") + 1).cast("int").alias("version_no"),
        *VALUE_COLUMNS,
        F.col("uploaded_at").alias("valid_from"),
        "valid_to",
    )


def estimate_distinct_emails(template: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative counts of distinct emails.

    The scan builds one mergeable HyperLogLog sketch per month, so no emails are shuffled.
    """
    email = F.col("email_empleado")
    # Hash the emails because sketches ignore empty strings, which count as emails here.
    email_hash = F.when(email.isNotNull(), F.xxhash64(email))
    monthly_sketches = template.groupBy(
        truncate_to_month("uploaded_at").alias("upload_month")
    ).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(email_hash, _SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("upload_month"))
    return monthly_sketches.select(
        "upload_month",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("people"),
        F.hll_sketch_estimate(cumulative_sketch).alias("people_so_far"),
    )


def find_placeholder_emails(
    template: DataFrame, one_in: int = PLACEHOLDER_ONE_IN
) -> DataFrame:
    """Return emails that account for at least ``1 / one_in`` of the rows with a non-null email."""
    emails = template.select(F.col("email_empleado").alias("person_email")).dropna()
    total_rows = emails.agg(F.count("*")).scalar()
    return (
        emails.groupBy("person_email")
        .agg(F.count("*").alias("est_rows"))
        .withColumn("total_rows", total_rows)
        .filter(F.col("est_rows") * one_in >= F.col("total_rows"))
    )


def upload_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate, rejected and valid rows in each upload, as feedback for its sender."""
    return score_uploads(read_table(spark, data_dir, "leave_template_rows"))


def reject_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected person was later resubmitted without errors, and how soon."""
    return follow_up_rejects(read_table(spark, data_dir, "leave_template_rows"))


def period_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each period's values across uploads."""
    return build_revision_history(read_table(spark, data_dir, "leave_template_rows"))


def approx_people_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative counts of distinct people in the templates."""
    return estimate_distinct_emails(read_table(spark, data_dir, "leave_template_rows"))


def heavy_hitter_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses frequent enough to be considered placeholders."""
    return find_placeholder_emails(read_table(spark, data_dir, "leave_template_rows"))
