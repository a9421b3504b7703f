"""Reports on rejected periods: a sample for review and a correction notice per template row."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.plans.leave.reconcile import plan_dry_run
from spanbook.plans.leave.template import normalise, validate
from spanbook.schemas import LOAD_INPUTS, REJECT_ADVICE, TEMPLATE_PERIOD_KEY
from spanbook.sources.landed import read_tables
from spanbook.sources.scratch import materialise

SAMPLE_SIZE = 20


def sample_rejects(
    rejects: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` rejects per reason, deterministically for a given seed.

    Rows are ranked by a hash of their content, so the sample does not depend on the partitioning,
    and each task emits only its lowest ``size`` rows per reason. ``rejects`` is read twice.
    """
    row_hash = F.xxhash64(F.lit(seed), F.to_json(F.struct(TEMPLATE_PERIOD_KEY)))
    sample_rank = F.row_number().over(
        Window.partitionBy("reason").orderBy(row_hash, *TEMPLATE_PERIOD_KEY)
    )
    reason_counts = rejects.groupBy("reason").agg(F.count("*").alias("n_rejects"))
    return (
        rejects.withColumn("draw_no", sample_rank)
        .filter(F.col("draw_no") <= size)
        .join(reason_counts, "reason")
        .select("reason", "draw_no", *TEMPLATE_PERIOD_KEY, "n_rejects")
    )


def build_reject_notices(template: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return each template row of a rejected period, with its upload, ``reason`` and ``advice``.

    ``rejects`` has one row per period, with unparseable dates reduced to null. Uploaders need the
    exact source rows, so these are recovered by joining back to the template on the parsed period.
    """
    # Struct equality is null-safe per field, so rows with a null email or date also match.
    period = F.struct(TEMPLATE_PERIOD_KEY).alias("period")
    lineage_cols = ["upload_id", "row_id"]
    rows = normalise(template, keep=lineage_cols).select(*lineage_cols, period)
    advice_by_reason = F.map_from_arrays(
        F.lit(list(REJECT_ADVICE)), F.lit(list(REJECT_ADVICE.values()))
    )
    hot = find_hot_keys(rows, ["period"])
    return salted_join(
        rows, rejects.select(period, "reason"), ["period"], "inner", hot
    ).select(
        *lineage_cols,
        "period.*",
        "reason",
        advice_by_reason[F.col("reason")].alias("advice")
    )


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 rejects per reason, since the full set is too large to review manually."""
    template, employees, balances = read_tables(spark, data_dir, *LOAD_INPUTS)
    return sample_rejects(
        materialise(plan_dry_run(validate(template), employees, balances).rejects())
    )


def reject_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected template row, with correction advice for its uploader."""
    template, employees, balances = read_tables(spark, data_dir, *LOAD_INPUTS)
    return build_reject_notices(
        template, plan_dry_run(validate(template), employees, balances).rejects()
    )
