"""Report and resolve conflicts between a person's periods within a batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.functions.periods import period_key
from spanbook.operators.intervals import classify_periods, find_non_overlapping_periods
from spanbook.operators.newest_wins import resolve_overlaps_by_recency
from spanbook.operators.overlap_counts import count_overlaps
from spanbook.plans.leave.template import (
    ARRIVAL_ORDER,
    get_latest_periods,
    select_valid_rows,
    validate,
)
from spanbook.schemas import TEMPLATE_PERIOD_KEY, Verdict
from spanbook.sources.landed import read_table
from spanbook.sources.scratch import materialise


def _filter_overlapping(verdicts: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep only overlapping periods. Most periods do not overlap and cannot affect the result."""
    overlapping = verdicts.filter(
        F.col("verdict").isin(Verdict.CONTAINED, Verdict.OVERLAP)
    )
    return materialise(overlapping.select(*TEMPLATE_PERIOD_KEY, *extra_cols))


def explain_overlaps(template: DataFrame) -> DataFrame:
    """For each overlapping period, count the periods it overlaps, is contained in and contains."""
    return count_overlaps(_filter_overlapping(validate(template)), "person_email")


def resolve_overlaps(template: DataFrame) -> DataFrame:
    """Flag whether each overlapping period is ``kept``, giving priority to newer periods."""
    latest_periods = get_latest_periods(
        select_valid_rows(template, keep=ARRIVAL_ORDER), figures=()
    )
    verdicts = classify_periods(latest_periods.drop("n_rows"), "person_email")
    resolved = resolve_overlaps_by_recency(
        _filter_overlapping(verdicts, *ARRIVAL_ORDER), "person_email", ARRIVAL_ORDER
    )
    return resolved.select(*TEMPLATE_PERIOD_KEY, "row_id", "kept")


def find_year_conflicts(template: DataFrame) -> DataFrame:
    """Aggregate each person's non-overlapping periods that share a start year."""
    # These periods are disjoint and start in the same year, so collect_list has at most 183 items.
    period_keys = F.array_join(F.sort_array(F.collect_list(period_key())), ",")
    return (
        find_non_overlapping_periods(select_valid_rows(template), "person_email")
        .filter(F.col("verdict") == Verdict.DUP_YEAR)
        .groupBy("person_email", F.year("period_start").alias("start_year"))
        .agg(
            F.count("*").alias("n_periods"),
            period_keys.alias("period_keys"),
            F.min("period_start").alias("first_start"),
            F.max("period_end").alias("last_end"),
        )
    )


def period_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlap counts for each period rejected because of an overlap."""
    return explain_overlaps(read_table(spark, data_dir, "leave_template_rows"))


def overlap_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlaps in favour of the most recently uploaded period instead of rejecting all."""
    return resolve_overlaps(read_table(spark, data_dir, "leave_template_rows"))


def year_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report people with multiple periods starting in the same year, and list those periods."""
    return find_year_conflicts(read_table(spark, data_dir, "leave_template_rows"))
