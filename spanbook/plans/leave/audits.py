"""Data quality audits for the stored table, which has no primary key or day count validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.operators.intervals import classify_periods
from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.schemas import DAY_COUNT_COLUMNS, STORED_PERIOD_KEY, Verdict
from spanbook.sources.landed import read_table, read_tables


def audit_periods(balances: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the distinct stored periods that fail load validation or have duplicate rows."""
    periods = balances.groupBy(STORED_PERIOD_KEY).agg(F.count("*").alias("n_rows"))
    known_employees = employees.select("employee_id", F.lit(True).alias("is_known"))
    problem = (
        F.when(F.col("is_known").isNull(), Verdict.NO_EMPLOYEE)
        .when(F.col("verdict") != Verdict.OK, F.col("verdict"))
        .when(F.col("n_rows") > 1, "REPEATED")
    )
    hot_keys = find_hot_keys(balances, ["employee_id"])
    return (
        salted_join(
            classify_periods(periods, "employee_id"),
            known_employees,
            ["employee_id"],
            "left",
            hot_keys,
        )
        .select(*STORED_PERIOD_KEY, "n_rows", problem.alias("problem"))
        .dropna(subset="problem")
    )


def audit_day_counts(balances: DataFrame) -> DataFrame:
    """Return stored rows whose day counts are MISSING, inconsistent (MISMATCH) or NEGATIVE."""
    expected_days_left = F.col("days_granted").cast("bigint") - F.col("days_taken")
    issue = (
        F.when(expected_days_left.isNull() | F.isnull("days_left"), "MISSING")
        .when(expected_days_left != F.col("days_left"), "MISMATCH")
        .when(F.least(*DAY_COUNT_COLUMNS) < 0, "NEGATIVE")
    )
    return balances.select(
        *STORED_PERIOD_KEY,
        *DAY_COUNT_COLUMNS,
        expected_days_left.alias("expected_left"),
        issue.alias("issue")
    ).dropna(subset="issue")


def stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored periods against the load rules: orphans, bad dates, overlaps and duplicates."""
    return audit_periods(*read_tables(spark, data_dir, "leave_balances", "employees"))


def day_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored balances with invalid day counts."""
    return audit_day_counts(read_table(spark, data_dir, "leave_balances"))
