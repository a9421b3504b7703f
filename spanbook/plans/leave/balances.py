"""Coverage, accrual and usage reports on the stored leave balances."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanbook.functions.periods import (
    is_valid_period,
    length_in_days,
    truncate_to_month,
)
from spanbook.functions.text import mail_domain
from spanbook.operators.intervals import merge_spans, compute_running_totals
from spanbook.schemas import DAY_COUNT_COLUMNS, STORED_PERIOD_KEY
from spanbook.sources.landed import read_table, read_tables

BALANCE_DATE = date(2025, 6, 30)
USAGE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _select_valid_periods(balances: DataFrame) -> DataFrame:
    return balances.filter(F.col("employee_id").isNotNull() & is_valid_period()).select(
        STORED_PERIOD_KEY
    )


def _explode_boundary_events(
    rows: DataFrame, start: Column, end_exclusive: Column
) -> DataFrame:
    """Expand each row into a start event (``sign`` 1) and an end event (-1), dated by ``at``."""
    events = F.stack(F.lit(2), start, F.lit(1), end_exclusive, F.lit(-1))
    return rows.select("*", events.alias("at", "sign"))


def compute_covered_spans(balances: DataFrame) -> DataFrame:
    """Merge each employee's periods into contiguous spans and compute the gap before each span."""
    periods_by_start = (
        _select_valid_periods(balances)
        .groupBy("employee_id", F.col("period_start").alias("span_start"))
        .agg(
            F.max("period_end").alias("span_end"),
            F.count_distinct("period_end").alias("n_periods"),
        )
    )
    spans = merge_spans(
        periods_by_start,
        ["employee_id"],
        ("span_start", "span_end"),
        F.lit(1),
        totals=["n_periods"],
    )
    previous_end = F.lag("span_end").over(
        Window.partitionBy("employee_id").orderBy("span_start")
    )
    return spans.withColumn("gap_days", F.datediff("span_start", previous_end) - 1)


def compute_balances_as_of(
    employees: DataFrame, balances: DataFrame, day: date
) -> DataFrame:
    """Return each employee's current and carried-over leave balance as of ``day``."""
    is_past = F.col("period_end") < day
    days_left = F.col("days_left")
    totals = (
        balances.filter(
            (F.col("active") == 1) & is_valid_period() & (F.col("period_start") <= day)
        )
        .groupBy("employee_id")
        .agg(
            F.count_if(~is_past).alias("n_current"),
            F.sum(F.when(~is_past, days_left)).alias("current_days_left"),
            F.sum(F.when(is_past, days_left)).alias("carried_days_left"),
            F.min(F.when(is_past & (days_left > 0), F.col("period_start"))).alias(
                "oldest_unused_start"
            ),
        )
    )
    return (
        employees.select("employee_id")
        .join(totals, "employee_id", "left")
        .fillna(0, ["n_current", "current_days_left", "carried_days_left"])
    )


def compute_totals_by_domain(balances: DataFrame, employees: DataFrame) -> DataFrame:
    """Roll up day counts by mail domain and year, with domain subtotals and a grand total."""
    # Pre-aggregate to one row per employee and year to avoid skew in the join.
    yearly_totals = (
        balances.filter(is_valid_period())
        .groupBy("employee_id", F.year("period_start").alias("start_year"))
        .agg(
            F.count("*").alias("n_rows"),
            *[F.sum(name).alias(name) for name in DAY_COUNT_COLUMNS],
        )
        .join(employees, "employee_id", "left")
        .withColumn(
            "mail_domain", F.coalesce(mail_domain(F.col("email")), F.lit("(none)"))
        )
    )
    # A rollup of empty input has no grand total, so always add a zero-count placeholder row.
    placeholder_row = balances.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("n_rows")
    )
    grain = (
        F.when(F.grouping("mail_domain") == 1, "TOTAL")
        .when(F.grouping("start_year") == 1, "DOMAIN")
        .otherwise("DOMAIN_YEAR")
    )
    return (
        yearly_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("mail_domain", "start_year")
        .agg(
            grain.alias("grain"),
            F.count_distinct("employee_id").alias("n_employees"),
            *[
                _sum_or_zero(name).alias(name)
                for name in ["n_rows", *DAY_COUNT_COLUMNS]
            ],
        )
        .filter((F.col("n_rows") > 0) | (F.col("grain") == "TOTAL"))
        .select(
            "grain",
            "mail_domain",
            "start_year",
            "n_rows",
            "n_employees",
            *DAY_COUNT_COLUMNS,
        )
        .withColumn("usage_rate", F.try_divide("days_taken", "days_granted"))
    )


def accrue_by_month(balances: DataFrame) -> DataFrame:
    """Compute leave accrued per calendar month, prorating each grant evenly over its period.

    Open-ended periods span hundreds of months, so periods are not exploded by month. Each emits
    daily rate deltas on its start date and the day after its end, which feed a running sum.
    """
    accruing_periods = balances.filter(
        is_valid_period() & F.col("days_granted").isNotNull()
    )
    start_month = truncate_to_month("period_start")
    end_month_exclusive = F.last_day("period_end") + 1
    month = truncate_to_month("at").alias("accrual_month")
    sign = F.col("sign")

    # Use decimals so the start and end deltas cancel exactly; doubles would leave rounding error.
    rate_delta = sign * (
        F.col("days_granted").cast("decimal(24,14)") / length_in_days()
    )
    days_before_event = F.dayofmonth("at") - 1
    monthly_rate_deltas = (
        _explode_boundary_events(
            accruing_periods, F.col("period_start"), F.col("period_end") + 1
        )
        .groupBy("at")
        .agg(F.sum(rate_delta.cast("decimal(30,20)")).alias("rate"))
        .groupBy(month)
        .agg(
            F.sum("rate").alias("rate"),
            F.sum(F.col("rate").cast("double") * days_before_event).alias("missed"),
        )
    )
    row_deltas = _explode_boundary_events(
        accruing_periods, start_month, end_month_exclusive
    ).select(month, sign.alias("rows"))

    month_ranges = (
        accruing_periods.dropna(subset="employee_id")
        .groupBy("employee_id", start_month.alias("first"))
        .agg(F.max(end_month_exclusive).alias("after"))
    )
    spans = merge_spans(month_ranges, ["employee_id"], ("first", "after"), F.lit(0))
    employee_deltas = _explode_boundary_events(
        spans, F.col("first"), F.col("after")
    ).select(month, sign.alias("people"))

    deltas = monthly_rate_deltas.unionByName(row_deltas, True).unionByName(
        employee_deltas, True
    )
    running_total_cols = {
        "rate_at_end": "rate",
        "n_rows": "rows",
        "n_employees": "people",
    }
    full_month_accrual = F.col("rate_at_end").cast("double") * F.dayofmonth(
        F.last_day("accrual_month")
    )
    return (
        compute_running_totals(
            deltas, "accrual_month", running_total_cols, step="1 month"
        )
        .filter(F.col("n_rows") > 0)
        .join(monthly_rate_deltas, "accrual_month", "left")
        .fillna(0, ["missed", "n_employees"])
        .select(
            "accrual_month",
            (full_month_accrual - F.col("missed")).alias("days_accrued"),
            "n_rows",
            "n_employees",
        )
    )


def compute_coverage_by_day(balances: DataFrame) -> DataFrame:
    """For each calendar day, count employees covered by at least one and at least two periods."""
    periods = _select_valid_periods(balances).distinct()
    employee_window = Window.partitionBy("employee_id").orderBy("on_date")
    coverage_events = (
        _explode_boundary_events(
            periods, F.col("period_start"), F.col("period_end") + 1
        )
        .groupBy("employee_id", F.col("at").alias("on_date"))
        .agg(F.sum("sign").alias("step"))
        .withColumn("depth", F.sum("step").over(employee_window))
    )

    def compute_coverage_delta(min_depth: int) -> Column:
        previous_depth = F.col("depth") - F.col("step")
        return (F.col("depth") >= min_depth).cast("int") - (
            previous_depth >= min_depth
        ).cast("int")

    deltas = coverage_events.select(
        "on_date",
        compute_coverage_delta(1).alias("once"),
        compute_coverage_delta(2).alias("twice"),
    )
    return compute_running_totals(
        deltas, "on_date", {"n_covered": "once", "n_double": "twice"}
    )


def compute_usage_quantiles(balances: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the usage rate (days taken / granted) per start year."""
    usage_rate = F.col("days_taken") / F.col("days_granted")
    quantiles = F.percentile_approx(
        usage_rate, list(USAGE_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        balances.dropna(subset=["period_start", "days_taken"])
        .filter(F.col("days_granted") > 0)
        .groupBy(F.year("period_start").alias("start_year"))
        .agg(
            F.count("*").alias("n_rows"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(USAGE_QUANTILES)
            ],
        )
    )


def coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's merged coverage spans to show where a period was never loaded."""
    return compute_covered_spans(read_table(spark, data_dir, "leave_balances"))


def balance_as_of(
    spark: SparkSession, data_dir: str, day: date = BALANCE_DATE
) -> DataFrame:
    """Report available days as of ``day`` for all employees, even those with no current period."""
    return compute_balances_as_of(
        *read_tables(spark, data_dir, "employees", "leave_balances"), day
    )


def balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report granted, taken and remaining days by mail domain and year, with subtotals."""
    return compute_totals_by_domain(
        *read_tables(spark, data_dir, "leave_balances", "employees")
    )


def monthly_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report leave accrued per month, with counts of the contributing periods and employees."""
    return accrue_by_month(read_table(spark, data_dir, "leave_balances"))


def daily_covered_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count covered employees per day, from the earliest period start to the latest period end."""
    return compute_coverage_by_day(read_table(spark, data_dir, "leave_balances"))


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of the leave usage rate per year."""
    return compute_usage_quantiles(read_table(spark, data_dir, "leave_balances"))
