"""Anomaly scoring of incoming leave periods against each employee's history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.functions.periods import is_valid_period, length_in_days
from spanbook.operators.skew import salted_join
from spanbook.plans.leave.identity import hot_emails, owners
from spanbook.plans.leave.template import ARRIVAL_ORDER, get_latest_periods, normalise
from spanbook.schemas import LOAD_INPUTS, TEMPLATE_PERIOD_KEY
from spanbook.sources.landed import read_tables

_DAYS_PER_YEAR = 365
# Deviation assigned to a missing or unparseable value, in multiples of the tolerance.
_MISSING_DEVIATION = 10.0
# Bounds the median's relative rank error to 1 / accuracy while keeping the sketch small.
_MEDIAN_ACCURACY = 100


@dataclass(frozen=True)
class _Feature:
    """A feature of a period that is expected to be stable for a given employee."""

    name: str
    value: Column
    tolerance: float
    cycle: int | None = None

    @property
    def usual(self) -> str:
        """The name of the column that holds the feature's median."""
        return f"usual_{self.name.lower()}"

    def median(self) -> Column:
        """Return an aggregate expression for the feature's approximate median."""
        return F.percentile_approx(self.value, 0.5, _MEDIAN_ACCURACY).alias(self.usual)

    def deviation(self, global_median: float | None) -> Column:
        """Return the distance in tolerances from the employee's median, else ``global_median``."""
        if self.cycle:
            # The leave year's start day varies by employee, so the global median does not apply.
            half_cycle = self.cycle / 2
            distance = half_cycle - F.abs(
                half_cycle - F.abs(self.value - F.col(self.usual))
            )
        else:
            distance = F.abs(self.value - F.coalesce(self.usual, F.lit(global_median)))
        fallback = F.when(self.value.isNull(), _MISSING_DEVIATION).otherwise(0.0)
        return F.coalesce(distance / self.tolerance, fallback)


def _build_features() -> list[_Feature]:
    granted = F.col("days_granted").cast("double")
    return [
        _Feature(
            "START_DAY", F.dayofyear("period_start"), tolerance=7, cycle=_DAYS_PER_YEAR
        ),
        _Feature("LENGTH", length_in_days(), tolerance=7),
        _Feature("DAYS_GRANTED", granted, tolerance=3),
        _Feature("DAYS_TAKEN", F.col("days_taken").cast("double"), tolerance=10),
        _Feature(
            "DAYS_LEFT", granted - F.col("days_taken") - F.col("days_left"), tolerance=1
        ),
    ]


def score_anomalies(
    template: DataFrame, employees: DataFrame, balances: DataFrame
) -> DataFrame:
    """Score each incoming period against its employee's history; higher is more anomalous.

    Five features are compared with the employee's medians, or the global medians if there is no
    history: start day of year, length, days granted, days taken and the discrepancy in days left.
    The score sums the log-scaled deviations, so several anomalous features outweigh one extreme
    value. ``main_cause`` names the feature that deviates most, or is null if all are in tolerance.
    """
    features = _build_features()
    history = balances.filter(is_valid_period())
    global_medians = history.agg(*[feat.median() for feat in features]).first()
    deviations = {
        f"off_{feat.name}": feat.deviation(global_medians[feat.usual])
        for feat in features
    }
    max_deviation = F.greatest(*deviations)
    causes = [
        F.when(F.col(f"off_{feat.name}") == max_deviation, feat.name)
        for feat in features
    ]

    periods = get_latest_periods(normalise(template, keep=ARRIVAL_ORDER))
    baselines = _build_baselines(history, employees, features)
    return (
        salted_join(periods, baselines, ["person_email"], "left", hot_emails(template))
        .withColumns(deviations)
        .select(
            *TEMPLATE_PERIOD_KEY,
            "row_id",
            "employee_id",
            F.coalesce("n_history", F.lit(0)).alias("n_history"),
            sum(map(F.log1p, deviations)).alias("anomaly_score"),
            F.when(max_deviation > 1, F.coalesce(*causes)).alias("main_cause"),
        )
    )


def _build_baselines(
    history: DataFrame, employees: DataFrame, features: Sequence[_Feature]
) -> DataFrame:
    """Compute feature medians per email; if shared, use the employee with the longest history."""
    employee_stats = history.groupBy("employee_id").agg(
        F.count("*").alias("n_history"), *[feat.median() for feat in features]
    )
    profile = F.struct("n_history", "employee_id", *[feat.usual for feat in features])
    return (
        owners(employees)
        .join(employee_stats, "employee_id", "left")
        .groupBy("person_email")
        .agg(F.max(profile).alias("profile"))
        .select("person_email", "profile.*")
    )


def balance_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each incoming period, to prioritise them for review."""
    return score_anomalies(*read_tables(spark, data_dir, *LOAD_INPUTS))
