"""Estimate how many of their granted leave days an employee will take."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.functions.periods import is_valid_period
from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.schemas import STORED_PERIOD_KEY
from spanbook.sources.landed import read_table
from spanbook.sources.scratch import materialise

ESTIMATE_YEAR = 2023
# Probability that an additional period repeats an extreme usage rate due to a data entry error.
_OUTLIER_PROBABILITY = 0.02


def estimate_days_taken(balances: DataFrame, year: int) -> DataFrame:
    """Predict the days taken in the periods that start in ``year``, from earlier periods only.

    An employee's usage rate (days taken / days granted) is fairly stable. Their median rate is
    shrunk towards the population median, more strongly for fewer periods or a larger deviation. A
    single extreme period is thus treated as an outlier and several as a pattern; none is discarded.
    """
    periods = balances.dropna(subset="employee_id").filter(
        is_valid_period() & (F.col("days_granted") > 0)
    )
    usage_stats = materialise(
        _compute_usage_stats(periods.filter(F.year("period_start") < year))
    )
    prior_rate, prior_iqr, prior_weight = _estimate_population_prior(usage_stats)

    target_periods = (
        periods.filter(F.year("period_start") == year)
        .groupBy(*STORED_PERIOD_KEY, "days_granted")
        .agg(F.avg("days_taken").alias("actual_days_taken"))
    )
    # Take the employee's median to be the point between the two middle values nearest the prior.
    offset = (
        F.greatest("low_middle", F.least("high_middle", F.lit(prior_rate))) - prior_rate
    )
    scaled_offset = F.coalesce(F.try_divide(offset, F.lit(2 * prior_iqr)), F.lit(0.0))
    shrinkage = prior_weight * (
        1 + scaled_offset**4 * _OUTLIER_PROBABILITY ** (2 * F.col("n") - 2)
    )
    employee_rate = prior_rate + offset * F.col("n") / (F.col("n") + shrinkage)
    usage_rate = F.greatest(F.coalesce(employee_rate, F.lit(prior_rate)), F.lit(0.0))
    predicted = F.col("days_granted") * usage_rate
    hot_keys = find_hot_keys(balances, ["employee_id"])
    return salted_join(
        target_periods, usage_stats, ["employee_id"], "left", hot_keys
    ).select(*target_periods.columns, predicted.alias("predicted_days_taken"))


def _compute_usage_stats(history: DataFrame) -> DataFrame:
    """Compute the count, two middle values and interquartile range of usage rates per employee."""
    quantiles = F.percentile_approx("usage", [0.25, 0.499, 0.501, 0.75])
    return (
        history.withColumn("usage", F.try_divide("days_taken", "days_granted"))
        .dropna(subset="usage")
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("n"),
            quantiles[1].alias("low_middle"),
            quantiles[2].alias("high_middle"),
            (quantiles[3] - quantiles[0]).alias("spread"),
        )
    )


def _estimate_population_prior(usage_stats: DataFrame) -> tuple[float, float, float]:
    """Return the population's median usage rate, its IQR and the prior's weight in periods."""
    quartiles, within_iqr = usage_stats.agg(
        F.percentile_approx(
            (F.col("low_middle") + F.col("high_middle")) / 2, [0.25, 0.5, 0.75]
        ),
        F.percentile_approx(F.when(F.col("n") > 1, F.col("spread")), 0.5),
    ).first()
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    between_iqr = q3 - q1
    return (
        median,
        between_iqr,
        ((within_iqr or 0.0) / between_iqr) ** 2 if between_iqr else 1.0,
    )


def days_taken_estimate(
    spark: SparkSession, data_dir: str, year: int = ESTIMATE_YEAR
) -> DataFrame:
    """Return a year's predicted and actual days taken, for planning and imputing missing values."""
    return estimate_days_taken(read_table(spark, data_dir, "leave_balances"), year)
