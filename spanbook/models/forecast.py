"""Forecast the daily number of orders containing each fruit over a month."""

import calendar
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.plans.orders.catalog import Catalog, read_catalog
from spanbook.plans.orders.ingredients import compute_daily_demand
from spanbook.sources.landed import read_table
from spanbook.sources.scratch import materialise

FORECAST_MONTH = date(2025, 6, 1)
_FITTING_STEPS = 40
# Age at which an observation has half the weight of the most recent one.
_HALF_LIFE_DAYS = 365
# Ridge penalties, as the history length at which the trend or a weekday effect is shrunk by half.
_TREND_PENALTY_DAYS = 60
_SEASONALITY_PENALTY_DAYS = 7


def forecast_demand(
    orders: DataFrame, catalog: Catalog, month_start: date
) -> DataFrame:
    """Return forecast and actual orders per fruit and day for the month from ``month_start``.

    Total orders are modelled as a trend times a weekday factor, with a constant share per fruit.
    Fitting trend and seasonality to the totals keeps the forecast stable even for rare fruits.
    """
    month_end = month_start.replace(
        day=calendar.monthrange(month_start.year, month_start.month)[1]
    )
    demand = materialise(compute_daily_demand(orders, catalog))
    history = demand.filter(F.col("on_date") < month_start)
    totals = history.filter(F.isnull("fruit_name"))
    expected = _expected_orders(
        dict(totals.select("on_date", "n_orders").collect()), month_start
    )
    share = F.col("held") / totals.agg(F.sum("n_orders")).scalar()
    return (
        history.dropna(subset="fruit_name")
        .groupBy("fruit_name")
        .agg(F.sum("n_orders").alias("held"))
        .withColumn(
            "on_date", F.explode(F.sequence(F.lit(month_start), F.lit(month_end)))
        )
        .join(demand, ["fruit_name", "on_date"], "left")
        .select(
            "fruit_name",
            "on_date",
            F.coalesce("n_orders", F.lit(0)).alias("actual_orders"),
            (share * expected).alias("forecast_orders"),
        )
    )


def _expected_orders(orders_by_day: dict[date, int], origin: date) -> Column:
    """Return the expected total orders for ``on_date``, fitted to daily totals before ``origin``.

    Uses a Poisson regression with time-decayed weights. A ridge penalty shrinks the trend and the
    weekday effects, so the forecast from a short history stays close to its mean.
    """
    if not orders_by_day:
        return F.lit(0.0)
    offsets = np.arange((min(orders_by_day) - origin).days, 0)
    totals = np.array(
        [orders_by_day.get(origin + timedelta(int(n)), 0) for n in offsets]
    )
    weekdays = np.eye(7)[(origin.weekday() + offsets) % 7]
    design = np.column_stack([np.ones(len(offsets)), offsets, weekdays])
    weights = 1 / (1 - offsets / _HALF_LIFE_DAYS)
    mean = np.average(totals, weights=weights)
    penalty = np.diag(
        [0, _TREND_PENALTY_DAYS**3 / 12, *[_SEASONALITY_PENALTY_DAYS / 7] * 7]
    )

    coefs = np.zeros(len(penalty))
    for _ in range(_FITTING_STEPS):
        rates = np.exp(design @ coefs)
        gradient = design.T @ (weights * (totals / mean - rates)) - penalty @ coefs
        step = np.linalg.solve(
            design.T * (weights * rates) @ design + penalty, gradient
        )
        coefs += step / max(1, (design @ step).max())

    intercept, slope, *weekday_coefs = coefs.tolist()
    # Extrapolate the trend linearly to avoid exponential growth.
    trend = F.greatest(1 + slope * F.datediff("on_date", F.lit(origin)), F.lit(0.0))
    return (
        trend
        * F.lit((mean * np.exp(np.add(intercept, weekday_coefs))).tolist())[
            F.weekday("on_date")
        ]
    )


def fruit_demand_forecast(
    spark: SparkSession, data_dir: str, month_start: date = FORECAST_MONTH
) -> DataFrame:
    """Forecast a month of daily demand per fruit from the stored orders that precede it."""
    orders = read_table(spark, data_dir, "drink_orders")
    return forecast_demand(orders, read_catalog(spark, data_dir), month_start)
