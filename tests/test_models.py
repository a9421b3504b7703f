"""Tests that the models outperform naive baselines on held-out data without target leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanbook.models.anomalies import balance_anomaly_scores, score_anomalies
from spanbook.models.days_taken import (
    ESTIMATE_YEAR,
    days_taken_estimate,
    estimate_days_taken,
)
from spanbook.models.forecast import (
    FORECAST_MONTH,
    forecast_demand,
    fruit_demand_forecast,
)
from spanbook.models.submits import TRAINING_CUTOFF, form_submit_model, predict_submits
from spanbook.models.suggestions import next_fruit_suggestions, suggest_fruits
from spanbook.models.tastes import NUM_SEGMENTS, taste_segments
from spanbook.plans.leave.template_sql import PERIOD_VERDICTS
from spanbook.plans.orders.catalog import Catalog, read_catalog
from spanbook.plans.orders.ingredients_sql import ORDER_TOKENS
from spanbook.plans.orders.intake import get_distinct_orders
from spanbook.plans.orders.intake_sql import ORDER_CTES
from spanbook.schemas import TEMPLATE_PERIOD_KEY
from spanbook.sources.landed import read_table
from tests.support import assert_same_rows, create_df, collect_tuples

GRANTED_BALANCES_SQL = """leave_balances
WHERE employee_id IS NOT NULL AND period_start < period_end AND days_granted > 0"""


def new_orders(tables):
    return tables.sql(
        f"WITH {ORDER_CTES} SELECT run_id, ran_at::DATE, selections FROM new_orders"
    )


def test_days_taken_estimate_beats_mean_baseline(spark, medium_tables):
    ((mean,),) = medium_tables.sql(
        f"SELECT avg(days_taken) FROM {GRANTED_BALANCES_SQL} AND year(period_start) < {ESTIMATE_YEAR}"
    )
    pdf = days_taken_estimate(spark, medium_tables.folder).toPandas().dropna()
    mae = (pdf.actual_days_taken - pdf.predicted_days_taken).abs().mean()
    assert len(pdf) > 1_000
    assert mae <= 0.65 * (pdf.actual_days_taken - mean).abs().mean()


def test_estimates_every_period_without_target_leakage(spark, odd_tables):
    estimates_df = days_taken_estimate(spark, odd_tables.folder)
    expected = odd_tables.sql(
        f"""SELECT employee_id, period_start, period_end, days_granted, avg(days_taken)
        FROM {GRANTED_BALANCES_SQL} AND year(period_start) = {ESTIMATE_YEAR} GROUP BY ALL"""
    )
    valid_df = estimates_df.filter(F.col("predicted_days_taken").between(0, 1e12))
    assert_same_rows(valid_df.drop("predicted_days_taken"), expected)

    train_label = F.when(F.year("period_start") < ESTIMATE_YEAR, F.col("days_taken"))
    masked_df = read_table(spark, odd_tables.folder, "leave_balances").withColumn(
        "days_taken", train_label
    )
    masked_estimates_df = estimate_days_taken(masked_df, ESTIMATE_YEAR)
    assert_same_rows(
        masked_estimates_df.drop("actual_days_taken"),
        estimates_df.drop("actual_days_taken"),
    )


def test_overdrawn_leave_is_treated_as_outlier_unless_recurring(spark):
    typical_histories = {
        n: [4 + n % 5 + (n + year) % 3 for year in range(5)] for n in range(50)
    }
    histories = {
        **typical_histories,
        100: [20] * 5,
        101: [21] * 5,
        102: [700],
        103: [-9] * 5,
    }
    rows = [
        (
            employee_id,
            date(ESTIMATE_YEAR - lag, 1, 1),
            date(ESTIMATE_YEAR - lag, 12, 31),
            10,
            days,
        )
        for employee_id, history in histories.items()
        for lag, days in enumerate([None, *history])
    ]
    estimates_df = estimate_days_taken(
        create_df(spark, rows, "leave_balances"), ESTIMATE_YEAR
    )
    predicted = {
        row[0]: row[-1] for row in collect_tuples(estimates_df) if row[0] >= 100
    }
    assert predicted == pytest.approx({100: 19, 101: 20, 102: 7, 103: 0}, abs=1)


def test_anomalous_periods_score_higher_and_report_main_cause(spark):
    history = [
        (1, date(y, 3, 1), date(y + 1, 2, 28), 20, 15, 5) for y in range(2019, 2024)
    ]
    cells_by_cause = {
        None: ("2025-03-01", "2026-02-28", "21", "14", "7"),
        "START_DAY": ("2025-09-01", "2026-08-31", "20", "15", "5"),
        "LENGTH": ("2025-03-01", "2099-12-31", "20", "15", "5"),
        "DAYS_GRANTED": ("2026-03-01", "2027-02-28", "200", "15", "185"),
        "DAYS_TAKEN": ("2027-03-01", "2028-02-28", "20", "150", "-130"),
        "DAYS_LEFT": ("2028-03-01", "2029-02-28", "20", "15", "50"),
    }
    rows = [
        (n, 1, datetime(2025, 7, 1), "a", *cells)
        for n, cells in enumerate(cells_by_cause.values())
    ]
    scores_df = score_anomalies(
        create_df(spark, rows, "leave_template_rows"),
        create_df(spark, [(1, "a "), (2, "a")], "employees"),
        create_df(spark, history, "leave_balances"),
    )
    baseline, *anomalies = scores_df.orderBy("row_id").collect()
    assert [row.main_cause for row in (baseline, *anomalies)] == list(cells_by_cause)
    assert all(row.anomaly_score > 3 * baseline.anomaly_score for row in anomalies)


def test_every_uploaded_period_has_one_finite_score(spark, odd_tables):
    scores_df = balance_anomaly_scores(spark, odd_tables.folder)
    assert_same_rows(
        scores_df.filter(F.col("anomaly_score").between(0, 1_000)).select(
            TEMPLATE_PERIOD_KEY
        ),
        odd_tables.sql(PERIOD_VERDICTS, TEMPLATE_PERIOD_KEY),
    )


def test_submit_model_meets_auc_and_calibration_thresholds(spark, medium_tables):
    pdf = form_submit_model(spark, medium_tables.folder).toPandas()
    n_positive = pdf.did_submit.sum()
    n_negative = (~pdf.did_submit).sum()
    rank_sum = pdf.submit_probability.rank()[pdf.did_submit].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.65
    assert pdf.submit_probability.mean() == pytest.approx(
        pdf.did_submit.mean(), abs=0.08
    )


def test_every_held_out_session_has_valid_probability(spark, sample_tables):
    scored_df = form_submit_model(spark, sample_tables.folder)
    expected = sample_tables.sql(
        f"""SELECT session_id, count(*) FILTER (submitted) > 0 FROM form_runs
        WHERE session_id IS NOT NULL GROUP BY ALL HAVING min(ran_at) >= '{TRAINING_CUTOFF}'"""
    )
    valid_df = scored_df.filter(F.col("submit_probability").between(0, 1))
    assert_same_rows(valid_df.drop("submit_probability"), expected)


def test_submit_model_does_not_train_on_held_out_labels(spark):
    runs = [
        (1, 1, datetime(2025, 10, 31), None, None, None, None),
        (2, 2, datetime(2025, 11, 1), None, "", [None], True),
    ]
    scored_df = predict_submits(create_df(spark, runs, "form_runs"), TRAINING_CUTOFF)
    assert collect_tuples(scored_df) == [(2, True, 0.0)]


@pytest.mark.parametrize("which", ["medium_tables", "odd_tables"])
def test_within_segment_variance_is_below_total_variance(spark, request, which):
    tables = request.getfixturevalue(which)
    baskets = {run_id: frozenset(fruits) for run_id, _, fruits in new_orders(tables)}
    pdf = taste_segments(spark, tables.folder).toPandas()
    assert sorted(pdf.run_id) == sorted(baskets)
    assert set(pdf.segment) == set(range(NUM_SEGMENTS))
    assert pdf.groupby(pdf.run_id.map(baskets)).segment.nunique().max() == 1

    fruits = set().union(*baskets.values())
    vectors = np.array(
        [[fruit in baskets[run_id] for fruit in fruits] for run_id in pdf.run_id], float
    )
    centroids = np.array(
        [vectors[pdf.segment == segment].mean(0) for segment in range(NUM_SEGMENTS)]
    )
    np.testing.assert_array_equal(pdf.n_fruits, vectors.sum(1))
    np.testing.assert_allclose(
        pdf.squared_distance, ((vectors - centroids[pdf.segment]) ** 2).sum(1)
    )
    assert pdf.squared_distance.sum() <= 0.9 * ((vectors - vectors.mean(0)) ** 2).sum()


def test_suggestions_beat_popularity_baseline(spark, medium_tables):
    orders = new_orders(medium_tables)
    train_counts = Counter(
        f for _, day, fruits in orders if day < TRAINING_CUTOFF for f in set(fruits)
    )
    popular = sorted(train_counts, key=lambda fruit: (-train_counts[fruit], fruit))
    holdout = {
        run_id: fruits
        for run_id, day, fruits in orders
        if day >= TRAINING_CUTOFF and len(fruits) > 1
    }
    catalog = {name for _, name, _ in medium_tables.rows("fruit_options")} - {None}

    rows = collect_tuples(next_fruit_suggestions(spark, medium_tables.folder))
    assert sorted(row[0] for row in rows) == sorted(holdout)
    hits = baseline_hits = 0
    for run_id, last_fruit, *suggested in rows:
        *selected, target = holdout[run_id]
        assert last_fruit == target
        assert len(set(suggested) & catalog - set(selected)) == 3
        hits += target in suggested
        baseline_hits += (
            target in [fruit for fruit in popular if fruit not in selected][:3]
        )
    assert hits >= 1.2 * baseline_hits


def test_suggestions_do_not_depend_on_held_out_fruit(spark, odd_tables):
    catalog = read_catalog(spark, odd_tables.folder)
    orders_df = get_distinct_orders(
        read_table(spark, odd_tables.folder, "form_runs"), catalog
    )
    masked = F.array_append(F.slice("selections", 1, F.size("selections") - 1), "Fig")
    selections = F.when(
        F.to_date("ran_at") < TRAINING_CUTOFF, F.col("selections")
    ).otherwise(masked)
    assert_same_rows(
        *[
            suggest_fruits(df, catalog, TRAINING_CUTOFF).drop("last_fruit")
            for df in (orders_df, orders_df.withColumn("selections", selections))
        ]
    )


@pytest.mark.parametrize(("size", "bound"), [("medium", 0.95), ("large", 0.5)])
def test_forecast_beats_per_fruit_mean_baseline(spark, request, size, bound):
    tables = request.getfixturevalue(f"{size}_tables")
    demand = defaultdict(Counter)
    for fruit, day, n_orders in tables.sql(
        f"""SELECT fruit_name, ordered_at::DATE, count(DISTINCT order_id)
        FROM ({ORDER_TOKENS}) JOIN drink_orders USING (order_id)
        WHERE is_known AND ordered_at IS NOT NULL GROUP BY ALL"""
    ):
        demand[fruit][day] = n_orders
    ((first_day,),) = tables.sql("SELECT min(ordered_at)::DATE FROM drink_orders")
    train_totals = {
        fruit: sum(n for day, n in daily_counts.items() if day < FORECAST_MONTH)
        for fruit, daily_counts in demand.items()
    }

    rows = collect_tuples(fruit_demand_forecast(spark, tables.folder))
    horizon = [
        FORECAST_MONTH.replace(day=day_of_month) for day_of_month in range(1, 31)
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (fruit, day, demand[fruit][day])
            for fruit in demand
            if train_totals[fruit]
            for day in horizon
        ],
    )
    n_days = (FORECAST_MONTH - first_day).days
    sse = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
    assert sse <= bound * sum(
        (actual - train_totals[f] / n_days) ** 2 for f, _, actual, _ in rows
    )


@pytest.mark.parametrize(
    "month", [date(2025, 11, 1), date(2026, 2, 1)], ids=["short", "long"]
)
def test_forecast_uses_only_orders_before_target_month(spark, odd_tables, month):
    orders_df = read_table(spark, odd_tables.folder, "drink_orders")
    catalog = read_catalog(spark, odd_tables.folder)
    forecast = collect_tuples(
        forecast_demand(orders_df, catalog, month).drop("actual_orders")
    )
    masked_forecast_df = forecast_demand(
        orders_df.filter(F.to_date("ordered_at") < month), catalog, month
    )
    assert forecast
    assert all(0 <= row[-1] < 1e6 for row in forecast)
    assert_same_rows(masked_forecast_df.drop("actual_orders"), forecast)


@pytest.mark.parametrize(
    ("n_days", "gap", "low", "high"), [(360, 365, 0.1, 10), (3, 0, 9.9, 10.1)]
)
def test_forecast_handles_stale_or_short_history(spark, n_days, gap, low, high):
    days = [datetime(2025, 5, 31) - timedelta(gap + n) for n in range(n_days)]
    orders_df = create_df(
        spark, [(n, day, "Fig ") for n, day in enumerate(days * 10)], "drink_orders"
    )
    catalog = Catalog(create_df(spark, [(1, "Fig")], "fruit_options"))
    forecast = collect_tuples(forecast_demand(orders_df, catalog, FORECAST_MONTH))
    assert len(forecast) == 30 and all(low < row[-1] < high for row in forecast)
