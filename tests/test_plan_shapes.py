"""Tests for column pruning, predicate pushdown and shuffle counts in the core query plans."""

import pytest
from spanbook.plans.leave.reconcile import plan_load
from spanbook.plans.leave.template import validate
from spanbook.queries import discover_queries
from spanbook.schemas import LOAD_INPUTS
from spanbook.sources.landed import read_tables


@pytest.fixture
def plan_of(spark, sample_tables, plain_shuffles, capsys):
    def explain(name, tables=sample_tables):
        discover_queries()[name](spark, tables.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("template_normalise", 0),
        ("day_count_audit", 0),
        ("nutrition_parse", 1),
        ("period_revision_history", 1),
        ("double_submit_orders", 1),
        ("template_validate", 2),
        ("year_conflict_groups", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("- Exchange") == shuffles
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize(
    "name", ["period_revision_history", "double_submit_orders", "form_nutrition_panel"]
)
def test_hot_key_does_not_cause_source_rescan(plan_of, odd_tables, name):
    plan = plan_of(name, odd_tables)
    assert "_chunk" in plan and odd_tables.folder not in plan
    assert plan.count("- Exchange") <= 4


@pytest.fixture
def load_plan(spark, sample_tables, plain_shuffles):
    template_df, employees_df, balances_df = read_tables(
        spark, sample_tables.folder, *LOAD_INPUTS
    )
    return plan_load(validate(template_df), employees_df, balances_df)


def test_conflict_check_prunes_day_count_and_remarks_columns(plan_of):
    plan = plan_of("clash_pairs")
    assert "fecha_inicio_periodo" in plan
    assert not any(
        column in plan for column in ("dias_", "observaciones", "days_granted")
    )


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "LessThanOrEqual(period_start,2025-06-30)" in plan_of("balance_as_of")
    assert "EqualTo(submitted,true)" in plan_of("top_recipes")


def test_candidates_are_shuffled_once_for_employee_join(load_plan, capsys):
    load_plan.inserts().explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "- Exchange" in line
    ]
    # One shuffle each for candidates and employees, and two for the small set of rejected periods.
    assert len(shuffles) == 4
    assert sum("period_start" in line for line in shuffles) == 1
