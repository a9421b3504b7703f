"""Tests that queries with reference SQL match it on sample, edge-case and empty tables."""

from functools import partial

import pytest

from spanbook.jobs import maintenance_sql, workbook_export_sql
from spanbook.jobs import orders_sql as order_jobs_sql
from spanbook.plans.leave import (
    audits_sql,
    balances_sql,
    conflicts_sql,
    identity_sql,
    rejects_sql,
    review_sql,
    template_sql,
    uploads_sql,
)
from spanbook.plans.orders import (
    baskets_sql,
    behaviour_sql,
    ingredients_sql,
    intake_sql,
    nutrition_sql,
)
from spanbook.queries import discover_queries
from spanbook.runtime import run_concurrently
from spanbook.streaming import leave_sql as leave_streams_sql
from spanbook.streaming import orders_sql as order_streams_sql
from tests.support import assert_same_rows

QUERIES = discover_queries()
REFERENCE_SQL = {
    "template_workbook_export": workbook_export_sql.EXPORTED_CELLS,
    "leave_keyed_delete": maintenance_sql.WITHDRAWN_PERIODS,
    "stored_repeat_repair": maintenance_sql.DEDUPLICATED_TABLE,
    "template_normalise": template_sql.TYPED_ROWS,
    "template_cell_profile": template_sql.CELL_PROFILE,
    "period_dedupe": template_sql.DEDUPED_PERIODS,
    "template_validate": template_sql.PERIOD_VERDICTS,
    "period_overlap_counts": conflicts_sql.OVERLAP_COUNTS,
    "year_conflict_groups": conflicts_sql.YEAR_CONFLICTS,
    "leave_load_summary": review_sql.LOAD_SUMMARY,
    "stored_periods_of_batch": review_sql.STORED_PERIODS_OF_BATCH,
    "clash_pairs": review_sql.CONFLICT_PAIRS,
    "candidate_outcomes": review_sql.CANDIDATE_OUTCOMES,
    "reject_notices": rejects_sql.REJECT_NOTICES,
    "leave_change_set": review_sql.CHANGE_SET,
    "lost_period_audit": review_sql.LOST_PERIODS,
    "template_stored_diff": review_sql.TEMPLATE_STORED_DIFFERENCES,
    "upload_scorecard": uploads_sql.UPLOAD_SCORES,
    "reject_follow_up": uploads_sql.REJECT_FOLLOW_UPS,
    "period_revision_history": uploads_sql.PERIOD_REVISIONS,
    "heavy_hitter_emails": uploads_sql.PLACEHOLDER_EMAILS,
    "identity_resolve": identity_sql.RESOLVED_EMAILS,
    "employee_email_audit": identity_sql.EMPLOYEE_EMAIL_ISSUES,
    "stored_table_audit": audits_sql.STORED_PERIOD_PROBLEMS,
    "day_count_audit": audits_sql.DAY_COUNT_ISSUES,
    "coverage_spans": balances_sql.COVERED_SPANS,
    "balance_as_of": balances_sql.BALANCES_ON_DATE,
    "balance_rollup": balances_sql.TOTALS_BY_DOMAIN,
    "monthly_accrual": balances_sql.MONTHLY_ACCRUAL,
    "daily_covered_employees": balances_sql.DAILY_COVERAGE,
    "order_intake": order_jobs_sql.ORDERS_AFTER_INTAKE,
    "form_rejects": intake_sql.REFUSED_FORMS,
    "nutrition_parse": nutrition_sql.PARSED_RESPONSES,
    "form_nutrition_panel": nutrition_sql.FACTS_SHOWN,
    "order_nutrition_totals": nutrition_sql.ORDER_TOTALS,
    "option_lookup_health": nutrition_sql.LOOKUP_HEALTH,
    "nutrition_outages": nutrition_sql.OUTAGES,
    "order_ingredients_split": ingredients_sql.ORDER_TOKENS,
    "fruit_demand_weekly": ingredients_sql.WEEKLY_DEMAND,
    "top_recipes": baskets_sql.MONTHLY_TOP_RECIPES,
    "frequent_fruit_sets": baskets_sql.FREQUENT_ITEMSETS,
    "double_submit_orders": behaviour_sql.DOUBLE_SUBMITS,
    "form_selection_edits": behaviour_sql.SELECTION_EDITS,
    "stream_upload_quality": leave_streams_sql.DAILY_UPLOAD_QUALITY,
    "stream_period_latest": leave_streams_sql.LATEST_PERIODS,
    "stream_overlap_alerts": leave_streams_sql.OVERLAP_ALERTS,
    "order_intake_stream": order_streams_sql.NEW_ORDERS,
    "stream_fruit_demand": order_streams_sql.SLIDING_DEMAND,
    "stream_form_visits": order_streams_sql.VISITS,
    "stream_nutrition_upsert": order_streams_sql.CURRENT_NUTRITION,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(
    spark, sample_tables, odd_tables, empty_tables, name
):
    def assert_matches_sql(tables):
        result_df = QUERIES[name](spark, tables.folder)
        expected = tables.sql(REFERENCE_SQL[name], result_df.columns)
        assert (
            expected or tables is empty_tables
        ), f"{tables.folder} has nothing to find"
        assert_same_rows(result_df, expected, where=tables.folder)

    datasets = (sample_tables, odd_tables, empty_tables)
    run_concurrently(
        spark, *[partial(assert_matches_sql, tables) for tables in datasets]
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - REFERENCE_SQL.keys()))
def test_query_without_reference_sql_handles_empty_tables(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables.folder).collect() == []
