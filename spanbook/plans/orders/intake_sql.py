"""DuckDB SQL for :mod:`spanbook.plans.orders.intake`."""

ORDER_CTES = """
runs AS MATERIALIZED (SELECT DISTINCT * FROM form_runs),
picks AS (
    SELECT run_id, ran_at, generate_subscripts(selections, 1)::INTEGER AS pick_no,
           unnest(selections) AS fruit_name
    FROM runs
),
unknown_picks AS (
    SELECT run_id, min(pick_no) AS first_unknown_pick
    FROM picks ANTI JOIN fruit_options USING (fruit_name) GROUP BY ALL
),
submissions AS (
    SELECT *, coalesce(len(selections), 0)::INTEGER AS n_selected,
           CASE WHEN n_selected = 0 THEN 'EMPTY' WHEN n_selected > 5 THEN 'TOO_MANY'
                WHEN first_unknown_pick IS NOT NULL THEN 'UNKNOWN_FRUIT' END AS reason
    FROM runs LEFT JOIN unknown_picks USING (run_id) WHERE submitted
),
new_orders AS MATERIALIZED (
    SELECT *, array_to_string(selections, ' ') || ' ' AS ingredients,
           list_sort(list_distinct(selections)) AS basket
    FROM submissions WHERE reason IS NULL
)"""

REFUSED_FORMS = f"""
WITH {ORDER_CTES}
SELECT run_id, name_on_order, n_selected, reason, first_unknown_pick
FROM submissions WHERE reason IS NOT NULL
"""
