"""DuckDB SQL for :mod:`spanbook.plans.orders.behaviour`."""

DOUBLE_SUBMITS = """
WITH spaced AS (
    SELECT *, (ordered_at <= lag(ordered_at) OVER line + INTERVAL 60 SECOND) IS TRUE AS is_repeat,
           row_number() OVER line AS place
    FROM drink_orders
    WHERE ordered_at IS NOT NULL AND ingredients IS NOT NULL AND name_on_order <> ''
    WINDOW line AS (PARTITION BY name_on_order, ingredients ORDER BY ordered_at, order_id)
)
SELECT again.order_id, began.order_id AS first_order_id,
       (epoch_us(again.ordered_at) - epoch_us(began.ordered_at)) // 1000000 AS seconds_after
FROM (FROM spaced WHERE is_repeat) again
ASOF JOIN (FROM spaced WHERE NOT is_repeat) began USING (name_on_order, ingredients, place)
"""

SELECTION_EDITS = """
WITH states AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ran_at, run_id) AS step
    FROM (SELECT DISTINCT * FROM form_runs WHERE session_id IS NOT NULL AND selections IS NOT NULL)
),
held AS (
    SELECT DISTINCT * FROM (
        SELECT session_id, step, submitted, unnest(selections) AS fruit_name FROM states)
    WHERE fruit_name IS NOT NULL
),
carried AS (
    FROM (SELECT session_id, step + 1 AS step, fruit_name FROM held WHERE submitted IS NOT TRUE)
    SEMI JOIN states USING (session_id, step)
),
added AS (FROM held ANTI JOIN carried USING (session_id, step, fruit_name)),
removed AS (FROM carried ANTI JOIN held USING (session_id, step, fruit_name))
SELECT fruit_name, count(*) AS n_added,
       (SELECT count(*) FROM removed WHERE removed.fruit_name = added.fruit_name) AS n_removed,
       count(DISTINCT session_id) AS n_sessions
FROM added GROUP BY fruit_name
"""
