"""DuckDB SQL equivalents of the final tables produced by :mod:`spanbook.streaming.orders`."""

from spanbook.plans.orders.intake_sql import ORDER_CTES
from spanbook.plans.orders.nutrition_sql import PARSED_CTES

NEW_ORDERS = f"""
WITH {ORDER_CTES}
SELECT run_id, ran_at AS ordered_at, ingredients, name_on_order FROM new_orders
"""

SLIDING_DEMAND = f"""
WITH {ORDER_CTES}
SELECT time_bucket(INTERVAL 15 MINUTE, ran_at) - to_minutes(earlier) AS window_start, fruit_name,
       count(*) AS n_orders, count(*) FILTER (received_at > ran_at + INTERVAL 10 MINUTE) AS n_late
FROM new_orders, unnest(basket) fruits(fruit_name), unnest([0, 15, 30, 45]) shifts(earlier)
GROUP BY ALL
"""

VISITS = """
WITH spaced AS (
    SELECT *, ran_at > lag(ran_at) OVER line + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM form_runs WHERE session_id IS NOT NULL)
    WINDOW line AS (PARTITION BY session_id ORDER BY ran_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY session_id ORDER BY ran_at) AS visit
    FROM spaced
)
SELECT session_id, min(ran_at) AS started_at, max(ran_at) AS ended_at, count(*) AS n_runs,
       count(*) FILTER (submitted) AS n_submits,
       CASE WHEN n_submits > 0 THEN 'SUBMITTED' WHEN bool_or(len(selections) > 0) THEN 'ABANDONED'
            ELSE 'BROWSED' END AS outcome
FROM numbered GROUP BY session_id, visit
"""

CURRENT_NUTRITION = f"""
WITH {PARSED_CTES},
newest AS (
    FROM parsed WHERE outcome = 'OK'
    QUALIFY row_number() OVER (
        PARTITION BY search_on ORDER BY fetched_at DESC, response_id DESC) = 1
),
terms AS (
    SELECT search_on, max(fetched_at) FILTER (outcome <> 'OK') AS last_failed_at
    FROM parsed WHERE search_on IS NOT NULL GROUP BY ALL
)
SELECT search_on, response_id, fetched_at, family, calories, sugar, fat, protein, last_failed_at
FROM terms LEFT JOIN newest USING (search_on)
"""
