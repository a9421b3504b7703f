"""DuckDB SQL for :mod:`spanbook.plans.orders.ingredients`."""

from spanbook.plans.orders.intake_sql import ORDER_CTES


def _token_ctes(orders_table: str) -> str:
    """Build CTEs that recursively split each distinct text into ``pieces`` (names or words)."""
    return f"""
phrases AS (
    SELECT trim(regexp_replace(fruit_name, ' +', ' ', 'g'), ' ') AS phrase FROM fruit_options
),
cuts AS (
    SELECT DISTINCT ingredients, 0 AS piece_no, '' AS fruit_name, false AS is_known,
           ltrim(regexp_replace(ingredients || ' ', ' +', ' ', 'g'), ' ') AS rest
    FROM {orders_table}
    UNION ALL
    SELECT ingredients, piece_no + 1, coalesce(name, split_part(rest, ' ', 1)) AS piece,
           name IS NOT NULL, substr(rest, length(piece) + 2)
    FROM (
        SELECT *, (SELECT max(phrase) FROM phrases WHERE starts_with(rest, phrase || ' ')) AS name
        FROM cuts WHERE rest <> ''
    )
),
pieces AS (FROM cuts WHERE piece_no > 0)"""


ORDER_TOKENS = f"""
WITH RECURSIVE {_token_ctes("drink_orders")}
SELECT order_id, piece_no, fruit_name, is_known FROM drink_orders JOIN pieces USING (ingredients)
"""

WEEKLY_DEMAND = f"""
WITH RECURSIVE {ORDER_CTES},
dated AS (
    SELECT date_trunc('week', ordered_at)::DATE AS week_start, ingredients,
           count(*) OVER (PARTITION BY week_start) AS n_all
    FROM (SELECT ordered_at, ingredients FROM drink_orders WHERE ordered_at IS NOT NULL
          UNION ALL SELECT ran_at, ingredients FROM new_orders)
),
{_token_ctes("dated")},
known AS (SELECT DISTINCT ingredients, fruit_name FROM pieces WHERE is_known),
weeks AS (
    SELECT week_start, fruit_name, count(*) AS n_orders, count(*) / max(n_all) AS order_share
    FROM dated JOIN known USING (ingredients) GROUP BY ALL
)
SELECT this.*, this.n_orders - coalesce(previous.n_orders, 0) AS change_from_last_week
FROM weeks this LEFT JOIN weeks previous
  ON previous.fruit_name = this.fruit_name AND previous.week_start = this.week_start - 7
"""
