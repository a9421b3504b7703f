"""DuckDB SQL for :mod:`spanbook.plans.orders.baskets`."""

from spanbook.plans.orders.intake_sql import ORDER_CTES

MONTHLY_TOP_RECIPES = f"""
WITH {ORDER_CTES},
recipes AS (
    SELECT date_trunc('month', ran_at)::DATE AS order_month, array_to_string(basket, '|') AS recipe,
           count(*) AS n_orders
    FROM new_orders WHERE len(basket) > 1 GROUP BY ALL
)
SELECT order_month, (row_number() OVER ranking)::INTEGER AS rank_no, recipe, n_orders
FROM recipes WINDOW ranking AS (PARTITION BY order_month ORDER BY n_orders DESC, recipe)
QUALIFY rank_no <= 10
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {ORDER_CTES},
items AS (
    SELECT *, count(*) OVER (PARTITION BY fruit) / (SELECT count(*) FROM new_orders) AS alone
    FROM (SELECT run_id, unnest(basket) AS fruit FROM new_orders)
),
subsets AS (
    SELECT run_id, [fruit] AS fruits, alone AS by_chance FROM items
    UNION ALL
    SELECT run_id, list_append(fruits, fruit), by_chance * alone
    FROM subsets JOIN items USING (run_id) WHERE fruit > fruits[-1]
),
counted AS (
    SELECT fruits, count(*) AS n_orders, max(by_chance) AS by_chance,
           (SELECT count(*) FROM new_orders) AS total
    FROM subsets GROUP BY fruits
)
SELECT array_to_string(fruits, '|') AS fruit_set, len(fruits)::INTEGER AS set_size, n_orders,
       n_orders / total AS support, support / by_chance AS lift
FROM counted WHERE n_orders >= 2 AND n_orders >= 0.002 * total
"""
