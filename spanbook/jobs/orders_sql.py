"""DuckDB SQL for the table produced by :mod:`spanbook.jobs.orders`."""

from spanbook.plans.orders.intake_sql import ORDER_CTES

ORDERS_AFTER_INTAKE = f"""
WITH {ORDER_CTES}
SELECT order_id, NULL::BIGINT AS run_id, ordered_at, ingredients, name_on_order FROM drink_orders
UNION ALL SELECT NULL, run_id, ran_at, ingredients, name_on_order FROM new_orders
"""
