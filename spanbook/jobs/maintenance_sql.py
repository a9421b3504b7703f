"""DuckDB SQL for :mod:`spanbook.jobs.maintenance`."""

from spanbook.plans.leave.template_sql import TYPED_CTES

WITHDRAWN_PERIODS = f"""
WITH {TYPED_CTES},
named AS (FROM typed JOIN employees ON trim(email, ' ') = person_email)
SELECT employee_id, period_start, period_end, count(*) AS rows_deleted
FROM leave_balances SEMI JOIN named USING (employee_id, period_start, period_end) GROUP BY ALL
"""

DEDUPLICATED_TABLE = """
WITH ranked AS (
    SELECT *, employee_id IS NULL OR period_start IS NULL OR period_end IS NULL AS keyless,
           count(*) OVER period AS n,
           row_number() OVER (period ORDER BY
               updated_at DESC NULLS LAST, created_at DESC NULLS LAST, days_taken DESC NULLS LAST,
               days_granted DESC NULLS LAST, days_left DESC NULLS LAST, active DESC NULLS LAST
           ) AS place
    FROM leave_balances WINDOW period AS (PARTITION BY employee_id, period_start, period_end)
)
SELECT * EXCLUDE (keyless, n, place), if(keyless, 0, n - 1) AS rows_removed
FROM ranked WHERE keyless OR place = 1
"""
