"""DuckDB SQL for :mod:`spanbook.plans.leave.audits`."""

from spanbook.plans.leave.template_sql import verdict_ctes

STORED_PERIOD_PROBLEMS = f"""
WITH {verdict_ctes("leave_balances", "employee_id")},
counted AS (
    SELECT v.employee_id, v.period_start, v.period_end, verdict, count(*) AS n_rows
    FROM verdicts v JOIN leave_balances b
      ON v.employee_id IS NOT DISTINCT FROM b.employee_id
     AND v.period_start IS NOT DISTINCT FROM b.period_start
     AND v.period_end IS NOT DISTINCT FROM b.period_end
    GROUP BY ALL
)
SELECT counted.* EXCLUDE (verdict),
       CASE WHEN employees.employee_id IS NULL THEN 'NO_EMPLOYEE'
            WHEN verdict <> 'OK' THEN verdict
            WHEN n_rows > 1 THEN 'REPEATED' END AS problem
FROM counted LEFT JOIN employees USING (employee_id) WHERE problem IS NOT NULL
"""

DAY_COUNT_ISSUES = """
SELECT employee_id, period_start, period_end, days_granted, days_taken, days_left,
       days_granted::BIGINT - days_taken AS expected_left,
       CASE WHEN days_granted IS NULL OR days_taken IS NULL OR days_left IS NULL THEN 'MISSING'
            WHEN days_left <> expected_left THEN 'MISMATCH'
            WHEN days_granted < 0 OR days_taken < 0 OR days_left < 0 THEN 'NEGATIVE' END AS issue
FROM leave_balances WHERE issue IS NOT NULL
"""
