"""DuckDB SQL for :mod:`spanbook.plans.leave.balances`. Periods are expanded to one row per day."""

_DAY_CTES = """
periods AS (
    SELECT DISTINCT employee_id, period_start, period_end FROM leave_balances
    WHERE employee_id IS NOT NULL AND period_start < period_end
),
employee_days AS (
    SELECT employee_id, on_date, count(*) AS depth,
           count(*) FILTER (on_date = period_start) AS n_starting
    FROM (SELECT *, period_start + unnest(range(period_end - period_start + 1))::INTEGER AS on_date
          FROM periods)
    GROUP BY ALL
)"""

COVERED_SPANS = f"""
WITH {_DAY_CTES},
numbered AS (
    SELECT *, on_date - (row_number() OVER (PARTITION BY employee_id ORDER BY on_date))::INTEGER
           AS span
    FROM employee_days
),
spans AS (
    SELECT employee_id, min(on_date) AS span_start, max(on_date) AS span_end,
           sum(n_starting)::BIGINT AS n_periods
    FROM numbered GROUP BY employee_id, span
)
SELECT *, (span_start - lag(span_end) OVER line - 1)::INTEGER AS gap_days
FROM spans WINDOW line AS (PARTITION BY employee_id ORDER BY span_start)
"""

DAILY_COVERAGE = f"""
WITH {_DAY_CTES},
calendar AS (
    SELECT unnest(generate_series(min(period_start), max(period_end), INTERVAL 1 DAY))::DATE
           AS on_date
    FROM periods
)
SELECT on_date, count(depth) AS n_covered, count(*) FILTER (depth > 1) AS n_double
FROM calendar LEFT JOIN employee_days USING (on_date) GROUP BY ALL
"""

BALANCES_ON_DATE = """
WITH counted AS (
    SELECT *, DATE '2025-06-30' BETWEEN period_start AND period_end AS is_current,
           period_end < DATE '2025-06-30' AS is_past
    FROM leave_balances WHERE active = 1 AND period_start < period_end
)
SELECT employee_id, count(*) FILTER (is_current) AS n_current,
       coalesce(sum(days_left) FILTER (is_current), 0)::BIGINT AS current_days_left,
       coalesce(sum(days_left) FILTER (is_past), 0)::BIGINT AS carried_days_left,
       min(period_start) FILTER (is_past AND days_left > 0) AS oldest_unused_start
FROM employees LEFT JOIN counted USING (employee_id) GROUP BY ALL
"""

TOTALS_BY_DOMAIN = """
WITH labelled AS (
    SELECT *, year(period_start)::INTEGER AS start_year,
           CASE WHEN email LIKE '%@%' THEN lower(trim(string_split(email, '@')[-1], ' '))
                ELSE '(none)' END AS mail_domain
    FROM leave_balances LEFT JOIN employees USING (employee_id) WHERE period_start < period_end
)
SELECT ['DOMAIN_YEAR', 'DOMAIN', NULL, 'TOTAL'][grouping(mail_domain, start_year) + 1] AS grain,
       mail_domain, start_year, count(*) AS n_rows, count(DISTINCT employee_id) AS n_employees,
       coalesce(sum(days_granted), 0)::BIGINT AS days_granted,
       coalesce(sum(days_taken), 0)::BIGINT AS days_taken,
       coalesce(sum(days_left), 0)::BIGINT AS days_left,
       coalesce(sum(days_taken), 0) / nullif(sum(days_granted), 0) AS usage_rate
FROM labelled GROUP BY ROLLUP (mail_domain, start_year)
"""

MONTHLY_ACCRUAL = """
WITH months AS (
    SELECT *, unnest(generate_series(
               date_trunc('month', period_start), period_end, INTERVAL 1 MONTH))::DATE
           AS accrual_month
    FROM leave_balances WHERE period_start < period_end AND days_granted IS NOT NULL
)
SELECT accrual_month,
       fsum(days_granted / (period_end - period_start + 1) * (
           least(period_end, last_day(accrual_month)) - greatest(period_start, accrual_month) + 1
       )) AS days_accrued,
       count(*) AS n_rows, count(DISTINCT employee_id) AS n_employees
FROM months GROUP BY ALL
"""
