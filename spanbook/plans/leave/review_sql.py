"""DuckDB SQL for :mod:`spanbook.plans.leave.review`."""

from spanbook.plans.leave.reconcile_sql import STANDARD_LOAD_CTES
from spanbook.plans.leave.template_sql import TYPED_CTES

STORED_PERIODS_OF_BATCH = f"""
WITH {STANDARD_LOAD_CTES}
SELECT person_email, employee_id, stored_start AS period_start, stored_end AS period_end
FROM checked SEMI JOIN candidates USING (person_email)
"""

CONFLICT_PAIRS = f"""
WITH {STANDARD_LOAD_CTES}
SELECT * EXCLUDE (covers), if(covers, 'COVERS', 'PARTIAL') AS clash_type FROM meetings
"""

CANDIDATE_OUTCOMES = f"""
WITH {STANDARD_LOAD_CTES},
counted AS (
    SELECT person_email, period_start, period_end,
           count(*) FILTER (covers) AS n_covered, count(*) FILTER (NOT covers) AS n_crossed
    FROM candidates LEFT JOIN meetings USING (person_email, period_start, period_end) GROUP BY ALL
),
owned AS (
    SELECT counted.*, count(employee_id) AS n_owners
    FROM counted LEFT JOIN owners USING (person_email) GROUP BY ALL
)
SELECT *, CASE WHEN n_crossed > 0 THEN 'CLASH' WHEN n_owners = 0 THEN 'NO_EMPLOYEE'
               WHEN n_covered > 0 THEN 'SUPERSEDES' ELSE 'NEW' END AS outcome
FROM owned
"""

CHANGE_SET = f"""
WITH {STANDARD_LOAD_CTES},
gone AS (SELECT employee_id, period_start, period_end, count(*) AS n FROM deleted GROUP BY ALL),
arriving AS (SELECT employee_id, period_start, period_end, true AS adds FROM added)
SELECT employee_id, period_start, period_end, person_email,
       CASE WHEN n IS NULL THEN 'INSERT' WHEN adds THEN 'REPLACE' ELSE 'DELETE' END AS change_type,
       coalesce(n, 0) AS rows_deleted
FROM gone
FULL JOIN arriving USING (employee_id, period_start, period_end)
JOIN owners USING (employee_id)
"""

LOST_PERIODS = f"""
WITH {STANDARD_LOAD_CTES}
SELECT d.employee_id, d.period_start, d.period_end, d.days_left, person_email,
       c.period_start AS refused_start, c.period_end AS refused_end
FROM deleted d JOIN owners USING (employee_id) JOIN candidates c USING (person_email)
WHERE d.period_start BETWEEN c.period_start AND c.period_end
  AND d.period_end BETWEEN c.period_start AND c.period_end
  AND NOT EXISTS (
      FROM added a
      WHERE a.employee_id = d.employee_id
        AND d.period_start BETWEEN a.period_start AND a.period_end
        AND d.period_end BETWEEN a.period_start AND a.period_end)
"""

LOAD_SUMMARY = f"""
WITH {STANDARD_LOAD_CTES},
reasons(reason) AS (
    VALUES ('BAD_PERIOD'), ('NO_KEY'), ('CONTAINED'), ('OVERLAP'), ('DUP_YEAR'), ('CLASH'),
           ('NO_EMPLOYEE')
)
SELECT 'TEMPLATE_ROWS' AS measure, count(*) AS n FROM typed
UNION ALL SELECT 'REPEATS', (SELECT count(*) FROM typed) - count(*) FROM verdicts
UNION ALL SELECT reasons.reason, count(rejects.reason)
          FROM reasons LEFT JOIN rejects USING (reason) GROUP BY reasons.reason
UNION ALL SELECT 'PERIODS_SAVED', count(DISTINCT (person_email, period_start)) FROM added
UNION ALL SELECT 'ROWS_ADDED', count(*) FROM added
UNION ALL SELECT 'ROWS_DELETED', count(*) FROM deleted
UNION ALL SELECT 'ROWS_BEFORE', count(*) FROM leave_balances
UNION ALL SELECT 'ROWS_AFTER', (SELECT count(*) FROM kept) + count(*) FROM added
"""

TEMPLATE_STORED_DIFFERENCES = f"""
WITH {TYPED_CTES},
sent AS (
    SELECT employee_id, period_start, period_end, row_id,
           [days_granted, days_taken, days_left, active::INTEGER] AS sent_figures
    FROM typed JOIN employees ON trim(email, ' ') = person_email
    WHERE period_start IS NOT NULL AND period_end IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id, period_start, period_end
                               ORDER BY uploaded_at DESC, row_id DESC) = 1
),
on_file AS (
    SELECT employee_id, period_start, period_end,
           [days_granted, days_taken, days_left, active] AS stored_figures
    FROM leave_balances
    WHERE employee_id IS NOT NULL AND period_start IS NOT NULL AND period_end IS NOT NULL
)
SELECT employee_id, period_start, period_end,
       CASE WHEN row_id IS NULL THEN 'STORED_ONLY'
            WHEN count(stored_figures) = 0 THEN 'TEMPLATE_ONLY'
            WHEN bool_or(sent_figures IS NOT DISTINCT FROM stored_figures) THEN 'SAME'
            ELSE 'DIFFERENT' END AS status,
       row_id, count(stored_figures) AS n_stored
FROM sent FULL JOIN on_file USING (employee_id, period_start, period_end)
GROUP BY employee_id, period_start, period_end, row_id
"""
