"""DuckDB SQL for :mod:`spanbook.plans.leave.identity`."""

RESOLVED_EMAILS = """
WITH sent AS (
    SELECT email_empleado AS person_email, count(*) AS n_rows
    FROM leave_template_rows WHERE email_empleado IS NOT NULL GROUP BY ALL
),
matched AS (
    SELECT person_email, n_rows, count(employee_id) AS n_employees, min(employee_id) AS employee_id
    FROM sent LEFT JOIN employees ON trim(email, ' ') = person_email GROUP BY ALL
)
SELECT *, CASE WHEN n_employees = 1 THEN 'UNIQUE'
               WHEN n_employees > 1 THEN 'SHARED'
               WHEN lower(trim(person_email, ' '))
                    IN (SELECT lower(trim(email, ' ')) FROM employees) THEN 'NEAR'
               ELSE 'UNKNOWN' END AS status
FROM matched
"""

EMPLOYEE_EMAIL_ISSUES = """
WITH staff AS (SELECT *, nullif(trim(email, ' '), '') AS clean_email FROM employees)
SELECT employee_id, clean_email, clean_email IS NULL AS is_missing,
       (clean_email <> email) IS TRUE AS is_padded,
       if(clean_email IS NULL, 0, count(*) OVER (PARTITION BY clean_email) - 1) AS n_sharing,
       (SELECT count(*) FROM leave_balances b WHERE b.employee_id = staff.employee_id) AS n_stored
FROM staff QUALIFY is_missing OR is_padded OR n_sharing > 0
"""
