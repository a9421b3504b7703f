"""DuckDB SQL for the steps of :mod:`spanbook.plans.leave.reconcile`."""

from spanbook.plans.leave.template_sql import BATCH_VERDICT_CTES


def _load_ctes(checked_email_expr: str, delete_source_cte: str) -> str:
    return f"""{BATCH_VERDICT_CTES},
candidates AS MATERIALIZED (
    SELECT typed.* EXCLUDE (row_id, upload_id, uploaded_at)
    FROM typed JOIN verdicts USING (person_email, period_start, period_end)
    WHERE verdict = 'OK'
    QUALIFY row_number() OVER (
        PARTITION BY person_email, period_start, period_end
        ORDER BY days_granted DESC NULLS LAST, days_taken DESC NULLS LAST,
                 days_left DESC NULLS LAST, active DESC NULLS LAST) = 1
),
owners AS (SELECT employee_id, trim(email, ' ') AS person_email FROM employees),
checked AS (
    SELECT {checked_email_expr} AS person_email, employee_id,
           period_start AS stored_start, period_end AS stored_end
    FROM leave_balances JOIN employees USING (employee_id)
),
meetings AS MATERIALIZED (
    SELECT person_email, period_start, period_end, employee_id, stored_start, stored_end,
           period_start <= stored_start AND stored_end <= period_end AS covers
    FROM candidates JOIN checked USING (person_email)
    WHERE period_start <= stored_end AND stored_start <= period_end
),
clashing AS (SELECT DISTINCT person_email, period_start, period_end FROM meetings WHERE NOT covers),
accepted AS (FROM candidates ANTI JOIN clashing USING (person_email, period_start, period_end)),
added AS (SELECT employee_id, accepted.* FROM accepted JOIN owners USING (person_email)),
delete_keys AS (
    SELECT owners.employee_id, stored_start AS period_start, stored_end AS period_end
    FROM meetings
    JOIN {delete_source_cte} USING (person_email, period_start, period_end)
    JOIN owners USING (person_email)
    WHERE covers
    UNION SELECT employee_id, period_start, period_end FROM added
),
deleted AS (FROM leave_balances JOIN delete_keys USING (employee_id, period_start, period_end)),
kept AS (FROM leave_balances ANTI JOIN delete_keys USING (employee_id, period_start, period_end)),
rejects AS (
    SELECT person_email, period_start, period_end, verdict AS reason
    FROM verdicts WHERE verdict <> 'OK'
    UNION ALL SELECT *, 'CLASH' FROM clashing
    UNION ALL SELECT person_email, period_start, period_end, 'NO_EMPLOYEE'
    FROM accepted ANTI JOIN owners USING (person_email)
)"""


STANDARD_LOAD_CTES = _load_ctes("email", "candidates")
LOSSLESS_LOAD_CTES = _load_ctes("trim(email, ' ')", "accepted")
