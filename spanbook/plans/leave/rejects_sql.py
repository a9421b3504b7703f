"""DuckDB SQL for :mod:`spanbook.plans.leave.rejects`."""

from spanbook.plans.leave.reconcile_sql import STANDARD_LOAD_CTES
from spanbook.schemas import REJECT_ADVICE

_ADVICE = ", ".join(
    f"('{reason}', $${advice}$$)" for reason, advice in REJECT_ADVICE.items()
)

REJECT_NOTICES = f"""
WITH {STANDARD_LOAD_CTES}, texts(reason, advice) AS (VALUES {_ADVICE})
SELECT upload_id, row_id, rejects.*, advice
FROM rejects
JOIN texts USING (reason)
JOIN typed ON typed.person_email IS NOT DISTINCT FROM rejects.person_email
          AND typed.period_start IS NOT DISTINCT FROM rejects.period_start
          AND typed.period_end IS NOT DISTINCT FROM rejects.period_end
"""
