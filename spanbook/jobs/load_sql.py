"""DuckDB SQL for the tables produced by :mod:`spanbook.jobs.load`."""

from spanbook.plans.leave.reconcile_sql import LOSSLESS_LOAD_CTES, STANDARD_LOAD_CTES

_SAVED_ROWS_SELECT = """
SELECT employee_id, period_start, period_end, days_granted, days_taken, days_left,
       active::INTEGER AS active, TIMESTAMP '2026-01-15' AS created_at, created_at AS updated_at
FROM added
"""

TABLE_AFTER_LOAD = f"WITH {STANDARD_LOAD_CTES} FROM kept UNION ALL {_SAVED_ROWS_SELECT}"
TABLE_AFTER_LOSSLESS_LOAD = (
    f"WITH {LOSSLESS_LOAD_CTES} FROM kept UNION ALL {_SAVED_ROWS_SELECT}"
)
SAVED_ROWS = f"WITH {STANDARD_LOAD_CTES} {_SAVED_ROWS_SELECT}"
REJECT_LEDGER = f"WITH {STANDARD_LOAD_CTES} FROM rejects"
