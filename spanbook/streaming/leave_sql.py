"""DuckDB SQL equivalents of the final tables produced by :mod:`spanbook.streaming.leave`."""

from spanbook.plans.leave.template_sql import TYPED_CTES

DAILY_UPLOAD_QUALITY = f"""
WITH {TYPED_CTES},
known AS (SELECT DISTINCT trim(email, ' ') AS email FROM employees)
SELECT uploaded_at::DATE AS upload_date, count(*) AS n_rows,
       count(*) FILTER ((period_start < period_end) IS NOT TRUE) AS n_bad_period,
       count(*) FILTER (person_email IS NULL) AS n_no_email,
       count(person_email) - count(email) AS n_unknown_email
FROM typed LEFT JOIN known ON email = person_email GROUP BY ALL
"""

LATEST_PERIODS = f"""
WITH {TYPED_CTES}
SELECT person_email, period_start, period_end, row_id, uploaded_at, days_granted, days_taken,
       days_left, active, count(*) OVER period AS n_rows
FROM typed WHERE person_email IS NOT NULL AND period_start < period_end
WINDOW period AS (PARTITION BY person_email, period_start, period_end)
QUALIFY row_number() OVER (period ORDER BY uploaded_at DESC, row_id DESC) = 1
"""

OVERLAP_ALERTS = f"""
WITH {TYPED_CTES},
periods AS (
    SELECT min(row_id) AS row_id, person_email, period_start, period_end
    FROM typed WHERE person_email IS NOT NULL AND period_start < period_end GROUP BY ALL
),
claimed_before AS (
    FROM (SELECT *, period_start + unnest(range(period_end - period_start + 1))::INTEGER AS on_date
          FROM periods)
    QUALIFY row_id > min(row_id) OVER (PARTITION BY person_email, on_date)
)
SELECT row_id, person_email, period_start, period_end, count(*)::INTEGER AS days_claimed
FROM claimed_before GROUP BY ALL
"""
