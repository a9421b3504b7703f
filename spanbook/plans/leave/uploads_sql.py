"""DuckDB SQL for :mod:`spanbook.plans.leave.uploads`."""

from spanbook.plans.leave.template_sql import TYPED_CTES, UPLOAD_VERDICT_CTES

_UPLOAD_CTES = f"""{UPLOAD_VERDICT_CTES},
uploads AS (
    SELECT upload_id, min(uploaded_at) AS uploaded_at, count(*) AS n_rows FROM typed GROUP BY ALL
)"""

UPLOAD_SCORES = f"""
WITH {_UPLOAD_CTES}
SELECT upload_id, uploaded_at, n_rows, n_rows - count(*) AS n_repeats,
       count(*) FILTER (verdict = 'BAD_PERIOD') AS n_bad_period,
       count(*) FILTER (verdict = 'NO_KEY') AS n_no_key,
       count(*) FILTER (verdict = 'CONTAINED') AS n_contained,
       count(*) FILTER (verdict = 'OVERLAP') AS n_overlap,
       count(*) FILTER (verdict = 'DUP_YEAR') AS n_dup_year,
       count(*) FILTER (verdict = 'OK') AS n_ok
FROM uploads JOIN verdicts ON batch = upload_id
GROUP BY upload_id, uploaded_at, n_rows
"""

REJECT_FOLLOW_UPS = f"""
WITH {_UPLOAD_CTES},
appearances AS (
    SELECT upload_id, uploaded_at, person_email, count(*) FILTER (verdict <> 'OK') AS n_rejected
    FROM uploads JOIN verdicts ON batch = upload_id
    WHERE person_email IS NOT NULL GROUP BY ALL
)
SELECT bad.upload_id, bad.person_email, bad.n_rejected, fix.upload_id AS fixed_upload_id,
       (fix.uploaded_at::DATE - bad.uploaded_at::DATE)::INTEGER AS days_to_fix
FROM appearances bad
LEFT JOIN appearances fix
       ON fix.person_email = bad.person_email AND fix.n_rejected = 0
      AND (fix.uploaded_at, fix.upload_id) > (bad.uploaded_at, bad.upload_id)
WHERE bad.n_rejected > 0
QUALIFY row_number() OVER (
    PARTITION BY bad.upload_id, bad.person_email ORDER BY fix.uploaded_at, fix.upload_id) = 1
"""

PERIOD_REVISIONS = f"""
WITH {TYPED_CTES},
changes AS (
    SELECT *, [days_granted, days_taken, days_left, active::INTEGER] AS figures
    FROM typed WHERE person_email IS NOT NULL AND period_start < period_end
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (
        PARTITION BY person_email, period_start, period_end ORDER BY uploaded_at, row_id)
)
SELECT person_email, period_start, period_end, (row_number() OVER history)::INTEGER AS version_no,
       days_granted, days_taken, days_left, active,
       uploaded_at AS valid_from, lead(uploaded_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY person_email, period_start, period_end ORDER BY uploaded_at, row_id)
"""

PLACEHOLDER_EMAILS = """
SELECT email_empleado AS person_email, count(*) AS est_rows,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM leave_template_rows WHERE email_empleado IS NOT NULL GROUP BY email_empleado
QUALIFY est_rows >= 0.0002 * total_rows
"""
