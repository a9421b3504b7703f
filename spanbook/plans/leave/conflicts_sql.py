"""DuckDB SQL for :mod:`spanbook.plans.leave.conflicts`."""

from spanbook.plans.leave.template_sql import BATCH_VERDICT_CTES

OVERLAP_COUNTS = f"""
WITH {BATCH_VERDICT_CTES}
SELECT person_email, a.period_start, a.period_end, count(*) AS n_overlapping,
       count(*) FILTER (b.period_start <= a.period_start AND a.period_end <= b.period_end)
           AS n_around,
       count(*) FILTER (a.period_start <= b.period_start AND b.period_end <= a.period_end)
           AS n_inside
FROM sound a JOIN sound b USING (person_email)
WHERE a.id <> b.id AND a.period_start <= b.period_end AND b.period_start <= a.period_end
GROUP BY ALL
"""

YEAR_CONFLICTS = f"""
WITH {BATCH_VERDICT_CTES}
SELECT person_email, year(period_start)::INTEGER AS start_year, count(*) AS n_periods,
       string_agg(period_start || '|' || period_end, ',' ORDER BY period_start) AS period_keys,
       min(period_start) AS first_start, max(period_end) AS last_end
FROM verdicts WHERE verdict = 'DUP_YEAR' GROUP BY ALL
"""
