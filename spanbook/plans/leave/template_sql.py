"""DuckDB SQL for :mod:`spanbook.plans.leave.template`.

Like all the SQL in this package, it favours obvious correctness over performance and compares
periods pairwise. Names ending in ``_CTES`` are lists of common table expressions.
"""

_PADDING = r"[ \t\n\r\f\v]*"


def _parse_date_sql(column: str) -> str:
    pattern = (
        rf"(?s)^{_PADDING}(\d{{4}})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?{_PADDING}$"
    )
    year, month, day = (
        f"nullif(regexp_extract({column}, '{pattern}', {n}), '')" for n in (1, 2, 3)
    )
    return (
        f"try_cast(nullif({year}, '0000') || '-' || coalesce({month}, '1') || '-' "
        f"|| coalesce({day}, '1') AS DATE)"
    )


def _parse_count_sql(column: str) -> str:
    pattern = rf"^{_PADDING}([+-]?\d+)(?:\.\d*)?{_PADDING}$"
    return f"try_cast(regexp_extract({column}, '{pattern}', 1) AS INTEGER)"


def _parse_boolean_sql(column: str) -> str:
    token = rf"lower(regexp_extract({column}, '^{_PADDING}(\w+){_PADDING}$', 1))"
    return (
        f"CASE WHEN {token} IN ('1', 't', 'true', 'y', 'yes') THEN true "
        f"WHEN {token} IN ('0', 'f', 'false', 'n', 'no') THEN false END"
    )


TYPED_CTES = f"""
typed AS MATERIALIZED (
    SELECT row_id, upload_id, uploaded_at,
           email_empleado AS person_email,
           {_parse_date_sql("fecha_inicio_periodo")} AS period_start,
           {_parse_date_sql("fecha_fin_periodo")} AS period_end,
           {_parse_count_sql("dias_asignados")} AS days_granted,
           {_parse_count_sql("dias_tomados")} AS days_taken,
           {_parse_count_sql("dias_disponibles")} AS days_left,
           {_parse_boolean_sql("estado_registro")} AS active
    FROM leave_template_rows
)"""


def verdict_ctes(source_table: str, person_col: str, batch_expr: str = "0") -> str:
    """Build CTEs ending in ``verdicts``, which validates distinct periods per batch and person."""
    return f"""
periods AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id
    FROM (SELECT DISTINCT {batch_expr} AS batch, {person_col}, period_start, period_end FROM {source_table})
),
sound AS (SELECT * FROM periods WHERE period_start < period_end),
touching AS (
    SELECT a.id,
           bool_or(b.period_start <= a.period_start AND a.period_end <= b.period_end) AS inside
    FROM sound a JOIN sound b USING (batch, {person_col})
    WHERE a.id <> b.id AND a.period_start <= b.period_end AND b.period_start <= a.period_end
    GROUP BY a.id
),
faults AS (
    SELECT *, CASE WHEN (period_start < period_end) IS NOT TRUE THEN 'BAD_PERIOD'
                   WHEN {person_col} IS NULL THEN 'NO_KEY'
                   WHEN inside THEN 'CONTAINED'
                   WHEN NOT inside THEN 'OVERLAP' END AS fault
    FROM periods LEFT JOIN touching USING (id)
),
verdicts AS MATERIALIZED (
    SELECT batch, {person_col}, period_start, period_end,
           coalesce(fault, if(count(*) OVER same_year > 1, 'DUP_YEAR', 'OK')) AS verdict
    FROM faults
    WINDOW same_year AS (PARTITION BY batch, {person_col}, fault, year(period_start))
)"""


BATCH_VERDICT_CTES = f"{TYPED_CTES}, {verdict_ctes('typed', 'person_email')}"
UPLOAD_VERDICT_CTES = (
    f"{TYPED_CTES}, {verdict_ctes('typed', 'person_email', 'upload_id')}"
)

TYPED_ROWS = f"WITH {TYPED_CTES} SELECT * EXCLUDE (upload_id, uploaded_at) FROM typed"

CELL_PROFILE = f"""
WITH {TYPED_CTES},
cells AS (
    SELECT date_trunc('month', typed.uploaded_at)::DATE AS upload_month, cell.*
    FROM leave_template_rows JOIN typed USING (row_id), LATERAL (VALUES
        ('email_empleado', email_empleado, true),
        ('fecha_inicio_periodo', fecha_inicio_periodo, period_start IS NOT NULL),
        ('fecha_fin_periodo', fecha_fin_periodo, period_end IS NOT NULL),
        ('dias_asignados', dias_asignados, days_granted IS NOT NULL),
        ('dias_tomados', dias_tomados, days_taken IS NOT NULL),
        ('dias_disponibles', dias_disponibles, days_left IS NOT NULL),
        ('estado_registro', estado_registro, active IS NOT NULL)
    ) cell(column_name, text, readable)
),
texts AS (
    SELECT upload_month, column_name, text, count(*) AS n,
           CASE WHEN text IS NULL THEN 'null' WHEN trim(text, ' ') = '' THEN 'blank'
                WHEN readable THEN 'readable' ELSE 'unreadable' END AS kind
    FROM cells GROUP BY ALL
)
SELECT upload_month, column_name,
       sum(if(kind = 'null', n, 0))::BIGINT AS n_null,
       sum(if(kind = 'blank', n, 0))::BIGINT AS n_blank,
       sum(if(kind = 'unreadable', n, 0))::BIGINT AS n_unreadable,
       sum(if(kind = 'readable', n, 0))::BIGINT AS n_readable,
       first(text ORDER BY n DESC, text) FILTER (kind = 'unreadable') AS top_unreadable
FROM texts GROUP BY ALL
"""

DEDUPED_PERIODS = f"""
WITH {TYPED_CTES}
SELECT person_email, period_start, period_end, row_id, days_granted, days_taken, days_left, active,
       count(*) OVER period AS n_rows,
       count(DISTINCT (days_granted, days_taken, days_left, active)) OVER period AS n_variants
FROM typed
WINDOW period AS (PARTITION BY person_email, period_start, period_end)
QUALIFY row_id = max(row_id) OVER period
"""

PERIOD_VERDICTS = f"""
WITH {BATCH_VERDICT_CTES}
SELECT person_email, period_start, period_end, verdict,
       if(verdict = 'OK', year(period_start), NULL)::INTEGER AS start_year,
       if(verdict = 'OK', period_start || '|' || period_end, NULL) AS period_key
FROM verdicts
"""
