"""DuckDB SQL for :mod:`spanbook.plans.orders.nutrition`."""

from spanbook.plans.orders.intake_sql import ORDER_CTES


def _extract_number_sql(nutrient: str) -> str:
    json_path = f"'$.nutrition.{nutrient}'"
    return (
        f"CASE WHEN json_type(good, {json_path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN try_cast(good ->> {json_path} AS DOUBLE) END AS {nutrient}"
    )


PARSED_CTES = f"""
classed AS (
    SELECT DISTINCT *,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'HTTP_ERROR'
                WHEN try(json_type(response_body)) IS DISTINCT FROM 'OBJECT' THEN 'BAD_JSON'
                WHEN try(json_type(response_body, '$.nutrition')) IS DISTINCT FROM 'OBJECT'
                     THEN 'NO_FACTS'
                ELSE 'OK' END AS outcome
    FROM nutrition_responses
),
parsed AS MATERIALIZED (
    SELECT response_id, search_on, fetched_at, outcome,
           CASE WHEN json_type(good, '$.family') = 'VARCHAR' THEN good ->> '$.family' END AS family,
           {_extract_number_sql("calories")}, {_extract_number_sql("sugar")}, {_extract_number_sql("fat")}, {_extract_number_sql("protein")}
    FROM (SELECT *, CASE WHEN outcome = 'OK' THEN response_body END AS good FROM classed)
)"""

_TERM_CTES = """
terms AS (
    SELECT fruit_name, first(search_on ORDER BY option_id) AS search_on, count(*) AS n_options,
           count(DISTINCT search_on) AS n_terms
    FROM fruit_options WHERE fruit_name IS NOT NULL GROUP BY fruit_name
)"""

_PANEL_CTES = f"""{ORDER_CTES}, {PARSED_CTES}, {_TERM_CTES},
answers AS (
    FROM parsed WHERE outcome = 'OK'
    QUALIFY response_id = max(response_id) OVER (PARTITION BY search_on, fetched_at)
),
asked AS (SELECT picks.*, search_on FROM picks LEFT JOIN terms USING (fruit_name)),
panel AS (
    SELECT run_id, pick_no, fruit_name, asked.search_on, response_id, family, calories, sugar, fat,
           protein
    FROM asked ASOF LEFT JOIN answers
      ON asked.search_on = answers.search_on AND ran_at >= fetched_at
)"""

PARSED_RESPONSES = f"WITH {PARSED_CTES} FROM parsed"

FACTS_SHOWN = f"WITH {_PANEL_CTES} FROM panel"

ORDER_TOTALS = f"""
WITH {_PANEL_CTES}
SELECT run_id, count(*)::INTEGER AS n_picks,
       (count(*) - count(response_id))::INTEGER AS n_without_facts,
       sum(calories) AS calories, sum(sugar) AS sugar, sum(fat) AS fat, sum(protein) AS protein
FROM panel SEMI JOIN new_orders USING (run_id) GROUP BY ALL
"""

LOOKUP_HEALTH = f"""
WITH {PARSED_CTES}, {_TERM_CTES}
SELECT terms.*, count(response_id) AS n_responses, count(*) FILTER (outcome = 'OK') AS n_ok,
       max(fetched_at) FILTER (outcome = 'OK') AS last_ok_at
FROM terms LEFT JOIN parsed USING (search_on) GROUP BY ALL
"""

OUTAGES = """
WITH bad_days AS (
    SELECT fetched_at::DATE AS on_date, count(*) AS n_requests,
           count(*) FILTER (http_status IS NULL OR http_status = 429 OR http_status >= 500)
               AS n_failed
    FROM (SELECT DISTINCT * FROM nutrition_responses) GROUP BY ALL HAVING n_failed * 2 > n_requests
)
SELECT min(on_date) AS first_day, max(on_date) AS last_day, sum(n_requests)::BIGINT AS n_requests,
       sum(n_failed)::BIGINT AS n_failed
FROM (SELECT *, on_date - row_number() OVER (ORDER BY on_date)::INTEGER AS run FROM bad_days)
GROUP BY run
"""
