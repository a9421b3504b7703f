"""Parse and validate a leave template in isolation, before any stored data is read."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.functions.cells import count_cell, date_cell, flag_cell
from spanbook.functions.periods import is_valid_period, truncate_to_month, period_key
from spanbook.operators.barrier import with_pushdown_barrier
from spanbook.operators.intervals import (
    classify_periods_single_shuffle,
    classify_periods,
    find_non_overlapping_periods,
)
from spanbook.operators.skew import find_hot_keys
from spanbook.schemas import (
    DATE_COLUMNS,
    DAY_COUNT_COLUMNS,
    VALUE_COLUMNS,
    TEMPLATE_PERIOD_KEY,
    TEMPLATE_COLUMNS,
    TEMPLATE_HEADERS,
    Verdict,
    require_headers,
)
from spanbook.sources.landed import read_table

# Uploads may be ingested late, so ingestion order (row_id) is only a tiebreaker.
ARRIVAL_ORDER = ["uploaded_at", "row_id"]

# Keep the email exactly as entered: normalising it could assign periods to the wrong person.
_COLUMN_PARSERS = {
    "person_email": lambda cell: cell,
    **dict.fromkeys(DATE_COLUMNS, date_cell),
    **dict.fromkeys(DAY_COUNT_COLUMNS, count_cell),
    "active": flag_cell,
}


def normalise(template: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and parse the seven template columns, passing through the ``keep`` columns.

    Headers are case-insensitive, and other columns are ignored. An unparseable cell becomes null
    rather than failing the load, but a missing column raises :class:`MissingHeaderError`.
    """
    require_headers(template.columns, TEMPLATE_HEADERS, "the template")
    columns_by_header = {name.lower(): name for name in template.columns}
    parsed_cols = [
        _COLUMN_PARSERS[name](F.col(columns_by_header[header]).cast("string")).alias(
            name
        )
        for header, name in TEMPLATE_COLUMNS.items()
    ]
    return template.select(*keep, *parsed_cols)


def select_dated_rows(template: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the parsed rows with a non-null email, start date and end date."""
    return with_pushdown_barrier(normalise(template, keep), *DATE_COLUMNS).dropna(
        subset=TEMPLATE_PERIOD_KEY
    )


def select_valid_rows(template: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the parsed rows with a non-null email and a valid period."""
    return select_dated_rows(template, keep).filter(is_valid_period())


def get_latest_periods(
    rows: DataFrame, figures: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return each period's latest parsed row by :data:`ARRIVAL_ORDER`, and its ``n_rows`` count."""
    latest_row = F.max(F.struct(*ARRIVAL_ORDER, *figures))
    periods = rows.groupBy(TEMPLATE_PERIOD_KEY).agg(
        latest_row.alias("row"), F.count("*").alias("n_rows")
    )
    return periods.select(*TEMPLATE_PERIOD_KEY, "row.*", "n_rows")


def validate(template: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct period with its ``verdict`` and, if OK, its value columns.

    Rows with different values in the ``batch`` columns are validated independently.
    """
    return classify_periods(
        normalise(template, keep=batch), "person_email", batch, VALUE_COLUMNS
    )


def validate_in_bulk(template: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Like :func:`validate`, with about half the shuffle but an upfront scan for hot emails."""
    rows = normalise(template, keep=batch)
    hot = find_hot_keys(rows.select("person_email"), ["person_email"])
    return classify_periods_single_shuffle(
        rows, "person_email", hot, batch, VALUE_COLUMNS
    )


def valid_periods(template: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Return the rows that :func:`validate` marks as OK.

    For each batch and person, the periods are disjoint and at most one starts in any year.
    """
    periods = find_non_overlapping_periods(
        select_valid_rows(template, keep=batch), "person_email", batch, VALUE_COLUMNS
    )
    return periods.filter(F.col("verdict") == Verdict.OK)


def dedupe(template: DataFrame) -> DataFrame:
    """Keep the last ingested row per period, counting its rows and distinct value combinations."""
    variants = (
        normalise(template, keep=["row_id"])
        .groupBy(*TEMPLATE_PERIOD_KEY, *VALUE_COLUMNS)
        .agg(F.max("row_id").alias("row_id"), F.count("*").alias("n_rows"))
    )
    return variants.groupBy(TEMPLATE_PERIOD_KEY).agg(
        F.max("row_id").alias("row_id"),
        *[F.max_by(name, "row_id").alias(name) for name in VALUE_COLUMNS],
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_variants"),
    )


def profile_cells(template: DataFrame) -> DataFrame:
    """Count null, blank, unparseable and parseable cells per upload month and column."""

    def classify_cell(header: str) -> Column:
        cell = F.col(header)
        parse_status = (
            F.when(cell.isNull(), "null")
            .when(F.trim(cell) == "", "blank")
            .when(
                _COLUMN_PARSERS[TEMPLATE_COLUMNS[header]](cell).isNull(), "unreadable"
            )
            .otherwise("readable")
        )
        return F.struct(parse_status.alias("kind"), cell.alias("text")).alias(header)

    # Only unparseable cells keep their text, so nearly all rows are aggregated before the shuffle.
    unparseable_text = F.when(F.col("cell.kind") == "unreadable", F.col("cell.text"))
    cell_counts = (
        template.select(
            truncate_to_month("uploaded_at").alias("upload_month"),
            *map(classify_cell, TEMPLATE_HEADERS),
        )
        .unpivot("upload_month", TEMPLATE_HEADERS, "column_name", "cell")
        .groupBy(
            "upload_month", "column_name", "cell.kind", unparseable_text.alias("text")
        )
        .agg(F.count("*").alias("n"))
    )
    frequency_sort_key = F.when(
        F.col("text").isNotNull(), F.struct(-F.col("n"), "text")
    )
    return cell_counts.groupBy("upload_month", "column_name").agg(
        *[
            F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0)).alias(
                f"n_{kind}"
            )
            for kind in ("null", "blank", "unreadable", "readable")
        ],
        F.min_by("text", frequency_sort_key).alias("top_unreadable"),
    )


def template_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every template row with its cells parsed. Unparseable cells become null."""
    return normalise(
        read_table(spark, data_dir, "leave_template_rows"), keep=["row_id"]
    )


def template_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many cells silently parse to null, and the most frequent unparseable value."""
    return profile_cells(read_table(spark, data_dir, "leave_template_rows"))


def period_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by person and period, showing where duplicates had conflicting values."""
    return dedupe(read_table(spark, data_dir, "leave_template_rows"))


def template_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all templates as one batch, adding a start year and period key to valid periods."""
    is_ok = F.col("verdict") == Verdict.OK
    return validate(read_table(spark, data_dir, "leave_template_rows")).select(
        *TEMPLATE_PERIOD_KEY,
        "verdict",
        F.when(is_ok, F.year("period_start")).alias("start_year"),
        F.when(is_ok, period_key()).alias("period_key"),
    )
