"""Table schemas and the status codes used in results."""

from collections.abc import Iterable

# Maps the seven leave template headers to their typed column names.
TEMPLATE_COLUMNS = {
    "email_empleado": "person_email",
    "fecha_inicio_periodo": "period_start",
    "fecha_fin_periodo": "period_end",
    "dias_asignados": "days_granted",
    "dias_tomados": "days_taken",
    "dias_disponibles": "days_left",
    "estado_registro": "active",
}
TEMPLATE_HEADERS = list(TEMPLATE_COLUMNS)

DATE_COLUMNS = ["period_start", "period_end"]
DAY_COUNT_COLUMNS = ["days_granted", "days_taken", "days_left"]
VALUE_COLUMNS = [*DAY_COUNT_COLUMNS, "active"]
TEMPLATE_PERIOD_KEY = ["person_email", *DATE_COLUMNS]
STORED_PERIOD_KEY = ["employee_id", *DATE_COLUMNS]
BALANCE_COLUMNS = [*STORED_PERIOD_KEY, *VALUE_COLUMNS, "created_at", "updated_at"]

NUTRIENTS = ["calories", "sugar", "fat", "protein"]

LANDED_TABLES = {
    "leave_template_rows": (
        "row_id bigint, upload_id bigint, uploaded_at timestamp_ntz, "
        + "".join(f"{header} string, " for header in TEMPLATE_HEADERS)
        + "observaciones string"
    ),
    "inbox_files": "file_id bigint, file_name string, modified_at timestamp_ntz, file_bytes binary",
    "employees": "employee_id bigint, email string",
    "leave_balances": (
        "employee_id bigint, period_start date, period_end date, days_granted int, "
        "days_taken int, days_left int, active int, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"
    ),
    "fruit_options": "option_id bigint, fruit_name string, search_on string",
    "form_runs": (
        "run_id bigint, session_id bigint, ran_at timestamp_ntz, received_at timestamp_ntz, "
        "name_on_order string, selections array<string>, submitted boolean"
    ),
    "drink_orders": (
        "order_id bigint, ordered_at timestamp_ntz, ingredients string, name_on_order string"
    ),
    "nutrition_responses": (
        "response_id bigint, search_on string, fetched_at timestamp_ntz, http_status int, "
        "response_body string"
    ),
}
LOAD_INPUTS = ("leave_template_rows", "employees", "leave_balances")


class Verdict:
    """Validation result for a submitted period. Reject reasons are listed in evaluation order."""

    OK = "OK"
    BAD_PERIOD = "BAD_PERIOD"
    NO_KEY = "NO_KEY"
    CONTAINED = "CONTAINED"
    OVERLAP = "OVERLAP"
    DUP_YEAR = "DUP_YEAR"
    CLASH = "CLASH"
    NO_EMPLOYEE = "NO_EMPLOYEE"

    BATCH_REJECTS = (BAD_PERIOD, NO_KEY, CONTAINED, OVERLAP, DUP_YEAR)
    REJECTS = (*BATCH_REJECTS, CLASH, NO_EMPLOYEE)


# User-facing message for each reject reason.
REJECT_ADVICE = {
    Verdict.BAD_PERIOD: "Give both dates as year-month-day, with the first day before the last.",
    Verdict.NO_KEY: "Fill in the employee's email.",
    Verdict.CONTAINED: "The period lies within another that was sent for this person; remove one.",
    Verdict.OVERLAP: "The period shares days with another that was sent for this person.",
    Verdict.DUP_YEAR: "Several periods of this person start in the same year; send only one.",
    Verdict.CLASH: "The period cuts into a stored one; cover that one fully or stay clear of it.",
    Verdict.NO_EMPLOYEE: "No employee has this email; check its spelling, case and spaces.",
}


class MissingHeaderError(ValueError):
    """Raised when a template or table is missing a required column."""


def require_headers(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingHeaderError` if a ``required`` header is missing (case-insensitive)."""
    present = {name.lower() for name in actual}
    if missing := [header for header in required if header.lower() not in present]:
        raise MissingHeaderError(f"{source} lacks the columns: {', '.join(missing)}")
