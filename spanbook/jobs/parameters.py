"""Parse job parameters, which schedulers and forms pass as strings that may be padded or blank."""

from datetime import UTC, datetime


def optional_text(value: str | None) -> str | None:
    """Return the trimmed value, or None if it is missing or blank."""
    return (value or "").strip() or None


def required_text(name: str, value: str | None) -> str:
    """Return the trimmed value, raising ValueError if it is missing or blank."""
    if text := optional_text(value):
        return text
    raise ValueError(f"the parameter {name!r} is missing")


def table_name(catalog: str | None, database: str | None, table: str | None) -> str:
    """Build a quoted, fully qualified table name. Only the catalog is optional."""
    database = required_text("database", database)
    table = required_text("table", table)
    parts = filter(None, [optional_text(catalog), database, table])
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def parse_run_time(value: str | None) -> datetime:
    """Parse an ISO timestamp, defaulting to now. Timezone-aware values become naive UTC."""
    text = optional_text(value)
    run_time = datetime.fromisoformat(text) if text else datetime.now(UTC)
    return (
        run_time.astimezone(UTC).replace(tzinfo=None) if run_time.tzinfo else run_time
    )
