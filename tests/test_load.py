"""Tests for the load job: business rules, parameters, failures and reruns."""

from collections import Counter
from datetime import datetime

import pytest
from spanbook.jobs.parameters import parse_run_time
from spanbook.schemas import TEMPLATE_HEADERS, MissingHeaderError
from spanbook.sources.landed import read_table
from spanbook.sources.templates import UnreadableTemplateError, read_template
from tests.support import Tables, day, collect_tuples
from tests.workbook_builder import build_workbook

YEAR = ("2024-01-01", "2024-12-31")
SPRING = ("2024-03-01", "2024-05-31")
WINTER = ("2024-12-31", "2025-02-28")
TWO_YEARS = ("2024-01-01", "2025-12-31")
EARLIER = ("2023-01-01", "2023-12-31")
OPEN = ("2024-06-01", None)

# Every email is uploaded with the YEAR period. Each case describes one employee: stored email,
# stored periods, expected periods after a standard load, expected periods after a lossless load.
CASES = [
    ("o'new", [EARLIER], [EARLIER, YEAR], [EARLIER, YEAR]),
    ("equal", [YEAR, YEAR], [YEAR], [YEAR]),
    ("covers", [SPRING, SPRING[::-1]], [YEAR], [YEAR]),
    ("inside", [TWO_YEARS], [TWO_YEARS], [TWO_YEARS]),
    ("covers and crosses", [SPRING, WINTER], [WINTER], [SPRING, WINTER]),
    ("null date", [OPEN], [OPEN, YEAR], [OPEN, YEAR]),
    ("padded ", [WINTER], [WINTER, YEAR], [WINTER]),
    (" padded and equal", [YEAR, SPRING], [SPRING, YEAR], [YEAR]),
    ("rehired", [SPRING], [YEAR], [YEAR]),
    ("rehired ", [SPRING], [YEAR], [YEAR]),
    ("one of two clashes", [WINTER], [WINTER], [WINTER]),
    ("one of two clashes", [], [], []),
]


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    emails = sorted({case[0].strip() for case in CASES} | {"stranger", "EQUAL"})
    return Tables.write(
        tmp_path_factory.mktemp("cases") / "a [folder] {with} odd name",
        leave_template_rows=[
            (row_id, 1, None, email, *YEAR, "15", "4.5", "n/a", "yes")
            for row_id, email in enumerate(emails)
        ],
        employees=[(employee_id, case[0]) for employee_id, case in enumerate(CASES)],
        leave_balances=periods(column=1),
    )


def periods(column):
    return [
        (employee_id, *map(day, dates))
        for employee_id, case in enumerate(CASES)
        for dates in case[column]
    ]


def test_run_time_with_offset_is_converted_to_utc():
    assert parse_run_time(" 2026-01-15T02:00:00+02:00 ") == datetime(2026, 1, 15)


def replay_journal(rows, journal):
    row_counts = Counter(rows)
    for _, action, *row in journal:
        row_counts[tuple(row)] += 1 if action == "SAVED" else -1
    assert min(row_counts.values()) >= 0
    return list(row_counts.elements())


def test_read_template_supports_xlsx_and_csv(spark, tmp_path):
    cells = ("a@b.example", *YEAR, "15.0", "4", "11", "1")
    (tmp_path / "t.xlsx").write_bytes(build_workbook([TEMPLATE_HEADERS, cells]))
    (tmp_path / "t.csv").write_text(
        f"{','.join(TEMPLATE_HEADERS)}\n{','.join(cells)}\n"
    )
    for file_format in ("xlsx", "csv"):
        template_df = read_template(
            spark, str(tmp_path / f"t.{file_format}"), file_format
        )
        assert collect_tuples(template_df.select(TEMPLATE_HEADERS)) == [cells]


# The malformed files are synthetic.
@pytest.mark.parametrize(
    ("content", "error"),
    [
        (b"", UnreadableTemplateError),
        (b"plain text", UnreadableTemplateError),
        (build_workbook([TEMPLATE_HEADERS[1:]]), MissingHeaderError),
    ],
    ids=["empty", "text", "lacking a header"],
)
def test_malformed_workbook_raises(spark, tmp_path, content, error):
    (tmp_path / "t.xlsx").write_bytes(content)
    with pytest.raises(error):
        read_template(spark, str(tmp_path / "t.xlsx"), "xlsx")
