"""Test parsing of template cells into typed values. The malformed values are synthetic."""

import pytest
from pyspark.sql import functions as F

from spanbook.functions.cells import count_cell, date_cell, flag_cell
from spanbook.plans.leave.template import normalise
from spanbook.schemas import TEMPLATE_HEADERS, MissingHeaderError
from tests.support import day, create_df, session_settings, collect_tuples

DATE_CASES = {
    "2024-03-01": day("2024-03-01"),
    "2024-3-1": day("2024-03-01"),
    "\t 2024-02-29\r\n": day("2024-02-29"),
    "2024-03-01 25:99": day("2024-03-01"),
    "2024-03-01Tomorrow\nor so": day("2024-03-01"),
    "2024-03": day("2024-03-01"),
    "2024": day("2024-01-01"),
    "9999-12-31": day("9999-12-31"),
    **dict.fromkeys(
        [None, "", " ", "2023-02-29", "2024-13-01", "31/12/2024", "45352", "024-1-1"]
    ),
    **dict.fromkeys(
        ["+2024-03-01", "2024-003-01", "2024-03 10:00", "2024-03-01x", "2024-03-"]
    ),
    **dict.fromkeys(["\u00a02024-03-01", "2024-03-01\x00", "２０２４"]),
}
COUNT_CASES = {
    "15": 15,
    " +15\n": 15,
    "15.7": 15,
    "-1.5": -1,
    "-0.5": 0,
    "000000000000007": 7,
    "2147483647.99999999999999": 2**31 - 1,
    "-2147483648": -(2**31),
    **dict.fromkeys(
        [None, "", "-", ".5", "7,5", "1e3", "1.5e3", "1.2.3", "15 días", "2147483648"]
    ),
}
FLAG_CASES = {
    **dict.fromkeys(["1", "t", "TRUE", "y", " Yes\t"], True),
    **dict.fromkeys(["0", "F", "false", "N", "no\n"], False),
    **dict.fromkeys([None, "", "si", "1.0", "Activo", "tr ue", "on"]),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("any_mode")
@pytest.mark.parametrize(
    ("typing", "expected"),
    [(date_cell, DATE_CASES), (count_cell, COUNT_CASES), (flag_cell, FLAG_CASES)],
)
def test_parses_cell_or_returns_null(spark, typing, expected):
    cells_df = create_df(spark, [(cell,) for cell in expected], "cell string")
    assert (
        dict(collect_tuples(cells_df.select("cell", typing(F.col("cell"))))) == expected
    )


def test_headers_are_case_insensitive_and_extra_columns_are_ignored(spark):
    schema = ", ".join(
        f"{header.upper()} string" for header in ["remark", *TEMPLATE_HEADERS]
    )
    template_df = create_df(
        spark, [("x", " A@b ", "2024", "2024-2", "1", "2", "3", "y")], schema
    )
    assert collect_tuples(normalise(template_df)) == [
        (" A@b ", day("2024-01-01"), day("2024-02-01"), 1, 2, 3, True)
    ]


def test_missing_header_error_lists_missing_columns(spark):
    template_df = create_df(spark, [], "leave_template_rows").drop(
        "dias_tomados", "estado_registro"
    )
    with pytest.raises(MissingHeaderError, match="dias_tomados, estado_registro"):
        normalise(template_df)
