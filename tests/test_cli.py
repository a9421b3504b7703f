"""In-process tests for the CLI."""

import json
import shutil

import pytest

from spanbook.cli import main
from spanbook.jobs.csv_ingest import TEXT_COLUMNS
from spanbook.jobs.orders_sql import ORDERS_AFTER_INTAKE
from spanbook.queries import discover_queries
from spanbook.streaming.leave_sql import DAILY_UPLOAD_QUALITY
from tests.support import Tables, assert_same_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")


def run(*args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*args, *flags])


def export_and_read_table(spark, target, table):
    run("show", target=target, table=table, output=target / "export")
    return spark.read.parquet(str(target / "export"))


def test_ingest_csv(spark, tmp_path):
    csv_path = tmp_path / "in" / "2025-07" / "a.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text(
        f"{','.join(TEXT_COLUMNS)},row_id\n{'x,' * len(TEXT_COLUMNS)}5\n"
    )
    run("ingest-csv", folder=tmp_path / "in", target=tmp_path / "raw")
    assert spark.read.parquet(str(tmp_path / "raw")).first().row_id == 5


def test_fetch_nutrition_records_failed_requests(spark, tmp_path):
    tables = Tables.write(
        tmp_path / "tables",
        form_runs=[(1, 1, None, None, None, ["Fig"])],
        fruit_options=[(1, "Fig", "fig")],
    )
    inputs = {
        "forms": tables.path("form_runs"),
        "catalog": tables.path("fruit_options"),
    }
    run(
        "fetch-nutrition",
        url=(tmp_path / "nowhere").as_uri(),
        target=tmp_path,
        **inputs,
    )
    responses_df = export_and_read_table(spark, tmp_path, "nutrition_responses")
    assert collect_tuples(responses_df.select("search_on", "http_status")) == [
        ("fig", None)
    ]


def test_take_orders_and_compact(spark, sample_tables, tmp_path):
    run(
        "take-orders",
        forms=sample_tables.path("form_runs"),
        catalog=sample_tables.path("fruit_options"),
        start_from=sample_tables.path("drink_orders"),
        target=tmp_path,
    )
    run("compact", target=tmp_path, table="drink_orders")
    orders_df = export_and_read_table(spark, tmp_path, "drink_orders")
    assert_same_rows(orders_df, sample_tables.sql(ORDERS_AFTER_INTAKE))


def test_stream(spark, sample_tables, tmp_path):
    run(
        "stream",
        "stream_upload_quality",
        data_dir=sample_tables.folder,
        target=tmp_path,
    )
    quality_df = export_and_read_table(spark, tmp_path, "upload_quality")
    assert_same_rows(quality_df, sample_tables.sql(DAILY_UPLOAD_QUALITY))


def test_lists_and_runs_queries(sample_tables, capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *discover_queries()
    ]
    run("query", "day_count_audit", data_dir=sample_tables.folder)
    assert "expected_left" in capsys.readouterr().out


def test_user_errors_exit_with_short_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="holds no balances yet"):
        run("repair", target=tmp_path)
    with pytest.raises(SystemExit, match="Path does not exist"):
        run("query", "day_count_audit", data_dir=tmp_path)
    with pytest.raises(SystemExit):
        run("repair", target=" ")
    assert "must not be blank" in capsys.readouterr().err
