"""Tests for CSV export ingestion. The edge-case cell values are synthetic."""

import csv
from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from spanbook.jobs.csv_ingest import RAW_SCHEMA, TEXT_COLUMNS, ingest_csv_exports
from spanbook.schemas import MissingHeaderError
from spanbook.sources import csv_exports, csv_pieces
from tests.support import assert_same_rows, collect_tuples

HEADERS = ["row_id", *TEXT_COLUMNS]
CELLS = [
    "15.0",
    " padded\t",
    'a "b", c',
    '"',
    "back\\",
    '\\"',
    "a\nb\r\nc\rd",
    "\n",
    "#x",
    "ñ😀",
]
CELLS += ["", "null", 'a\x00"b', "long " * 6_000]


def export(path, headers, rows, line_end="\n", encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(headers)
        writer.writerows(
            [row.get(header.lower()) for header in headers] for row in rows
        )


def test_preserves_cell_values_across_file_layouts(spark, tmp_path):
    rows = [
        {"row_id": n, **dict(zip(TEXT_COLUMNS, CELLS[n:] + CELLS))}
        for n in range(len(CELLS))
    ]
    rows += [{"row_id": 2**40}] * 2
    source_dir = tmp_path / "the exports"
    target_dir = tmp_path / "raw"
    export(source_dir / "2025-07/a [1].csv", HEADERS, rows)
    export(
        source_dir / "2025-07/b.csv", ["extra", *map(str.upper, HEADERS)], rows, "\r\n"
    )
    export(
        source_dir / "month=2025-08/a.csv", HEADERS[::-1], rows, encoding="utf-8-sig"
    )
    export(source_dir / "2025-09/header only.csv", HEADERS, [])

    ingest_csv_exports(spark, str(source_dir), str(target_dir))

    raw_df = spark.read.schema(RAW_SCHEMA).parquet(str(target_dir))
    assert_same_rows(
        raw_df.select("upload_month", *HEADERS),
        [
            (
                date(2025, month, 1),
                row["row_id"],
                *(row.get(name) or None for name in TEXT_COLUMNS),
            )
            for month in (7, 7, 8)
            for row in rows
        ],
    )
    assert (target_dir / "upload_month=2025-08-01").is_dir()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_split_across_partitions(spark, tmp_path, monkeypatch, line_end):
    cells = [*CELLS[:-1], '\n"', ',"', "a,", '1,"b"\r\n' * 300]
    rows = [{"a": a, "b": b} for a in cells[:-1] for b in cells[:-1]]
    rows.insert(100, {"a": cells[-1]})
    large_csv = tmp_path / "the exports/large [1].csv"
    export(large_csv, ["a", "b"], rows, line_end, "utf-8-sig")
    header, _, records = large_csv.read_bytes().partition(b"\n")
    large_csv.write_bytes(
        header + f'\n5" disk,x{line_end}'.encode() + records + b'last,"no end"'
    )
    export(
        large_csv.with_name("small.csv"), ["a", "b"], rows[:3], line_end, "utf-8-sig"
    )
    expected = collect_tuples(
        csv_exports.read_csv_exports(spark, str(large_csv.parent), ["a", "b"])
    )
    assert len(expected) == len(rows) + 5

    monkeypatch.setattr(csv_exports, "MAX_FILE_BYTES", 1000)
    monkeypatch.setattr(csv_pieces, "PIECE_BYTES", 401)
    split_df = csv_exports.read_csv_exports(spark, str(large_csv.parent), ["a", "b"])
    actual = collect_tuples(split_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert (
        len(
            {
                partition
                for *_, file, partition in actual
                if not file.endswith("small.csv")
            }
        )
        > 4
    )


def test_missing_column_fails_before_writing(spark, tmp_path):
    export(tmp_path / "in/2025-07/good.csv", HEADERS, [{"row_id": 1}])
    export(tmp_path / "in/2025-07/short.csv", HEADERS[:-1], [{"row_id": 2}])
    with pytest.raises(
        MissingHeaderError, match="short.csv lacks the columns: observaciones"
    ):
        ingest_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "raw"))
    assert not (tmp_path / "raw").exists()


def test_file_outside_month_directory_raises(spark, tmp_path):
    export(tmp_path / "in/july/a.csv", HEADERS, [{"row_id": 1}])
    with pytest.raises(PySparkException, match="not in a month's folder"):
        ingest_csv_exports(spark, str(tmp_path / "in"), str(tmp_path / "raw"))


def test_existing_target_is_not_overwritten(spark, tmp_path):
    export(tmp_path / "in/2025-07/a.csv", HEADERS, [{"row_id": 1}])
    with pytest.raises(AnalysisException, match="already exists"):
        ingest_csv_exports(spark, str(tmp_path / "in"), str(tmp_path))
