"""Test helpers for writing input tables and comparing results."""

import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from spanbook.schemas import LANDED_TABLES
from spanbook.sources.landed import table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class Stopped(Exception):
    """Raised by a test to stop a job at a chosen point."""


def inject_failure_at_call(
    monkeypatch, target, method_name, call_number=1, after=False
):
    """Patch a method to raise :class:`Stopped` on call ``call_number``, before or after it runs."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    monkeypatch.setattr(target, method_name, wrapper)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def counting_jobs(spark):
    """Yield a function that returns the number of Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def day(text):
    return text and date.fromisoformat(text)


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, padding short rows with nulls. ``schema`` may name a landed table."""
    schema = LANDED_TABLES.get(schema, schema)
    return spark.createDataFrame(_create_arrow_table(rows, schema), schema)


def _create_arrow_table(rows, schema):
    fields = dict(field.split() for field in schema.split(", "))
    arrow_schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in fields.items()}
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], arrow_schema)


def write_rows(path, name, rows):
    """Write tuples to a single Parquet file using the schema of the landed table ``name``."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_create_arrow_table(rows, LANDED_TABLES[name]), path)


class Tables:
    """A folder of landed tables, readable without Spark."""

    def __init__(self, folder):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder, **rows):
        """Write all tables, leaving omitted ones empty and padding short rows with nulls."""
        tables = cls(folder)
        for name in LANDED_TABLES:
            write_rows(tables.path(name), name, rows.get(name, []))
        return tables

    def path(self, name):
        return table_path(self.folder, name)

    def rows(self, name):
        return [
            tuple(row.values()) for row in pq.read_table(self.path(name)).to_pylist()
        ]

    def sql(self, query, columns="*"):
        with duckdb.connect() as conn:
            for name in LANDED_TABLES:
                conn.sql(f"CREATE VIEW {name} AS FROM '{self.path(name)}'")
            return conn.sql(f"SELECT {', '.join(columns)} FROM ({query})").fetchall()


def collect_tuples(rows):
    """Collect a DataFrame or an iterable of rows into a list of tuples."""
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_same_rows(actual, expected, where=""):
    """Assert that rows and their duplicate counts match, ignoring order and float rounding."""
    actual = Counter(collect_tuples(actual))
    expected = Counter(collect_tuples(expected))

    def get_sort_key(row):
        return repr([value for value in row if type(value) is not float])

    def sort_rows(rows):
        return sorted(rows.elements(), key=get_sort_key)

    extra = sort_rows(actual - expected)
    missing = sort_rows(expected - actual)
    approx_missing = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-6) if type(v) is float else v for v in row
        )
        for row in missing
    ]
    if extra != approx_missing:
        raise AssertionError(
            f"{where}\n{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
        )


def largest_partition_share(rows):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    sizes = rows.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(sizes) / sum(sizes)
