"""Export the stored balances as template workbooks that clerks can correct and re-upload."""

import logging
import posixpath
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.functions.text import blank_to_null
from spanbook.operators.numbering import with_sequential_ids
from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.schemas import TEMPLATE_COLUMNS, TEMPLATE_HEADERS
from spanbook.sources.files import FileSystem
from spanbook.sources.landed import read_tables
from spanbook.sources.scratch import materialise, scratch_scope, work_folder
from spanbook.sources.store import Replace, TableStore
from spanbook.sources.task_files import new_file
from spanbook.sources.templates import read_template
from spanbook.sources.workbooks import TEMPLATE_KEYWORDS
from spanbook.sources.xlsx_writer import build_text_workbook

log = logging.getLogger(__name__)

EXPORTED_FILES = "exported_files"
NOT_EXPORTED = "not_exported"
ROWS_PER_FILE = 20_000
_MAX_SHEET_ROWS = 1_048_576


@dataclass(frozen=True)
class ExportCounts:
    """Counts of files written, rows exported and rows skipped."""

    files: int
    exported: int
    set_aside: int


def export_workbooks(
    balances: DataFrame,
    employees: DataFrame,
    output_dir: str,
    report_store: TableStore,
    rows_per_file: int = ROWS_PER_FILE,
) -> ExportCounts:
    """Export balances with each employee's trimmed email to workbooks in a new ``output_dir``.

    All cells are written as text, and null cells are omitted. ``report_store`` receives the file
    manifest and the rows that cannot be exported, with a ``cause`` of NO_EMPLOYEE or NO_EMAIL.
    """
    if not 0 < rows_per_file < _MAX_SHEET_ROWS:
        raise ValueError(
            f"a sheet holds from 1 to {_MAX_SHEET_ROWS - 1} rows below its headers"
        )
    fs = FileSystem(report_store.spark, output_dir)
    if fs.names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")

    email = blank_to_null("email").alias("person_email")
    employee_emails = employees.select(
        "employee_id", email, F.lit(True).alias("is_employee")
    )
    skip_reason = (
        F.when(F.col("is_employee"), "NO_EMAIL").otherwise("NO_EMPLOYEE").alias("cause")
    )
    with scratch_scope(report_store.spark):
        hot_keys = find_hot_keys(balances, ["employee_id"])
        joined_df = materialise(
            salted_join(balances, employee_emails, ["employee_id"], "left", hot_keys)
        )
        skipped_df = joined_df.filter(F.isnull("person_email")).select(
            *balances.columns, skip_reason
        )
        exportable_df = joined_df.dropna(subset="person_email")
        manifest_df = _write_workbooks(
            exportable_df, fs.qualified(output_dir), rows_per_file
        )
        report_store.commit(
            {EXPORTED_FILES: Replace(manifest_df), NOT_EXPORTED: Replace(skipped_df)}
        )

    n_files, n_rows = (
        report_store.read(EXPORTED_FILES).agg(F.count("*"), F.sum("n_rows")).first()
    )
    counts = ExportCounts(n_files, n_rows or 0, report_store.read(NOT_EXPORTED).count())
    log.info("%s: %s", output_dir, counts)
    return counts


def _write_workbooks(df: DataFrame, output_dir: str, rows_per_file: int) -> DataFrame:
    """Write workbooks, returning ``file`` and ``n_rows`` for each. Task retries are idempotent."""

    def write_workbook(table: pa.Table) -> pa.Table:
        file_name = (
            f"{'_'.join(TEMPLATE_KEYWORDS)}_{table['file_no'][0].as_py():06d}.xlsx"
        )
        columns = table.sort_by("row_no").select(TEMPLATE_HEADERS).to_pydict().values()
        with new_file(posixpath.join(output_dir, file_name)) as stream:
            stream.write(build_text_workbook([TEMPLATE_HEADERS, *zip(*columns)]))
        return pa.table({"file": [file_name], "n_rows": [len(table)]})

    cells = df.select(
        [F.col(c).cast("string").alias(h) for h, c in TEMPLATE_COLUMNS.items()]
    )
    n_files = -(-df.count() // rows_per_file)
    return (
        with_sequential_ids(cells.sortWithinPartitions(TEMPLATE_HEADERS), "row_no")
        .withColumn("file_no", F.floor(F.col("row_no") / rows_per_file))
        .repartitionByRange(max(n_files, 1), "file_no")
        .groupBy("file_no")
        .applyInArrow(write_workbook, "file string, n_rows long")
    )


def template_workbook_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored balances to template workbooks and read them back."""
    balances, employees = read_tables(spark, data_dir, "leave_balances", "employees")
    output_dir = work_folder(spark, "workbooks")
    report_dir = work_folder(spark, EXPORTED_FILES)
    if not export_workbooks(
        balances, employees, output_dir, TableStore(spark, report_dir)
    ).files:
        return spark.createDataFrame(
            [], ", ".join(f"{name} string" for name in TEMPLATE_HEADERS)
        )
    return read_template(spark, output_dir, "xlsx").select(TEMPLATE_HEADERS)
