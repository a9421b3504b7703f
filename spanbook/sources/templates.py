"""Read a batch of template rows as string columns from any supported source format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.schemas import TEMPLATE_HEADERS, MissingHeaderError
from spanbook.sources.csv_exports import read_csv_exports
from spanbook.sources.files import escape_glob
from spanbook.sources.scratch import materialise
from spanbook.sources.workbooks import MISSING_COLUMN, READY, open_workbooks, sheet_rows

TEMPLATE_FORMATS = ("parquet", "csv", "xlsx")


class UnreadableTemplateError(ValueError):
    """Raised when a template file is not a complete, readable workbook."""


def read_template(
    spark: SparkSession, source: str, source_format: str = "parquet"
) -> DataFrame:
    """Read the file or directory ``source``, raising on a missing header or a corrupt file."""
    if source_format == "parquet":
        # Infer the schema: with an explicit one, a missing column would silently be read as nulls.
        return spark.read.parquet(escape_glob(source))
    if source_format == "csv":
        return read_csv_exports(spark, source, TEMPLATE_HEADERS)
    if source_format == "xlsx":
        return _read_workbooks(spark, source)
    raise ValueError(
        f"the source format must be one of {TEMPLATE_FORMATS}, not {source_format!r}"
    )


def _read_workbooks(spark: SparkSession, source: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .load(escape_glob(source))
        .select("path", "content")
    )
    workbooks = materialise(open_workbooks(files, "content"))
    if workbooks.isEmpty():
        raise UnreadableTemplateError(f"{source} is empty")
    first_failure = workbooks.filter(F.col("status") != READY).first()
    if first_failure is None:
        return sheet_rows(workbooks)
    if first_failure.status == MISSING_COLUMN:
        raise MissingHeaderError(
            f"{first_failure.path} lacks the columns: {first_failure.cause}"
        )
    raise UnreadableTemplateError(
        f"{first_failure.path} cannot be read: {first_failure.cause}"
    )
