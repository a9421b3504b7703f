"""Ingest templates delivered as CSV exports into a single raw table."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spanbook.schemas import TEMPLATE_HEADERS
from spanbook.sources.csv_exports import read_csv_exports

TEXT_COLUMNS = [*TEMPLATE_HEADERS, "observaciones"]
RAW_SCHEMA = "row_id bigint, upload_month date, " + ", ".join(
    f"{c} string" for c in TEXT_COLUMNS
)


def ingest_csv_exports(spark: SparkSession, source_dir: str, target_path: str) -> None:
    """Load the monthly folders under ``source_dir`` into a new table partitioned by month.

    Folder names must end with the month, as in ``2025-07`` or ``month=2025-07``. Cell values remain
    strings. The job fails if a file is missing a header, and never overwrites ``target_path``.
    """
    source_df = read_csv_exports(spark, source_dir, ["row_id", *TEXT_COLUMNS])
    month = F.regexp_extract("file", r"(\d{4}-\d\d)/[^/]*$", 1).try_cast("date")
    invalid_path_error = F.raise_error(
        F.concat(F.lit("not in a month's folder: "), "file")
    )
    raw_df = source_df.select(
        F.col("row_id").cast("bigint"),
        F.coalesce(month, invalid_path_error).alias("upload_month"),
        *TEXT_COLUMNS,
    )
    raw_df.write.partitionBy("upload_month").parquet(target_path)
