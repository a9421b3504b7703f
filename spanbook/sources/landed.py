"""Read input tables with their declared schemas.

Each landed table is a file or a folder of files at ``<data_dir>/<name>.parquet``.
"""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from spanbook.schemas import LANDED_TABLES
from spanbook.sources.catalog_table import map_columns_to_schema
from spanbook.sources.files import FileSystem, escape_glob

CATALOG_PREFIX = "table:"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the landed table ``name``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_with_schema(
    spark: SparkSession,
    name: str,
    location: str,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet path or ``table:catalog.database.table`` with the schema of table ``name``.

    ``columns`` maps schema column names to source column names. A missing column raises an error.
    """
    if location.startswith(CATALOG_PREFIX):
        df = spark.table(location.removeprefix(CATALOG_PREFIX))
    else:
        df = spark.read.parquet(escape_glob(location))
    return df.select(
        *map_columns_to_schema(
            df, LANDED_TABLES[name], columns or {}, location
        ).values()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table."""
    return read_with_schema(spark, name, table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several landed tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each file that arrives anywhere under ``folder`` without opening it."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = _stream_reader(spark, schema).option("recursiveFileLookup", True)
    return reader.load(escape_glob(folder), "binaryFile").select("path")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landed table as a stream that picks up files as they arrive, oldest first."""
    path = table_path(data_dir, name)
    if any(
        not entry.startswith(("_", "."))
        for entry in FileSystem(spark, path).names(path)
    ):
        # Streaming reads fill missing columns with nulls, so validate the existing files first.
        read_with_schema(spark, name, path)
    reader = _stream_reader(spark, LANDED_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file but accepts a glob that matches it.
    return reader.parquet(table_path(escape_glob(data_dir), "{" + name + "}"))


def _stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader with the file age limit effectively disabled."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")
