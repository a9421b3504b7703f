"""Read CSV exports with any column order, preserving every value as a raw string."""

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.operators.skew import Lookup
from spanbook.schemas import require_headers
from spanbook.sources.csv_pieces import split_csv_files
from spanbook.sources.files import FileSystem, escape_glob
from spanbook.sources.scratch import materialise, scratch_path
from spanbook.sources.task_files import open_file

# RFC 4180: quotes are escaped by doubling, backslashes are literal, quoted fields may span lines.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Maximum file size read by a single task. Larger files are split into chunks first.
MAX_FILE_BYTES = 128 << 20


def read_csv_exports(
    spark: SparkSession, folder: str, headers: Sequence[str]
) -> DataFrame:
    """Read the ``headers`` columns of all files under ``folder`` as strings, plus source ``file``.

    Header matching is case-insensitive, extra columns are ignored, and empty fields become null. A
    missing header raises :class:`MissingHeaderError`. Spark resolves CSV columns by position, so
    files are grouped by header line and each group is read with its own schema.
    Files larger than ``MAX_FILE_BYTES`` are read from a chunked copy in the shared folder.
    """
    folder = FileSystem(spark, folder).qualified(folder)
    files = materialise(_read_header_lines(spark, folder))
    groups = _group_paths_by_header(files, folder).collect()
    if not groups:
        raise FileNotFoundError(f"no CSV file with a header line in {folder}")
    return reduce(
        DataFrame.unionByName,
        [_read_header_group(files, *row, headers) for row in groups],
    )


def _read_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with its ``uri``, ``length`` and first ``line``, reading no further."""

    def read_first_line(file: str) -> str:
        with io.BufferedReader(open_file(file, buffer_bytes=0)) as stream:
            return stream.readline().decode(errors="replace").removesuffix("\n")

    def add_header_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [read_first_line(file) for file in batch["file"].to_pylist()]
            yield pa.record_batch(
                [*batch.columns, lines], [*batch.column_names, "line"]
            )

    files = spark.read.load(escape_glob(folder), "binaryFile", recursiveFileLookup=True)
    listing_df = files.select("path", "_metadata.file_path", "length").toDF(
        "file", "uri", "length"
    )
    return listing_df.mapInArrow(
        add_header_lines, "file string, uri string, length long, line string"
    )


def _group_paths_by_header(header_lines_df: DataFrame, root: str) -> DataFrame:
    """For each header line, return a sample file and the topmost paths with only that header."""
    segments = F.split("file", "/")
    paths_df = materialise(
        header_lines_df.withColumn(
            "depth", F.explode(F.sequence(F.lit(1), F.size(segments)))
        )
        .filter(F.col("depth") > root.count("/"))
        .groupBy(F.array_join(F.slice(segments, 1, F.col("depth")), "/").alias("path"))
        .agg(
            F.min("line").alias("line"),
            F.min("file").alias("file"),
            (F.min("line") != F.max("line")).alias("is_mixed"),
        )
    )
    single_header_df = paths_df.filter(~F.col("is_mixed"))
    return (
        single_header_df.withColumn("parent", F.regexp_replace("path", "/[^/]*$", ""))
        .join(
            single_header_df.select(F.col("path").alias("parent")),
            "parent",
            "left_anti",
        )
        .groupBy("line")
        .agg(F.min("file"), F.sort_array(F.collect_list("path")))
    )


def _read_header_group(
    files: DataFrame,
    header_line: str,
    file: str,
    paths: Sequence[str],
    headers: Sequence[str],
) -> DataFrame:
    header_fields = next(csv.reader([header_line.removeprefix("\N{BYTE ORDER MARK}")]))
    column_names = [name.lower() for name in header_fields]
    require_headers(column_names, headers, file)
    # Set the line separator explicitly; auto-detection also rewrites line breaks inside fields.
    line_sep = "\r\n" if header_line.endswith("\r") else "\n"
    spark = files.sparkSession

    def read_csv(paths: Sequence[str], has_header: bool) -> DataFrame:
        return (
            spark.read.schema(
                ", ".join(f"c{i} string" for i in range(len(column_names)))
            )
            .options(
                **CSV_DIALECT,
                lineSep=line_sep,
                mode="FAILFAST",
                recursiveFileLookup=True,
            )
            .csv([escape_glob(path) for path in paths], header=has_header)
        )

    columns = [
        F.col(f"c{column_names.index(header)}").alias(header) for header in headers
    ]
    path = F.col("_metadata.file_path")
    raw_df = read_csv(paths, has_header=True).filter(
        F.col("_metadata.file_size") <= MAX_FILE_BYTES
    )
    df = raw_df.select(*columns, path.alias("file"))
    large_files_df = files.filter(
        (F.col("line") == header_line) & (F.col("length") > MAX_FILE_BYTES)
    )
    if large_files_df.isEmpty():
        return df

    folder = scratch_path(spark)
    folder = FileSystem(spark, folder).qualified(folder)
    split_df = split_csv_files(large_files_df, line_sep.encode(), folder).join(
        large_files_df, "file"
    )
    source_lookup = Lookup(
        materialise(split_df.select("subfolder", F.col("uri").alias("file")))
    )
    if source_lookup.is_empty:
        return df
    subfolder = F.substring_index(F.substring_index(path, "/", -2), "/", 1).alias(
        "subfolder"
    )
    chunks_df = read_csv([folder], has_header=False).select(*columns, subfolder)
    return df.unionByName(
        source_lookup.join(chunks_df, ["subfolder"], "inner").drop("subfolder")
    )
