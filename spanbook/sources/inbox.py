"""Read and archive template workbooks from a drop folder."""

import posixpath
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.runtime import default_settings
from spanbook.sources.files import FileSystem, get_listed_paths, escape_glob
from spanbook.sources.scratch import materialise
from spanbook.sources.task_files import is_reachable, move_file, open_file
from spanbook.sources.workbooks import (
    TEMPLATE_KEYWORDS,
    UNREADABLE,
    file_reports,
    is_template_name,
    open_workbooks,
)

_FILE_IDENTITY = ["file", "modified_at", "size_bytes"]
# Moves transfer no data but block on the file system, so run them concurrently.
_PARALLEL_MOVES = 16
_MAX_QUEUED_MOVES = 10_000
# Above this file count, moves run on the executors.
_FILE_COUNT_THRESHOLD = 200
# Spark's default file open cost of 4 MB would create one task per 32 small workbooks.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


class Inbox:
    """The files under ``folder`` whose names contain all ``keywords``.

    Files are identified by their relative path. Processed files are moved to ``archive``, which
    must be outside the folder; nothing is ever deleted. Subfolders whose names start with a dot or
    an underscore are skipped, so they can be used to stage uploads.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: str,
        keywords: Sequence[str] = TEMPLATE_KEYWORDS,
    ) -> None:
        self.spark, self.keywords = spark, keywords
        self._files = FileSystem(spark, folder)
        self._files.require_outside(archive, folder)
        self.folder = self._files.qualified(folder)
        self.archive = archive

    def open_templates(self) -> DataFrame:
        """Parse all template files with :func:`open_workbooks`, raising if there are none."""
        scan_df = self._scan()
        with default_settings(self.spark, _SMALL_FILE_SETTINGS):
            parsed_df = materialise(open_workbooks(self._templates(scan_df), "content"))
        # Spark lists zero-byte files but omits them from the scan.
        empty_files_df = (
            self._listed(scan_df)
            .join(file_reports(parsed_df), "file", "left_anti")
            .withColumns(
                {"status": F.lit(UNREADABLE), "cause": F.lit("the file is empty")}
            )
        )
        templates_df = parsed_df.unionByName(empty_files_df, allowMissingColumns=True)
        if parsed_df.isEmpty() and empty_files_df.isEmpty():
            keywords_text = " and ".join(map(repr, self.keywords))
            raise FileNotFoundError(
                f"no file in {self.folder} has {keywords_text} in its name"
            )
        return templates_df

    def put_away(self, files_df: DataFrame, label: str) -> None:
        """Move the given files to ``<archive>/<label>/``, skipping missing or modified ones."""
        unchanged_df = self._templates(self._scan()).join(
            files_df, _FILE_IDENTITY, "left_semi"
        )
        with default_settings(self.spark, _SMALL_FILE_SETTINGS):
            pending_df = materialise(unchanged_df.select("file"))
        if pending_df.count() > _FILE_COUNT_THRESHOLD:
            pending_df = self._move_in_tasks(pending_df, label)
        names = (row.file for row in pending_df.hint("rebalance").toLocalIterator())

        def archive_file(name: str) -> None:
            target = posixpath.join(self.archive, label, name)
            self._files.move(posixpath.join(self.folder, name), target)

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            while batch := list(islice(names, _MAX_QUEUED_MOVES)):
                list(pool.map(archive_file, batch))

    def _move_in_tasks(self, files_df: DataFrame, label: str) -> DataFrame:
        """Move files on the executors and return any that only Spark's file system can access."""
        folder = self.folder
        archive = self._files.qualified(posixpath.join(self.archive, label))

        def move_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not is_reachable(folder):
                yield from batches
                return
            for batch in batches:
                for name in batch["file"].to_pylist():
                    move_file(
                        posixpath.join(folder, name), posixpath.join(archive, name)
                    )

        repartitioned_df = files_df.repartition(
            self.spark.sparkContext.defaultParallelism, "file"
        )
        return materialise(repartitioned_df.mapInArrow(move_files, files_df.schema))

    def _scan(self) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(escape_glob(self.folder))

    def _templates(self, scan_df: DataFrame) -> DataFrame:
        if hidden_files := list(self._files.hidden_files(self.folder)):
            scan_df = scan_df.unionByName(self._scan_hidden(hidden_files))
        return self._named_as_template(
            scan_df.select(
                F.substr("path", F.lit(len(self.folder) + 2)).alias("file"),
                F.col("modificationTime").alias("modified_at"),
                F.col("length").alias("size_bytes"),
                "content",
            )
        )

    def _scan_hidden(self, files: list[tuple[str, int, int]]) -> DataFrame:
        """Read files prefixed with a dot or underscore, which Spark skips even if given by path."""

        def read_bytes(path: str) -> bytes:
            with open_file(path) as stream:
                return stream.read()

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, path in enumerate(batch["path"].to_pylist()):
                    yield batch.slice(i, 1).append_column(
                        "content", pa.array([read_bytes(path)])
                    )

        files_df = (
            self.spark.createDataFrame(
                files, "path string, modificationTime long, length long"
            )
            .withColumn("modificationTime", F.timestamp_millis("modificationTime"))
            .filter(is_template_name(F.substring_index("path", "/", -1), self.keywords))
        )
        return files_df.mapInArrow(
            read_files, f"{files_df.schema.toDDL()}, content binary"
        )

    def _listed(self, scan_df: DataFrame) -> DataFrame:
        root = urlsplit(self.folder, allow_fragments=False).path.rstrip("/")
        relative_path = F.substr("path", F.lit(len(root) + 2)).alias("file")
        return self._named_as_template(get_listed_paths(scan_df).select(relative_path))

    def _named_as_template(self, files_df: DataFrame) -> DataFrame:
        return files_df.filter(
            is_template_name(F.substring_index("file", "/", -1), self.keywords)
        )
