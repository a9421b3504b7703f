"""File utilities for any file system that Spark is configured to access."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def escape_glob(path: str) -> str:
    """Escape a path so that Spark readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_listed_paths(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``scan_df``, without scheme and host.

    The DataFrame is built in the JVM, as fetching the listing into Python costs one call per file.
    """
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(scan_df._jdf.inputFiles()).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    path = F.regexp_replace("value", "^[^/]*(//[^/]*)?", "")
    # A plus sign is literal in a path, so escape it or url_decode would turn it into a space.
    return uris_df.select(
        F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))).alias("path")
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``. Never overwrites existing files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def require_outside(self, archive: str, watched_folder: str) -> None:
        """Raise if the archive is inside the watched folder, as its files would be re-ingested."""
        if f"{self.qualified(archive)}/".startswith(
            f"{self.qualified(watched_folder)}/"
        ):
            raise ValueError(f"the archive {archive} lies inside {watched_folder}")

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._hadoop.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def hidden_files(self, folder: str) -> Iterator[tuple[str, int, int]]:
        """Yield the path, modification time (ms) and size of each hidden file that Spark skips."""
        dir_pattern = escape_glob(folder)
        while self._hadoop.globStatus(self._path(f"{dir_pattern}/*")):
            for entry in self._hadoop.globStatus(self._path(f"{dir_pattern}/[._]*")):
                if entry.isFile():
                    yield entry.getPath().toString(), entry.getModificationTime(), entry.getLen()
            dir_pattern += "/[^._]*"

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if ``target`` already exists."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def temporary_folder(self, parent: str) -> str:
        """Create a uniquely named folder in ``parent`` that is deleted on application exit."""
        folder = self._path(parent, f"scratch-{uuid.uuid4().hex}")
        self._hadoop.mkdirs(folder)
        self._hadoop.deleteOnExit(folder)
        return folder.toString()

    @contextmanager
    def short_lived_folder(self, parent: str) -> Iterator[str]:
        """Create a :meth:`temporary_folder` that is deleted as soon as the context exits."""
        folder = self.temporary_folder(parent)
        try:
            yield folder
        finally:
            self._hadoop.delete(self._path(folder), True)
            self._hadoop.cancelDeleteOnExit(self._path(folder))
