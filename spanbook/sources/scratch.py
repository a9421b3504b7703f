"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from spanbook.runtime import default_settings, is_local
from spanbook.sources.files import FileSystem, escape_glob

_LOW_FOOTPRINT_SETTINGS = {
    # Delete shuffle files once their query has written its result instead of at the next GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches sent to Python have several off-heap copies and can reach 64 MB by default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spanbook-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path in the shared folder for a run with no explicit target."""
    return posixpath.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared folder.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    parent = shared_folder(spark)
    folder = _scope.get() or FileSystem(spark, parent).temporary_folder(parent)
    return posixpath.join(folder, uuid.uuid4().hex)


def materialise(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``rows`` once and return the result with its lineage truncated.

    The data is written to the shared folder, so it survives executor loss, and is retained until
    the application or the enclosing :func:`scratch_scope` exits. Parquet is used instead of
    ``checkpoint()`` so that downstream steps get column pruning, predicate pushdown and accurate
    size statistics for join planning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialised in this context on exit, so streaming jobs do not fill the disk."""
    parent = shared_folder(spark)
    with FileSystem(spark, parent).short_lived_folder(parent) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialise_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_df`` with reduced disk and memory usage.

    Intended for steps with large rows. Intermediate data materialised by ``build_df`` is deleted.
    """
    path = scratch_path(spark)
    with default_settings(spark, _LOW_FOOTPRINT_SETTINGS), scratch_scope(spark):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
