"""Versioned Parquet tables with atomic multi-table commits.

A load deletes rows, inserts rows and records its rejects. Plain Parquet directories cannot apply
all three atomically, so the store writes new rows to new directories and then publishes one small
manifest listing each table's directories. A job that fails before publishing has no visible effect.

    <root>/data/<table>-<id>/       immutable Parquet parts
    <root>/versions/00000007.json   manifest: each table's parts, and job metadata (notes)

Old versions remain readable; cleanup is left to the storage system's retention policy.
"""

import json
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanbook.runtime import run_concurrently
from spanbook.schemas import require_headers
from spanbook.sources.files import FileSystem, escape_glob

# Once a table has this many parts, the next upsert compacts all of them except the first.
MAX_UPSERT_PARTS = 16


class Replace:
    """Replace all but the table's first ``keep`` parts with ``parts``, written concurrently."""

    def __init__(self, *parts: DataFrame, keep: int = 0) -> None:
        self.parts, self.keep = parts, keep


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert ``rows``, replacing all existing rows with a matching key.

    Only the given rows are written; reads take each key from its latest part (merge-on-read).
    """

    rows: DataFrame
    key: Sequence[str]


Change = Replace | Append | Upsert


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this store was opened, so this commit was not applied."""


class TableStore:
    """A snapshot of the tables under ``root`` at ``version``, by default the latest when opened."""

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)
        self.version = self._latest_version() if version is None else version
        self._manifest: dict[str, Any] = {"tables": {}, "notes": {}}
        if self.version:
            self._manifest = json.loads(
                self._files.read_text(self._manifest_path(self.version))
            )

    def __contains__(self, name: str) -> bool:
        return name in self._manifest["tables"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Job metadata committed with the data, such as the ID of the last applied batch."""
        return self._manifest["notes"]

    def read(self, name: str) -> DataFrame:
        """Read the table at this store's version. Later commits do not affect the result."""
        table = self._table(name)
        if table["key"]:
            return _merge_latest_by_key(self.parts(name), table["key"])
        return self._scan(table, *table["parts"])

    def parts(self, name: str) -> list[DataFrame]:
        """Return one DataFrame per table part, in the order the parts were added."""
        table = self._table(name)
        return [self._scan(table, part) for part in table["parts"]]

    def adopt(
        self, name: str, path: str, schema: str, added: Sequence[str] = ()
    ) -> None:
        """Create a table as a shallow clone of the Parquet data at ``path``.

        No rows are copied and ``path`` is never modified: changes go to new parts in the store.
        The source must have every column in ``schema`` except ``added``, which are read as null.
        """
        if name in self:
            raise FileExistsError(
                f"the store at {self.root} already has a table {name!r}"
            )
        table_schema = StructType.fromDDL(schema)
        required_columns = [
            column for column in table_schema.names if column not in added
        ]
        require_headers(
            self.spark.read.parquet(escape_glob(path)).columns, required_columns, path
        )
        self._publish(
            {name: _manifest_entry(table_schema, [self._files.qualified(path)])}, {}
        )

    def commit(
        self, changes: Mapping[str, Change], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically apply ``changes``, keyed by table name, and record ``notes``."""
        writes = [
            partial(self._prepare, name, change) for name, change in changes.items()
        ]
        self._publish(
            dict(zip(changes, run_concurrently(self.spark, *writes))), notes or {}
        )

    def compact(self, name: str) -> None:
        """Compact a table built from many small appends into one part of evenly sized files."""
        self.commit({name: Replace(self.read(name).hint("rebalance"))})

    def _table(self, name: str) -> dict[str, Any]:
        if name not in self:
            raise FileNotFoundError(f"the store at {self.root} has no table {name!r}")
        return self._manifest["tables"][name]

    def _scan(self, table: Mapping[str, Any], *parts: str) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table["schema"]))
        return reader.parquet(*[escape_glob(self._folder(part)) for part in parts])

    def _folder(self, part: str) -> str:
        """Resolve a part's path. Managed parts are relative to the root so the store can move."""
        return posixpath.join(self.root, part) if part.startswith("data/") else part

    def _prepare(self, name: str, change: Change) -> dict[str, Any]:
        """Write a change's rows and return the table's entry in the next manifest."""
        existing = self._manifest["tables"][name]["parts"] if name in self else []
        match change:
            case Replace(parts=parts, keep=keep):
                retained, new_dfs, key = existing[:keep], parts, ()
            case Append(rows):
                retained, new_dfs, key = existing, [rows], ()
            case Upsert(rows, key) if len(existing) < MAX_UPSERT_PARTS:
                retained, new_dfs = existing, [rows]
            case Upsert(rows, key):
                retained, new_dfs = existing[:1], [
                    _merge_latest_by_key([*self.parts(name)[1:], rows], key)
                ]
        written = run_concurrently(
            self.spark, *[partial(self._write, name, df) for df in new_dfs]
        )
        return _manifest_entry(new_dfs[0].schema, retained + written, key)

    def _write(self, name: str, rows: DataFrame) -> str:
        part = f"data/{name}-{uuid.uuid4().hex}"
        rows.write.parquet(self._folder(part))
        return part

    def _publish(self, tables: Mapping[str, Any], notes: Mapping[str, Any]) -> None:
        manifest = {
            "tables": {**self._manifest["tables"], **tables},
            "notes": {**self.notes, **notes},
        }
        try:
            self._files.publish_text(
                self._manifest_path(self.version + 1), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} has moved on from version {self.version}; run the job again"
            ) from error
        self._manifest = manifest
        self.version += 1

    def _manifest_path(self, version: int) -> str:
        return posixpath.join(self.root, "versions", f"{version:08d}.json")

    def _latest_version(self) -> int:
        file_names = self._files.names(posixpath.join(self.root, "versions"))
        manifests = [name for name in file_names if name.endswith(".json")]
        return max((int(name.removesuffix(".json")) for name in manifests), default=0)


def _manifest_entry(
    schema: StructType, parts: list[str], key: Sequence[str] = ()
) -> dict[str, Any]:
    return {"schema": schema.jsonValue(), "parts": parts, "key": list(key)}


def _merge_latest_by_key(parts: list[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest part that contains that key."""
    if len(parts) == 1:
        return parts[0]
    indexed_parts = [
        part.withColumn("_part", F.lit(index)) for index, part in enumerate(parts)
    ]
    return (
        reduce(DataFrame.unionByName, indexed_parts)
        .withColumn("_newest", F.max("_part").over(Window.partitionBy(*key)))
        .filter(F.col("_part") == F.col("_newest"))
        .drop("_part", "_newest")
    )
