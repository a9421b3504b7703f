"""Read and write tables registered in a Spark catalog."""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanbook.operators.skew import find_hot_keys, salted_join
from spanbook.schemas import require_headers
from spanbook.sources.files import escape_glob

_FILE_FORMATS = ("parquet", "orc")
_VERSION_SUFFIX = re.compile(r"(-[0-9a-f]{32})?/*$")


class UnsupportedTableError(ValueError):
    """Raised when a table's rows cannot be replaced atomically."""


def map_columns_to_schema(
    df: DataFrame, schema_ddl: str, column_mapping: Mapping[str, str], source: str
) -> dict[str, Column]:
    """Return expressions that rename and cast the columns of ``df`` to match ``schema_ddl``.

    ``column_mapping`` maps schema column names to source column names. A missing column raises
    :class:`MissingHeaderError` instead of being filled with nulls.
    """
    schema = StructType.fromDDL(schema_ddl)
    source_names = [column_mapping.get(name, name) for name in schema.names]
    require_headers(df.columns, source_names, source)
    return {
        field.name: df[f"`{name}`"].cast(field.dataType).alias(field.name)
        for field, name in zip(schema, source_names)
    }


class CatalogTable:
    """The catalog table ``name`` (e.g. ``catalog.database.table``), projected onto ``schema``.

    ``columns`` maps schema column names to table column names where they differ. Construction fails
    fast on a missing table or column. Writes preserve the table's names, types and extra columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: str,
        columns: Mapping[str, str] | None = None,
    ) -> None:
        self.spark, self.name = spark, name
        self._layout = schema
        self._columns = dict(columns or {})
        self.read()

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        table_df, mapped_cols = self._scan()
        return table_df.select(*mapped_cols.values())

    def append(self, df: DataFrame) -> None:
        """Append rows without rewriting existing data."""
        self._as_stored(df).write.insertInto(self.name)

    def delete_and_insert(
        self, keys_df: DataFrame, insert_df: DataFrame
    ) -> tuple[int, int]:
        """Atomically delete the rows matching ``keys_df`` and insert ``insert_df``.

        Overwriting a file-based table truncates it first, so the new data is written to a sibling
        location and the catalog is then pointed at it. The old files are retained. Returns the
        deleted and inserted row counts.
        """
        file_format, location = self._storage()
        location = _VERSION_SUFFIX.sub(f"-{uuid.uuid4().hex}", location, count=1)
        merged_df = self._without(keys_df).unionByName(self._as_stored(insert_df))
        merged_df.write.format(file_format).save(location)

        written_df = self.spark.read.load(
            escape_glob(location), file_format, merged_df.schema
        )
        inserted_count = insert_df.count()
        deleted_count = self.read().count() + inserted_count - written_df.count()
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self._execute(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{escaped_location}'"
        )
        return deleted_count, inserted_count

    def _scan(self) -> tuple[DataFrame, dict[str, Column]]:
        table_df = self.spark.table(self.name)
        return table_df, map_columns_to_schema(
            table_df, self._layout, self._columns, self.name
        )

    def _without(self, keys_df: DataFrame) -> DataFrame:
        df, cols = self._scan()
        keyed_df = df.select(
            F.struct("*").alias("row"), *(cols[name] for name in keys_df.columns)
        )
        hot_keys = find_hot_keys(keyed_df, keys_df.columns)
        return salted_join(
            keyed_df, keys_df, keys_df.columns, "left_anti", hot_keys
        ).select("row.*")

    def _as_stored(self, df: DataFrame) -> DataFrame:
        cols = {self._columns.get(name, name).lower(): df[name] for name in df.columns}
        schema = self.spark.table(self.name).schema
        return df.select(
            [
                cols.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema
            ]
        )

    def _storage(self) -> tuple[str, str]:
        metadata = {
            row[0]: row[1]
            for row in self._execute("DESCRIBE EXTENDED IDENTIFIER(:name)")
        }
        file_format = metadata.get("Provider", "").lower()
        is_partitioned_or_bucketed = (
            "# Partition Information" in metadata or "Num Buckets" in metadata
        )
        if file_format not in _FILE_FORMATS or is_partitioned_or_bucketed:
            raise UnsupportedTableError(
                f"{self.name} is not a Parquet or ORC table without partitions and buckets"
            )
        return file_format, metadata["Location"]

    def _execute(self, statement: str) -> Sequence[Sequence[str]]:
        return self.spark.sql(statement, {"name": self.name}).collect()
