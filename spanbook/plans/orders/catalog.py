"""Lookup tables for the fruits offered on the order form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanbook.functions.text import collapse_whitespace
from spanbook.sources.landed import read_table

MAX_SMALL_CATALOG_BYTES = 1 << 20


class Catalog:
    """Lookup views of ``options``, deduplicated by name to prevent join fan-out.

    The catalog size is computed once. Up to ``max_small_bytes``, its views are broadcast; a larger
    catalog uses shuffle joins, where adaptive query execution handles skew from popular fruits.
    Name matching is exact, including case and whitespace.
    """

    def __init__(
        self, options: DataFrame, max_small_bytes: int = MAX_SMALL_CATALOG_BYTES
    ) -> None:
        self.options = options.dropna(subset="fruit_name")
        row_size = F.octet_length(F.concat_ws(" ", "fruit_name", "search_on"))
        self.is_small = (
            self.options.agg(F.sum(row_size)).first()[0] or 0
        ) <= max_small_bytes

    def names(self) -> DataFrame:
        """Return the distinct ``fruit_name`` values."""
        return self._lookup(self.options.select("fruit_name").distinct())

    def search_terms(self) -> DataFrame:
        """Return each ``fruit_name`` with the ``search_on`` of its first option, even if null."""
        first_term = F.min_by("search_on", "option_id").alias("search_on")
        return self._lookup(self.options.groupBy("fruit_name").agg(first_term))

    def phrases(self) -> DataFrame:
        """Return distinct non-empty names, with whitespace collapsed to match ingredient text."""
        phrases = self.options.select(
            collapse_whitespace("fruit_name").alias("fruit_name")
        )
        return self._lookup(phrases.filter(F.col("fruit_name") != "").distinct())

    def _lookup(self, view: DataFrame) -> DataFrame:
        return F.broadcast(view) if self.is_small else view


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Load the catalog from the landed ``fruit_options`` table."""
    return Catalog(read_table(spark, data_dir, "fruit_options"))
