"""An optimiser barrier that prevents expensive columns from being recomputed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, with predicate pushdown blocked for ``columns``.

    Spark pushes a filter below a projection by inlining the projected expression, so a column
    parsed from text would be parsed again for every downstream filter and join. Filters on a
    generator's output are never pushed down, even if the generator emits a single row.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        df.columns
    )
