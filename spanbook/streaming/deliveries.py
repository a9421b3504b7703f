"""Deduplication for streams with at-least-once delivery."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate ``stream`` by ``id_column``, no matter how often or how late duplicates arrive.

    Seen IDs are kept in Spark's state store. Streaming ``dropDuplicates`` shuffles all copies of an
    ID to one task with no map-side combine, so each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
