"""Streaming deduplication."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each id. Rows with the same id must be exact duplicates.

    Unlike in batch mode, Spark shuffles all duplicates in a stream before dropping any. Deduplicating
    each Arrow batch before the shuffle prevents a retry storm from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )
