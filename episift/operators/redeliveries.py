"""Deduplication of records that a feed delivers more than once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(df: DataFrame, row_id: str = "admission_id") -> DataFrame:
    """Return one row per ``row_id``, assuming rows with the same ID are identical. Streams keep seen IDs in state."""
    if not df.isStreaming:
        # distinct() lets Spark use a hash aggregate, whereas picking one row per ID would require a sort.
        return df.distinct()

    # Streaming deduplication shuffles every duplicate to the task that owns its ID, so deduplicate map-side first.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch[row_id].to_numpy(zero_copy_only=False), return_index=True
                )[1]
            )

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([row_id])
