"""Deduplicate redelivered rows, even when copies of one row dominate the input."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp


def deduplicate_by_id(
    df: DataFrame, id_col: str, state_ttl: str | None = None
) -> DataFrame:
    """Keep one row per value of the non-null, numeric ``id_col``.

    In batch mode, Spark deduplicates map-side before the shuffle. In streaming mode it would send every
    duplicate to the task that holds the ID's state, so each Arrow batch is deduplicated here first.

    Streaming state is kept indefinitely unless ``state_ttl`` is an interval such as ``"30 days"``.
    The TTL runs from the processing time at which the ID was first read, so no row is dropped as late.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    reduced_df = df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    if state_ttl is None or not df.isStreaming:
        return reduced_df.dropDuplicates([id_col])
    watermarked_df = reduced_df.withColumn(
        "_read_at", current_timestamp()
    ).withWatermark("_read_at", state_ttl)
    return watermarked_df.dropDuplicatesWithinWatermark([id_col]).drop("_read_at")
