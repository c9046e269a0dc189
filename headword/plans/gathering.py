"""Run several aggregations that share a key with one shuffle, without sending a hot key to a single task."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from headword.plans.blocks import MAX_TASKS, block_count
from headword.plans.joins import ROW_BYTES
from headword.plans.lineage import pin, release_checkpoints
from headword.plans.settings import get_shuffle_partitions

# Input size per task. Smaller tasks are not worth the overhead, and aggregation needs many times the text's memory.
MIN_TASK_BYTES = 250_000
MAX_TASK_BYTES = 3_000_000


def _task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return the session's shuffle partition count, adjusted to avoid nearly empty or oversized partitions."""
    n_partitions = get_shuffle_partitions(spark)
    preferred_tasks = min(block_count(spark, n_bytes, MIN_TASK_BYTES), n_partitions)
    # Each task holds the state of two aggregations, so up to twice the configured partitions may be needed.
    required_tasks = min(
        block_count(spark, n_bytes, MAX_TASK_BYTES), max(MAX_TASKS, 2 * n_partitions)
    )
    return max(preferred_tasks, required_tasks)


def _null_safe_isin(key: Column, values: Collection[object]) -> Column:
    """Like ``isin``, but treat null as a regular value."""
    is_listed = key.isin([value for value in values if value is not None])
    return (
        (is_listed | key.isNull()) if None in values else (is_listed & key.isNotNull())
    )


def apply_colocated(
    transform: Callable[..., DataFrame], df: DataFrame, key: str, text_col: str
) -> DataFrame:
    """Return the result of ``transform(df)``, where ``transform`` processes each ``key`` group independently.

    Small groups gain little from map-side aggregation. They are passed with ``n_tasks``, so that
    ``transform`` can colocate each group in one of that many tasks and aggregate it there. Groups larger
    than half a task's input, measured by ``text_col``, are passed without ``n_tasks`` and must stay
    distributed. There are fewer than two such groups per task, regardless of table size.
    """
    row_bytes = coalesce(octet_length(text_col), lit(0)) + ROW_BYTES
    sizes_df = pin(df.groupBy(key).agg(F.sum(row_bytes).alias("_bytes")))
    n_bytes = sizes_df.agg(F.sum("_bytes")).first()[0] or 0
    n_tasks = _task_count(df.sparkSession, n_bytes)
    bytes_per_task = max(n_bytes / n_tasks, MIN_TASK_BYTES)
    hot_key_bytes = dict(sizes_df.filter(col("_bytes") > bytes_per_task / 2).collect())
    release_checkpoints(sizes_df)

    if sum(hot_key_bytes.values()) == n_bytes:
        return transform(df)
    is_hot = _null_safe_isin(col(key), hot_key_bytes)
    colocated_df = transform(df.filter(~is_hot), n_tasks=n_tasks)
    return (
        colocated_df.unionByName(transform(df.filter(is_hot)))
        if hot_key_bytes
        else colocated_df
    )
