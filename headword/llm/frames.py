"""Configuration, partitioning and column helpers for DataFrames with one full document per row."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct

from headword.plans.settings import (
    BROADCAST_LIMIT_SETTING,
    preferring,
    get_shuffle_partitions,
)

MEGABYTE = 1 << 20
LOW_MEMORY_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * MEGABYTE),
    "spark.sql.parquet.compression.codec": "zstd",
    BROADCAST_LIMIT_SETTING: str(32 * MEGABYTE),
}
# Spark tracks a shuffle block for every pair of map and reduce tasks, so the task count must stay bounded as data grows.
MAX_TASKS = 8192


def low_memory_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits batch and broadcast sizes and cleans up shuffle files after each job.

    Settings already configured on the session are not overridden.
    """
    return preferring(spark, LOW_MEMORY_SETTINGS)


def compute_num_partitions(spark: SparkSession, total: float, per_part: float) -> int:
    """Return the number of partitions needed to hold ``total`` with at most ``per_part`` in each.

    The result is never lower than the session's shuffle partition count.
    """
    return max(get_shuffle_partitions(spark), math.ceil(total / per_part))


def compute_num_tasks(spark: SparkSession, n_parts: int) -> int:
    """Return ``n_parts``, capped at the larger of :data:`MAX_TASKS` and the session's shuffle partition count.

    Above the cap, each task processes several logical partitions sequentially.
    """
    return min(n_parts, max(MAX_TASKS, get_shuffle_partitions(spark)))


def group_by_partition(
    rows: DataFrame, partition_id_col: str, n_parts: int
) -> GroupedData:
    """Group rows by logical partition id, distributing the partitions evenly across tasks."""
    return rows.repartitionById(
        compute_num_tasks(rows.sparkSession, n_parts), partition_id_col
    ).groupBy(partition_id_col)


def count_text_bytes(df: DataFrame, text_col: str) -> int:
    """Return the total size of ``text_col`` in UTF-8 bytes."""
    return df.agg(F.sum(octet_length(text_col))).first()[0] or 0


def set_aside(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack the input columns into the ``given`` struct so that their names cannot collide with ``temp_cols``."""
    return df.select(
        struct("*").alias("given"),
        *[col.alias(name) for name, col in temp_cols.items()],
    )


def restore_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the struct built by :func:`set_aside` and append ``result_cols``, replacing columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["given"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[F.col("given")[name].alias(name) for name in passthrough_cols],
        *[col.alias(name) for name, col in result_cols.items()],
    )
