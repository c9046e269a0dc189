"""Shuffle a corpus into shards in two passes, using only built-in Spark functions.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. Concatenating the buckets gives a
uniformly random permutation of the corpus, which is split into shards of equal length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_distinct,
    expr,
    first,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    reverse,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from headword.llm.frames import (
    MEGABYTE,
    restore_columns,
    compute_num_partitions,
    compute_num_tasks,
    low_memory_settings,
    set_aside,
)
from headword.plans.joins import lookup_join
from headword.plans.lineage import pin

TASK_BYTES = 64 * MEGABYTE


def fisher_yates(length: Column, seed: Column) -> Column:
    """Return a uniformly random permutation of ``range(length)``. ``length`` must be at least 1."""

    def shuffle_step(permutation: Column, i: Column) -> Column:
        def swap_with(j: Column) -> Column:
            return transform(
                permutation,
                lambda item, index: when(index == i, permutation[j])
                .when(index == j, permutation[i])
                .otherwise(item),
            )

        # The single-element array makes Spark compute the random index once per step, not once per item.
        return transform(array(pmod(xxhash64(seed, i), i + 1).cast("int")), swap_with)[
            0
        ]

    indices = sequence(lit(0), length.cast("int") - 1)
    return aggregate(reverse(indices), indices, shuffle_step)


def _compute_bucket_offsets(bucketed_df: DataFrame, n_buckets: int) -> DataFrame:
    """Return ``(bucket, n_rows, start)`` rows, using a two-level prefix sum so that no task processes every bucket."""
    stripe = floor(col("bucket") / math.isqrt(n_buckets))
    bucket_counts = (
        bucketed_df.groupBy("bucket")
        .agg(count("*").alias("n_rows"))
        .withColumn("stripe", stripe)
    )
    stripe_totals = bucket_counts.groupBy("stripe").agg(F.sum("n_rows").alias("total"))
    stripe_offsets = stripe_totals.select(
        "stripe",
        (F.sum("total").over(Window.orderBy("stripe")) - col("total")).alias("before"),
    )
    offset_in_stripe = F.sum("n_rows").over(
        Window.partitionBy("stripe").orderBy("bucket")
    ) - col("n_rows")
    return bucket_counts.join(stripe_offsets, "stripe").select(
        "bucket", "n_rows", (col("before") + offset_in_stripe).alias("start")
    )


def shuffle_into_shards(
    records: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    bucket_bytes: int = 32 * MEGABYTE,
    bucket_rows: int = 512,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a record's contiguous index in its shard. Shard row counts differ by at most one.

    On average a bucket holds at most ``bucket_bytes`` of text and ``bucket_rows`` records. Spark
    arrays are immutable, so each swap takes time proportional to ``bucket_rows``.

    The order depends only on ``seed`` and ``key``, so duplicate texts are shuffled like any others.
    All rows and columns are preserved, including null, empty and long values. If there are duplicate
    keys, the rows are first materialized with unique surrogate ids; the order then also depends on
    the input partitioning. With fewer rows than shards, the trailing shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = records.sparkSession
    keyed_df = set_aside(records, identity=struct(*key), n_bytes=octet_length(text_col))
    with low_memory_settings(spark):
        [(n_rows, n_keys, n_bytes)] = keyed_df.agg(
            count("*"), count_distinct("identity"), F.sum("n_bytes")
        ).collect()
        if n_keys < n_rows:
            keyed_df = pin(
                keyed_df.withColumn("identity", monotonically_increasing_id())
            )
        n_buckets = max(
            1, math.ceil(n_rows / bucket_rows), math.ceil((n_bytes or 0) / bucket_bytes)
        )
        bucketed_df = keyed_df.withColumn(
            "bucket", pmod(xxhash64(lit(seed), "identity"), lit(n_buckets))
        )
        with_offsets_df = lookup_join(
            bucketed_df,
            pin(_compute_bucket_offsets(bucketed_df, n_buckets)),
            ["bucket"],
        )

    # Range partitioning gives each task adjacent buckets, so it writes a contiguous range of one or two shards.
    partitioned_df = with_offsets_df.repartitionByRange(
        compute_num_tasks(
            spark, compute_num_partitions(spark, n_bytes or 0, TASK_BYTES)
        ),
        "bucket",
    )
    bucket_window = (
        Window.partitionBy("bucket")
        .orderBy("identity")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    indexed_df = partitioned_df.withColumn(
        "place", row_number().over(bucket_window) - 1
    )
    first_row_permutation = when(
        col("place") == 0, fisher_yates(col("n_rows"), xxhash64("bucket", lit(seed)))
    )
    position = (
        col("start") + first(first_row_permutation).over(bucket_window)[col("place")]
    )

    shard_size, remainder = divmod(n_rows, n_shards)
    shard = expr(
        f"greatest(position div {shard_size + 1}, (position - {remainder}) div {max(shard_size, 1)})"
    )
    sharded_df = indexed_df.withColumn("position", position).withColumn("shard", shard)
    slot = col("position") - col("shard") * shard_size - least("shard", lit(remainder))
    return restore_columns(sharded_df, shard=col("shard").cast("int"), slot=slot)


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new directory and read it back.

    Each shard gets its own partition directory. Reading its files in name order yields the records in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
