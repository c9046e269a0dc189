"""Rank and number rows within groups that may be far too large for a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    to_json,
)

from headword.plans.lineage import pin

FAN_IN_BUCKETS = 256


def fan_in_bucket() -> Column:
    """Return an extra grouping key for partial aggregation, so that no task fetches from every upstream task."""
    return spark_partition_id() % FAN_IN_BUCKETS


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order`` for each key; hot keys are reduced before the shuffle."""
    value_cols = [name for name in df.columns if name not in key]
    max_rows_df = df.groupBy(*key).agg(
        max_by(struct(*value_cols), struct(*order)).alias("_winner")
    )
    return max_rows_df.select(*key, "_winner.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows of each group and add their 1-based rank as ``place``.

    The top rows are selected per fan-in bucket first, so a group's final task ranks only those candidates.
    """

    def take_top_n(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        ranked_df = input_df.withColumn(
            "place", row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return ranked_df.filter(col("place") <= limit)

    candidates_df = take_top_n(
        df.withColumn("_lane", fan_in_bucket()), [*group, "_lane"]
    ).drop("_lane", "place")
    return take_top_n(candidates_df, group).withColumn(
        "place", col("place").cast("long")
    )


def _running_totals(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Yield the exclusive prefix sum of the weights for each key in a sorted partition."""
    last_key, carry = None, 0
    for keys, weights in (batch for batch in batches if len(batch[0])):
        prefix_sums = np.cumsum(weights.to_numpy()) - weights.to_numpy() + carry
        is_new_key = np.append(
            keys[0] != last_key,
            pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False),
        )
        totals = prefix_sums - np.maximum.accumulate(prefix_sums * is_new_key)
        last_key = keys[-1]
        carry = totals[-1] + weights[-1].as_py()
        yield pa.array(totals)


def add_group_offsets(
    df: DataFrame,
    group: Sequence[str],
    order: Column | str,
    output_col: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Add each row's zero-based offset in its group: the total ``weight`` of the rows before it by ``order``.

    ``order`` must be unique within a group. A window would sort a whole group in one task. Instead, the
    rows are shuffled once into even, sorted range partitions that ignore group boundaries, and numbered locally.
    Only a partition's first group can start in an earlier partition, so one offset per partition is broadcast.
    """
    key = to_json(struct(lit(0), *group))
    weight = lit(weight).cast("long")
    sorted_df = df.repartitionByRange(*group, order).sortWithinPartitions(*group, order)
    local_offset = arrow_udf(_running_totals, "long").asNondeterministic()(key, weight)
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    numbered_df = pin(
        sorted_df.withColumn("_within", local_offset).withColumns(position_cols)
    )

    bounds_df = numbered_df.groupBy("_slice").agg(
        min_by(key, "_place"),
        max_by(key, "_place"),
        max_by(col("_within") + weight, "_place"),
    )
    offset_rows, prev_key, carry = [], None, 0
    for partition_id, first_key, last_key, last_key_weight in sorted(
        bounds_df.collect()
    ):
        if first_key == prev_key:
            offset_rows.append(
                {"_slice": partition_id, "_key": first_key, "_offset": carry}
            )
        prev_key, carry = last_key, last_key_weight + (
            carry if last_key == prev_key else 0
        )
    schema = pa.schema(
        {"_slice": pa.int32(), "_key": pa.string(), "_offset": pa.int64()}
    )
    offsets_df = df.sparkSession.createDataFrame(
        pa.Table.from_pylist(offset_rows, schema)
    )
    joined_df = numbered_df.withColumn("_key", key).join(
        broadcast(offsets_df), ["_slice", "_key"], "left"
    )
    return joined_df.select(
        *df.columns, (col("_within") + coalesce("_offset", lit(0))).alias(output_col)
    )
