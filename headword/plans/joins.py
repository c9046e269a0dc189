"""Join a large, skewed table to a lookup table.

Word frequencies are heavily skewed, so a plain join on a word sends a large part of the corpus to
one task. The lookup table is broadcast if its measured size allows; otherwise hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from headword.plans.lineage import cached
from headword.plans.settings import get_broadcast_limit, get_shuffle_partitions

# Hash table overhead per row and per value, excluding string contents.
ROW_BYTES = 48
SLOT_BYTES = 8
# With the 1,000 most frequent keys salted, no other key accounts for more than about 0.1% of the rows.
HOT_KEYS = 1000
HOT_KEY_SAMPLE_FRACTION = 0.02
# A stream cannot be sampled in advance, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 16

JoinFn = Callable[[DataFrame], DataFrame]


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        n_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        zero = lit(0).cast("long")
        n_bytes = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        n_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    else:
        return lit(SLOT_BYTES)
    return coalesce(n_bytes.cast("long"), lit(0)) + SLOT_BYTES


def compute_table_stats(df: DataFrame, **aggregates: Column) -> Row:
    """Aggregate ``df`` to a single row, whose ``small`` field indicates whether ``df`` can be broadcast."""
    row_bytes = sum(
        (_estimate_value_bytes(df[field.name], field.dataType) for field in df.schema),
        lit(ROW_BYTES),
    )
    is_small = coalesce(F.sum(row_bytes), lit(0)) < get_broadcast_limit(df.sparkSession)
    [row] = df.agg(
        is_small.alias("small"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    ).collect()
    return row


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether its size is below the broadcast limit."""
    return compute_table_stats(df).small


def _compute_salt_counts(
    rows: DataFrame, keys: Sequence[str], counts: DataFrame | None = None
) -> Column:
    """Return the number of salt buckets per key. Sampling affects only partitioning, never the join result."""
    key_hash = xxhash64(*keys)
    if counts is None:
        counts = rows.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    hot_keys_df = counts.filter(col("count") > 1).orderBy(desc("count")).limit(HOT_KEYS)
    is_hot = key_hash.isin(
        [value for (value,) in hot_keys_df.select(key_hash).collect()]
    )
    return when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)


def _add_salt(rows: DataFrame, n_salts: Column) -> DataFrame:
    """Salt by source partition ID, which spreads even identical rows and is stable across task retries."""
    return rows.withColumn("_salt", spark_partition_id() % n_salts)


def _replicate_per_salt(lookup_df: DataFrame, n_salts: Column) -> DataFrame:
    return lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    small: bool | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have few rows per join key and matching key types.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``small`` if
    :func:`fits_broadcast` was already called on the lookup table, or on a table that bounds its size.
    Otherwise it is called here, so checkpoint a lookup table that is expensive to compute. If the row
    ``count`` per key is known, pass it as ``counts`` to skip sampling for hot keys.
    """
    if fits_broadcast(lookup_df) if small is None else small:
        return rows.join(broadcast(lookup_df), list(keys), how)
    n_salts = (
        lit(STREAM_SALT_BUCKETS)
        if rows.isStreaming
        else _compute_salt_counts(rows, keys, counts)
    )
    return (
        _add_salt(rows, n_salts)
        .join(_replicate_per_salt(lookup_df, n_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str, small: bool, *, then_by: str | None = None
) -> Iterator[JoinFn]:
    """Yield an inner :func:`lookup_join` function for iterative jobs that shuffles ``rows`` only once.

    If the lookup tables are ``small``, the rows are partitioned for a later aggregation by ``then_by``,
    whose groups must have at most one row per join key. Checkpoint any result needed after the block.
    """
    if small:
        partitioned_df = rows.repartition(then_by) if then_by else rows
    else:
        n_salts = _compute_salt_counts(rows, [key])
        partitioned_df = (
            _add_salt(rows, n_salts)
            .repartition(key, "_salt")
            .sortWithinPartitions(key, "_salt")
        )

    def join(lookup_df: DataFrame) -> DataFrame:
        if small:
            return partitioned_df.join(broadcast(lookup_df), key)
        return partitioned_df.join(
            _replicate_per_salt(lookup_df, n_salts), [key, "_salt"]
        ).drop("_salt")

    with cached(partitioned_df):
        # Later plans can reuse the partitioning only after the cache is materialized.
        partitioned_df.write.save(format="noop", mode="append")
        yield join
