"""Tests for which groups `apply_colocated` colocates and how many tasks it uses, on synthetic data."""

import pytest
from pyspark.sql.functions import col, lit, when

from headword.plans.gathering import MAX_TASK_BYTES, apply_colocated
from tests.helpers import to_multiset, get_physical_plan


def count_rows(rows, n_tasks=None):
    return rows.groupBy("key").count().withColumn("n_tasks", lit(n_tasks).cast("int"))


def table(spark, n_rows, key):
    return spark.range(n_rows).select(key.alias("key"), lit("x" * 1000).alias("text"))


@pytest.mark.parametrize("hot, rare", [(-1, None), (None, -1)])
def test_hot_key_is_not_colocated_and_no_rows_are_lost(spark, hot, rare):
    key = (
        when(col("id") < 1000, hot)
        .when(col("id") == 1000, rare)
        .otherwise(col("id") % 100)
    )
    result = apply_colocated(count_rows, table(spark, 5001, key), "key", "text")
    expected = [
        (hot, 1000, False),
        (rare, 1, True),
        *[(i, 40, True) for i in range(100)],
    ]
    assert to_multiset(
        result.select("key", "count", col("n_tasks").isNotNull())
    ) == to_multiset(expected)
    assert "Broadcast" not in get_physical_plan(result)


def test_task_count_scales_with_input_size(spark):
    result = apply_colocated(
        count_rows, table(spark, 1_000_000, col("id") % 10_000), "key", "text"
    )
    [(n_tasks,)] = result.select("n_tasks").distinct().collect()
    assert n_tasks >= 1_000_000 * 1000 / MAX_TASK_BYTES


@pytest.mark.parametrize("n_rows, expected", [(0, []), (1000, [(1, 1000, None)])])
def test_input_without_small_groups_is_not_split(spark, n_rows, expected):
    result = apply_colocated(count_rows, table(spark, n_rows, lit(1)), "key", "text")
    assert to_multiset(result) == to_multiset(expected)
    assert "Union" not in get_physical_plan(result)
