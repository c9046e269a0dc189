import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from headword.llm.mixing import assign_round_robin_weights, mix, plan_mixes
from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.llm.brute_force import split_words

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    documents_df = make_df(
        spark,
        [(1, "", source) for source in ["s2", "s10", None, "é", "Z", "s2"]],
        SCHEMA,
    )
    assert to_multiset(
        assign_round_robin_weights(documents_df, [5, 2, 1])
    ) == to_multiset([("Z", 5), ("s10", 2), ("s2", 1), ("é", 5), (None, 2)])


def test_redistributes_budget_above_source_cap(spark):
    # Source a is capped at 30. Of the remaining 970, b would get 646.7 but is capped at 300. The rest goes to c.
    documents_df = make_df(
        spark, [(1, "w " * 10, "a"), (2, "w " * 100, "b"), (3, "w " * 890, "c")], SCHEMA
    )
    plan_rows = (
        plan_mixes(
            documents_df,
            assign_round_robin_weights(documents_df, [5, 2, 1]),
            budgets=[1, 9],
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.targets for row in plan_rows] == [[30, 30], [300, 300], [670, 2670]]
    assert [row.copies for row in plan_rows] == [[3, 3], [3, 3], [1, 3]]


def test_threshold_sampling_matches_full_sort_and_nests_across_budgets(
    spark, either_join
):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "warm", None, "tiny", "unwanted"], [60, 20, 10, 1, 9], k=30_000
    )
    rows = [
        (doc_id, rng.randrange(40), source) for doc_id, source in enumerate(sources)
    ]
    weights_df = make_df(
        spark,
        [("hot", 1.0), ("warm", 3.0), (None, 1.0), ("tiny", 2.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    documents_df = make_df(spark, rows, "doc_id long, n_tokens long, source string")
    plan_df = plan_mixes(
        documents_df, weights_df, budgets=[0.1, 0.5, 1.0], size=col("n_tokens")
    )
    sorted_rows = plan_df.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4)
    ).collect()
    assert len(sorted_rows) == len(rows) and all(
        row.copies == sorted(row.copies) for row in sorted_rows
    )
    for budget_index, budget in enumerate([0.1, 0.5, 1.0]):
        targets = {row.source: row.targets[budget_index] for row in sorted_rows}
        assert (
            sum(targets.values()) == pytest.approx(budget * sum(row[1] for row in rows))
            and targets["unwanted"] == 0
        )
        cumulative_sizes = Counter()
        for row in (row for row in sorted_rows if row.size):
            full_epochs, remainder = divmod(targets[row.source], row.source_size)
            assert (
                row.copies[budget_index]
                == full_epochs
                + (cumulative_sizes[row.source] + row.size / 2 <= remainder)
                <= 3
            )
            cumulative_sizes[row.source] += row.size


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x\ty\xa0z", None),
        (3, "p q", "b"),
        (3, "p q", "b"),
    ]
    rows += [(4, "long " * 400_000, "c")]
    documents_df = make_df(spark, rows, SCHEMA)
    plan_rows = plan_mixes(
        documents_df, assign_round_robin_weights(documents_df, [1])
    ).collect()
    assert to_multiset(row[:4] for row in plan_rows) == to_multiset(
        (*row, len(split_words(row[1]))) for row in rows
    )
    assert {row.doc_id: row.copies[0] for row in plan_rows} == {
        1: 0,
        2: 0,
        None: 3,
        3: 3,
        4: 1,
    }


def test_mix_upsamples_without_shuffle_or_python_udf(spark):
    documents_df = make_df(
        spark,
        [(1, "w", "a"), *[(doc_id, "w", "b") for doc_id in range(2, 101)]],
        SCHEMA,
    )
    mixed_df = mix(
        documents_df,
        make_df(spark, [("a", 1.0), ("b", 1.0)], WEIGHTS_SCHEMA),
        budget=0.5,
    )
    assert not any(
        node in get_physical_plan(mixed_df)
        for node in ("Exchange hashpartitioning", "Sort", "Python")
    )
    assert mixed_df.columns == documents_df.columns
    counts_df = mixed_df.groupBy("source").agg(count("*"), count_distinct("doc_id"))
    assert to_multiset(counts_df) == to_multiset([("a", 3, 1), ("b", 47, 47)])
