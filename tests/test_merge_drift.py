"""Tests for merge drift on small and large batches of synthetic counts."""

import pytest

from headword.operators.counts import compute_merge_drift
from tests.helpers import to_multiset, make_df, count_shuffled_rows
from tests.odd_tables import SMILEY, WIDE_A


def run_merge_drift(spark, rows, lexicon):
    terms = make_df(spark, rows, "batch_id long, lang string, term string, freq long")
    return compute_merge_drift(
        terms, terms.withColumnRenamed("term", "original_form"), lexicon
    )


def test_small_batches_are_shuffled_once(spark, lexicon):
    rows = [(i % 5, "en", f"term{i}", 1) for i in range(1000)]
    drift = run_merge_drift(spark, rows, lexicon)
    assert sum(row.n_groups for row in drift.collect()) == 2 * len(rows)
    assert count_shuffled_rows(drift) <= 2 * len(rows) + 10


@pytest.mark.parametrize("large, small", [(1, None), (None, 1)])
def test_edge_case_rows_have_same_drift_in_small_and_large_batches(
    spark, lexicon, large, small, either_join
):
    colliding = [
        ("en", "cat", 1),
        ("en", "cat", 1),
        ("en", "cats", 5),
        ("en", WIDE_A, 1),
        ("en", SMILEY, 4),
    ]
    colliding += [("en", "", -3), ("en", " ", 0)]
    non_colliding = [
        (None, "cat", 10),
        (None, "cats", 10),
        ("no", "studenter", 10),
        ("nb", "studentene", 10),
    ]
    dropped = [("en", None, 7), ("en", "dogs", None)]
    rows = [
        (batch_id, *row)
        for batch_id in (large, small)
        for row in colliding + non_colliding + dropped
    ]
    rows += [(large, "en", "cats", 0)] * 5000 + [(2, *row) for row in dropped]
    totals = {"terms": (7, 3, 43, 49, -6), "ngrams": (7, 3, 46, 49, -3)}
    expected = [
        (kind, batch_id, *totals[kind])
        for kind in totals
        for batch_id in (large, small)
    ]
    assert to_multiset(run_merge_drift(spark, rows, lexicon)) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark, lexicon):
    assert run_merge_drift(spark, [], lexicon).collect() == []
