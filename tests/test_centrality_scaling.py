"""Tests for data movement across PageRank iterations."""

import pytest

from headword.corpus import centrality
from headword.plans.lineage import pin
from tests.helpers import make_df, get_physical_plan


def test_ranks_are_not_broadcast_on_every_iteration(spark, monkeypatch):
    plans = []

    def recording_pin(df):
        plans.append(get_physical_plan(df))
        return pin(df)

    monkeypatch.setattr(centrality, "pin", recording_pin)
    cycle_edges = [("en", f"w{i}", f"w{(i + 1) % 20}", 2) for i in range(20)]
    scores = centrality.page_rank(
        make_df(
            spark,
            cycle_edges,
            "lang string, lemma_a string, lemma_b string, weight long",
        )
    )
    assert [row.score for row in scores.collect()] == pytest.approx([1 / 20] * 20)
    assert plans and sum(plan.count("BroadcastExchange") for plan in plans) <= 1
