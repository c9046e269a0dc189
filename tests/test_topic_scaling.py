"""Tests for the data shuffled in each topic model training iteration, using synthetic texts."""

import numpy as np

from headword.corpus import topics
from headword.plans.lineage import pin
from tests.helpers import make_df


def test_lemma_fan_out_is_bounded_and_slicing_preserves_results(
    spark, lexicon, monkeypatch
):
    n_langs = 2 * spark.sparkContext.defaultParallelism
    rows = [
        (i, f"l{i % n_langs}", f"w{i % 3} w{i % 5} w{i % 7} the")
        for i in range(40 * n_langs)
    ]
    texts_df = make_df(spark, rows, "text_id long, lang string, text string")
    pinned_rows = []

    def fit_mixtures():
        model = topics.fit_topic_model(texts_df, lexicon, n_topics=3, tolerance=0.9)
        return np.array([row.mix for row in model.mixes.orderBy("text_id").collect()])

    def pin_spy(df):
        pinned_df = pin(df)
        if "masses" in df.columns:
            pinned_rows.extend(pinned_df.collect())
        return pinned_df

    baseline = fit_mixtures()
    monkeypatch.setattr(topics, "TERMS_PER_SLICE", 10, raising=False)
    monkeypatch.setattr(topics, "pin", pin_spy)
    assert baseline.shape == (len(rows), 3) and np.allclose(
        fit_mixtures(), baseline, atol=1e-4
    )
    assert not any("before" in row for row in pinned_rows)
    assert max(len(row.askers) for row in pinned_rows) <= 2
