"""Tests that topic modeling recovers the known themes used to generate synthetic texts."""

import random
from collections import defaultdict

import numpy as np
import pytest
from headword.corpus.topics import fit_topic_model
from tests.helpers import make_df

THEMES = "abc"
N_THEMED = 240


@pytest.fixture
def themed_texts(spark):
    """Generate texts where text n samples words from theme n mod 3 and stop words shared by all themes."""
    rng = random.Random(3)
    rows = []
    for text_id in range(N_THEMED):
        words = [f"{THEMES[text_id % 3]}{i}" for i in range(15)] + ["the", "of"] * 3
        rows.append((text_id, "en", " ".join(rng.choices(words, k=20))))
    rows += [
        (900, "fr", "chevaux"),
        (901, "en", "..."),
        (902, None, "a1"),
        (903, "en", None),
    ]
    return make_df(spark, rows, "text_id long, lang string, text string")


def test_topic_model_recovers_themes(themed_texts, lexicon, either_join):
    rows = fit_topic_model(themed_texts, lexicon, n_topics=3).labelled_mixes().collect()
    mixtures = defaultdict(list)
    for row in rows:
        mixtures[row.text_id].append(row)

    assert mixtures.keys() == {*range(N_THEMED), 900}
    assert all(
        len(mix) == 3 and sum(row.weight for row in mix) == pytest.approx(1)
        for mix in mixtures.values()
    )
    for text_id in range(N_THEMED):
        dominant_topic = max(mixtures[text_id], key=lambda row: row.weight)
        assert {lemma[0] for lemma in dominant_topic.topic_lemmas.split(", ")} == {
            THEMES[text_id % 3]
        }
    assert {row.topic_lemmas for row in mixtures[900]} == {"cheval"}


def test_topic_mixtures_converge_within_tolerance(themed_texts, lexicon):
    def fit_mixtures(tolerance):
        model = fit_topic_model(themed_texts, lexicon, n_topics=3, tolerance=tolerance)
        return np.array([row.mix for row in model.mixes.orderBy("text_id").collect()])

    assert (
        np.abs(fit_mixtures(0.005) - fit_mixtures(0.0002)).sum(axis=1).mean() / 2
        <= 0.005
    )
