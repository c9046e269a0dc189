import math
import random

import pytest

from headword.llm.folding import TextNormalizer
from headword.llm.toxicity import TermMatcher, ToxicityLexicon
from headword.llm.toxicity_training import learn_lexicon
from tests.helpers import to_multiset, make_df, get_physical_plan

SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, toxic int"
# The toxic terms and their obfuscated variants in this file are synthetic test data.
LEXICON = ToxicityLexicon(
    {"idiot": 5.0, "trash": 3.0, "los*": 2.0, "shut up": 4.0}, bias=-4.0
)


def score_texts(spark, lexicon, texts):
    return [
        row[0]
        for row in make_df(spark, zip(texts), "text string")
        .select(lexicon.score("text"))
        .collect()
    ]


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("1D10T!", "idiot"),
        ("іdіоt", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("id\u200biot", "idiot"),
        ("tr@$h###", "trash"),
        ("@105er$$$", "loser"),
        ("MORΟΝ", "moron"),
        ("FILTΗΥ BOΖO", "filthy bozo"),
        ("ΝΥΧΤΑ Ζωη", "νυχτα ζωη"),
    ],
)
def test_normalizes_obfuscated_text(disguised, plain):
    assert TextNormalizer()(disguised) == TextNormalizer()(plain)


def test_terms_match_whole_words_outside_exception_phrases():
    matcher = TermMatcher(LEXICON.weights, LEXICON.exceptions)
    text = "Idiot, idiot! Idiotic trash; the trash can is idiot-proof. Shut\nup, losers. Close the trash bins, trash."
    assert matcher.count(matcher.fold(text)) == {0: 2, 1: 2, 2: 1, 3: 1}


def test_scores_are_normalized_by_length(spark):
    texts = [
        "idiot" + " word" * 99,
        "idiot" + " word" * 474,
        None,
        "",
        "word " * 300_000 + "idiot " * 300,
    ]
    *scores, long_text_score = score_texts(spark, LEXICON, texts)
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in (1.0, -1.5, -4.0, -4.0)]
    )
    assert long_text_score > 0.99


def test_filter_keeps_clean_rows_without_shuffle(spark):
    rows = [
        (1, "you 1d10t"),
        (2, None),
        (None, "a trash can"),
        (3, "fine"),
        (3, "fine"),
    ]
    clean_df = LEXICON.keep_clean(make_df(spark, rows, SCHEMA))
    assert to_multiset(clean_df) == to_multiset(
        rows[1:]
    ) and "Exchange" not in get_physical_plan(clean_df)


def test_training_ranks_injected_toxic_terms_above_cooccurring_words(spark):
    rng = random.Random(0)
    toxic_terms = ["blorg", "znarf", "quuxo"]
    vocabulary = ["".join(rng.choices("acdemnoprstu", k=6)) for _ in range(3000)]

    def make_text(is_toxic):
        return " ".join(
            rng.choices(vocabulary, k=60) + rng.choices(toxic_terms, k=2 * is_toxic)
        )

    rows = [(doc_id, make_text(doc_id % 8 == 0)) for doc_id in range(800)] + [
        (None, "x"),
        (801, None),
        (802, ""),
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(800)] + [
        (None, 1),
        (801, 0),
        (802, None),
        (0, 1),
    ]
    lexicon = learn_lexicon(
        make_df(spark, rows, SCHEMA),
        make_df(spark, labels, LABELS_SCHEMA),
        max_examples=700,
    )
    assert set(sorted(lexicon.weights, key=lexicon.weights.get)[-3:]) == set(
        map(TextNormalizer(), toxic_terms)
    )
    held_out_scores = score_texts(
        spark, lexicon, [make_text(is_toxic) for is_toxic in [True, False] * 100]
    )
    assert [score >= 0.7 for score in held_out_scores] == [True, False] * 100
    assert ToxicityLexicon.from_json(lexicon.to_json()) == lexicon


def test_sampling_respects_max_examples_when_texts_share_a_labeled_id(spark):
    documents_df = make_df(spark, [(1, f"text {i}") for i in range(5000)], SCHEMA)
    lexicon = learn_lexicon(
        documents_df, make_df(spark, [(1, 0)], LABELS_SCHEMA), max_examples=100
    )
    # With n clean examples and no toxic ones, the smoothed odds are 0.5 / (n + 0.5).
    assert 0.5 * math.exp(-lexicon.bias) - 0.5 == pytest.approx(100, abs=30)


@pytest.mark.parametrize(
    "labels, share", [([], 0.5), ([(1, 0), (2, 0)], 1 / 6), ([(1, 1)], 0.75)]
)
def test_learns_no_terms_from_empty_or_single_class_labels(spark, labels, share):
    lexicon = learn_lexicon(
        make_df(spark, [(1, "a b"), (2, "a c")], SCHEMA),
        make_df(spark, labels, LABELS_SCHEMA),
    )
    assert lexicon.weights == {} and score_texts(
        spark, lexicon, ["a"]
    ) == pytest.approx([share], abs=0.01)
