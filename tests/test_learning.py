"""Tests that evaluate trained models by their accuracy on held-out sentences."""

from collections import defaultdict

from headword import Lexicon
from headword.learning.context import ContextModel
from headword.learning.inflection import InflectionModel
from headword.queries import learning
from headword.queries.learning_sql import (
    AMBIGUOUS_TEST_TOKENS,
    UNKNOWN_WORDS,
    UNSEEN_TEST_TOKENS,
)
from headword.sources import schemas
from tests import odd_tables
from tests.helpers import to_multiset, make_df, run_sql


def test_accuracy_on_unseen_forms_exceeds_threshold(spark, data_root):
    labels = defaultdict(set)
    for lang, form, label in run_sql(data_root / "sf0.01", UNSEEN_TEST_TOKENS)[1]:
        labels[lang, form] |= {label} - {None}
    predictions = learning.learn_unseen_form_lemmas(
        spark, str(data_root / "sf0.01")
    ).collect()

    assert to_multiset(row[:2] for row in predictions) == to_multiset(labels)
    is_correct = [
        row.guess in labels[row[:2]] for row in predictions if labels[row[:2]]
    ]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.8


def test_predicts_lemma_for_every_unseen_edge_case_form(spark, odd_dir, no_broadcast):
    predictions = learning.learn_unseen_form_lemmas(spark, str(odd_dir)).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        {row[:2] for row in run_sql(odd_dir, UNSEEN_TEST_TOKENS)[1]}
    )
    assert all(row.guess is not None for row in predictions)
    assert ("ko", "word", "word") in predictions and (
        "en",
        "rats",
        "rat",
    ) in predictions


def test_predicts_entries_only_for_plain_words_in_languages_with_rules(spark, tmp_path):
    texts = [
        (1, 1, lang, "cats dogscats @dogs www.dogs 4dogs")
        for lang in ("en", "EN", "en-US", "../en", "fr ", "")
    ]
    for table_name, rows in {**odd_tables.ROWS, "texts": texts}.items():
        odd_tables.write(tmp_path / f"{table_name}.parquet", table_name, rows)
    entries = learning.guess_unknown_lemmas(spark, str(tmp_path))
    assert Lexicon(entries).usable.collect() == [("en", "dogscats", "dogscat")]
    assert 0.5 < entries.first().confidence <= 1


def test_predicts_entries_only_for_unknown_words_in_edge_case_texts(spark, odd_dir):
    predicted_forms = to_multiset(
        learning.guess_unknown_lemmas(spark, str(odd_dir)).select("lang", "form")
    )
    assert predicted_forms and predicted_forms <= to_multiset(
        run_sql(odd_dir, UNKNOWN_WORDS)[1]
    )


def test_saved_inflection_model_generalizes_to_unseen_words(spark, tmp_path):
    pairs = "cats>cat dogs>dog Rats>rat ladies>lady cities>city flies>fly ties>tie movie>movie".split()
    train_df = make_df(
        spark,
        [("en", *pair.split(">")) for pair in pairs],
        "lang string, form string, lemma string",
    )
    InflectionModel.learn(train_df).save(tmp_path)

    expected = [
        ("en", "ponies", "pony"),
        ("en", "Bats", "bat"),
        ("en", "movies", "movie"),
        ("fr", "Bats", "Bats"),
    ]
    test_df = make_df(spark, expected, "lang string, form string")
    assert to_multiset(
        InflectionModel.load(spark, tmp_path).guess(test_df).drop("confidence")
    ) == to_multiset(expected)


def test_context_model_outperforms_lookup_baseline(spark, data_root):
    tokens = {
        row[:2]: row[2:]
        for row in run_sql(data_root / "sf0.1", AMBIGUOUS_TEST_TOKENS)[1]
    }
    predictions = learning.learn_context_lemmas(
        spark, str(data_root / "sf0.1")
    ).collect()

    assert to_multiset(row[:2] for row in predictions) == to_multiset(tokens)
    assert all(row.chosen in tokens[row[:2]][1] for row in predictions)
    labelled = [
        (row.chosen, *tokens[row[:2]])
        for row in predictions
        if tokens[row[:2]][0] is not None
    ]
    context_accuracy = sum(
        predicted == label for predicted, label, _ in labelled
    ) / len(labelled)
    lookup_accuracy = sum(
        min(candidates) == label for _, label, candidates in labelled
    ) / len(labelled)
    assert len(labelled) > 500 and context_accuracy > 0.8 > lookup_accuracy


def test_saved_context_model_uses_adjacent_tokens_and_ignores_labels(
    spark, lexicon, tmp_path, no_broadcast
):
    def make_sentences_df(*token_lists):
        return make_df(
            spark,
            [(i, "en", "", tokens) for i, tokens in enumerate(token_lists)],
            schemas.ANNOTATED_SENTENCES,
        )

    noun = [("the", "the"), ("loaves", "loaf")]
    verb = [("she", "she"), ("weaves", "weave")]
    ContextModel.learn(make_sentences_df(noun, verb, noun, verb, None, [None])).save(
        tmp_path
    )

    mislabelled = make_sentences_df(
        [("The", None), ("leaves", "leave")], [None, ("she", None), ("leaves", "leaf")]
    )
    predictions = ContextModel.load(spark, tmp_path).choose(mislabelled, lexicon)
    assert to_multiset(predictions) == to_multiset(
        [(0, 1, "en", "leaves", "leaf"), (1, 2, "en", "leaves", "leave")]
    )
