"""Query tests on synthetic tables small enough to compute the expected results by hand."""

import random
from math import log, log2

import pytest
from pyspark.sql.functions import array_join, col, collect_set, size
from pyspark.sql.types import StructType

from headword.dictionary.compounds import split_compounds
from headword.dictionary.language_codes import suggest_languages
from headword.learning.annotations import extract_labelled_tokens
from headword.queries.workspace import Workspace
from tests.helpers import make_df
from tests.odd_tables import START

EN = ("en", "lemma_antbnc")
TEXTS = [
    (1, 1, "en", "black cats ran, black cats"),
    (2, 1, "en", "black cat black cat black cats leaves"),
    (3, 2, "en", "leaves loaves loaves tealeaves 7"),
    (4, 2, "no", "studenter"),
    (5, 2, None, "cats ran leaves"),
    (6, 2, "pt", ""),
    (7, 2, "EN", None),
]
TABLES = {
    "texts": [(*text, None, START) for text in TEXTS],
    "lexicon": [
        *[(*EN, "cats", "cat")] * 2,
        (*EN, "cat", "cat"),
        (*EN, "ran", "run"),
        (*EN, "leaves", "leave"),
        (*EN, "leaves", "leaf"),
        (*EN, "loves", "love"),
        (*EN, "mice", None),
        ("nb", "lemma", "studenter", "student"),
        ("no", "lemma", "a b", "c"),
    ],
    "model_catalog": [
        ("pt", "lemma", "gatinhos", "gatinho"),
        ("pt", "lemma", "gatinho", "gato"),
        (*EN, "mice", "mouse"),
    ],
    "term_counts": [
        (*row, START)
        for row in [
            (1, "en", "cat", 3),
            (1, "en", "cats", 5),
            (1, "no", "studenter", None),
            (2, None, "cats", 1),
        ]
    ],
    "ngram_counts": [
        (1, "en", "black cat", 3),
        (1, "en", "black cats", 1),
        (1, "en", "run,", 1),
        (2, "en", "black cat", 4),
        (2, "en", None, 9),
    ],
    "annotated_sentences": [
        (
            1,
            "en",
            "train",
            [
                ("leaves", "leave"),
                ("leaves", "leave"),
                ("leaves", "leaf"),
                ("mice", "mouse"),
            ],
        ),
        (
            2,
            "en",
            "test",
            [
                ("cats", "cat"),
                ("leaves", "leave"),
                ("mice", "mouse"),
                ("the", "the"),
                ("odd", None),
            ],
        ),
    ],
}


def test_split_compounds_matches_annotated_lemmas(spark, data_root):
    workspace = Workspace(spark, str(data_root / "sf0.1"))
    labels_df = (
        extract_labelled_tokens(workspace.sentences)
        .groupBy("lang", "form")
        .agg(collect_set("lemma").alias("labels"))
    )
    predictions_df = split_compounds(
        labels_df.select("lang", col("form").alias("text")), workspace.lexicon
    )
    is_correct = [
        row.lemma in row.labels
        for row in predictions_df.join(labels_df, ["lang", "form"]).collect()
    ]
    assert len(is_correct) > 1000 and sum(is_correct) / len(is_correct) > 0.95


def test_suggest_languages_corrects_mislabelled_texts_without_false_positives(
    spark, data_root
):
    workspace = Workspace(spark, str(data_root / "sf0.01"))
    languages = ["en", "fr", "de", "es", "it", "ru"]
    sentences_df = workspace.sentences.filter(
        col("lang").isin(languages) & (size("tokens") >= 10)
    )
    rows = sentences_df.select(
        "sentence_id", "lang", array_join("tokens.form", " ")
    ).collect()
    expected = {
        text_id: lang for text_id, lang, _ in random.Random(0).sample(sorted(rows), 100)
    }
    noisy_rows = [
        (text_id, languages[languages.index(lang) - (text_id in expected)], text)
        for text_id, lang, text in rows
    ]
    result_df = suggest_languages(
        make_df(spark, noisy_rows, "text_id long, lang string, text string"),
        workspace.lexicon,
    )
    suggested = dict(result_df.select("text_id", "suggested_lang").collect())
    assert suggested.items() <= expected.items() and len(suggested) >= 90
