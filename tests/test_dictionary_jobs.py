"""Tests for populating, extending and downloading into the lexicon store, using synthetic files and labels."""

import pytest

from headword import Lexicon, LexiconStore, Table
from headword.jobs.learning import extend_dictionaries
from tests import odd_tables
from tests.helpers import to_multiset, list_files, make_df, stopped_at_commit

WORDS = ["student", "studenter", "studentene"]


def entries(store):
    return to_multiset(store.load().usable)


def test_extend_dictionaries_publishes_only_improved_languages_and_is_idempotent(
    spark, tmp_path
):
    initial_entries = [
        ("en", "leaves", "leaf"),
        ("en", "cats", "cat"),
        ("fr", "yeux", "œil"),
    ]
    store = LexiconStore(spark, tmp_path / "store")
    store.import_missing(
        Lexicon.from_pairs(
            make_df(spark, initial_entries, "lang string, form string, lemma string")
        )
    )
    labels = [("en", fold, "leaves", "leave") for fold in ("train", "test")]
    labels += [("no", fold, "biler", "bil") for fold in ("train", "test")]
    labels += [
        ("fr", "train", "yeux", "slip"),
        ("fr", "test", "yeux", "œil"),
        ("de", "train", "Autos", "Auto"),
    ]
    rows = [
        (sentence_id, lang, fold, [(form, lemma)])
        for sentence_id, (lang, fold, form, lemma) in enumerate(labels)
    ]
    sentences_path = odd_tables.write(
        tmp_path / "sentences.parquet", "annotated_sentences", rows
    )
    paths = dict(sentences=sentences_path, store=store.path, report=tmp_path / "report")

    with stopped_at_commit(store.path):
        extend_dictionaries(spark, **paths)
    assert entries(store) == to_multiset(initial_entries)
    report = extend_dictionaries(spark, **paths).read()
    assert dict(report.select("lang", "published").collect()) == {
        "en": True,
        "nb": True,
        "fr": False,
        "de": False,
    }
    assert entries(store) == to_multiset(
        [("en", "leaves", "leave"), *initial_entries[1:], ("nb", "biler", "bil")]
    )
    files_before_rerun = list_files(tmp_path)
    extend_dictionaries(spark, **paths)
    assert list_files(tmp_path) == files_before_rerun
