"""Tests for per-batch lemma counts on small and large batches of synthetic texts."""

import pytest
from pyspark.sql.functions import col, length, lit

from headword import Lexicon
from headword.corpus.frequencies import batch_lemma_counts, explode_word_occurrences
from tests.helpers import to_multiset, make_corpus, make_df, count_shuffled_rows


def test_small_batches_shuffle_one_row_per_text(spark, lexicon):
    rows = [
        (text_id, text_id % 5, "en", " ".join(f"w{text_id}x{i}" for i in range(100)))
        for text_id in range(20)
    ]
    counts = batch_lemma_counts(
        make_df(spark, rows, "text_id long, batch_id long, lang string, text string"),
        lexicon,
    )
    assert len(counts.collect()) == 2000
    assert count_shuffled_rows(counts) == len(rows)


def test_texts_with_duplicate_ids_are_counted_separately(spark, lexicon):
    texts = make_corpus(spark, ["cats cat cats"] * 2).withColumn("text_id", lit(7))
    assert batch_lemma_counts(texts, lexicon).collect() == [
        (1, "en", "cat", 6, 2, 2, "cats")
    ]


def test_invalid_utf8_lemmas_remain_distinct(spark):
    # The corrupted lemmas are synthetic test data.
    pairs = make_df(
        spark,
        [("en", "a", b"x\xe8"), ("en", "b", b"x\xe9")],
        "lang string, form string, lemma binary",
    )
    lexicon = Lexicon.from_pairs(pairs.withColumn("lemma", col("lemma").cast("string")))
    counts = batch_lemma_counts(make_corpus(spark, ["a b a c", "c"]), lexicon)
    assert to_multiset(
        counts.select(col("lemma").cast("binary"), "freq")
    ) == to_multiset([(b"x\xe8", 2), (b"x\xe9", 1), (b"c", 2)])


def test_colocation_preserves_very_long_word(spark, lexicon):
    words = explode_word_occurrences(
        make_corpus(spark, ["a" * 20_000_001]), lexicon, n_tasks=2
    )
    assert words.select(length("form")).collect() == [(20_000_001,)]
