"""Tests for recurring n-gram extraction on synthetic texts where most n-grams occur only once."""

from headword import Lexicon
from headword.corpus import batch_blocks
from headword.corpus.phrases import recurring_ngrams
from tests.helpers import to_multiset, make_corpus, make_df, count_shuffled_rows

TEXTS = [
    " ".join(f"w{text_idx}x{pos}" for pos in range(200))
    + f" , pair{text_idx // 2} cats"
    for text_idx in range(20)
]
EXPECTED_NGRAMS = [(1, "en", 2, f"pair{i} cat", f"pair{i} cats", 2) for i in range(10)]


def test_singleton_ngrams_are_not_shuffled(spark, lexicon):
    ngrams_df = recurring_ngrams(make_corpus(spark, TEXTS), lexicon)
    assert to_multiset(ngrams_df.collect()) == to_multiset(EXPECTED_NGRAMS)
    assert count_shuffled_rows(ngrams_df) <= len(TEXTS) + len(EXPECTED_NGRAMS)


def test_ngrams_are_counted_across_blocks_of_large_batch(spark, lexicon, monkeypatch):
    monkeypatch.setattr(batch_blocks, "BYTES_PER_PART", 2000)
    assert to_multiset(
        recurring_ngrams(make_corpus(spark, TEXTS), lexicon)
    ) == to_multiset(EXPECTED_NGRAMS)


def test_multiword_lemmas_are_grouped_by_joined_form(spark):
    entries_df = make_df(
        spark,
        [("en", "ab", "a b"), ("en", "bc", "b c")],
        "lang string, form string, lemma string",
    )
    ngrams_df = recurring_ngrams(
        make_corpus(spark, ["ab c", "a bc"]), Lexicon.from_pairs(entries_df)
    )
    assert to_multiset(ngrams_df) == to_multiset([(1, "en", 2, "a b c", "a bc", 2)])
