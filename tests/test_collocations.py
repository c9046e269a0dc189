"""Tests for collocation extraction on synthetic texts where most bigrams occur once."""

from itertools import product
from math import log2

from headword.corpus import phrases
from headword.plans.lineage import pin
from tests.helpers import to_multiset, make_corpus, make_df, count_shuffled_rows


def test_rare_bigrams_are_shuffled_once_and_included_in_marginal_counts(
    spark, lexicon, monkeypatch
):
    checkpointed_dfs = []
    monkeypatch.setattr(
        phrases, "pin", lambda df: checkpointed_dfs.append(df) or pin(df)
    )
    rare_bigrams = [
        f"w{first} w{second}" for first, second in product(range(40), repeat=2)
    ]
    collocations = phrases.find_collocations(
        make_corpus(spark, rare_bigrams + ["w0 w1"] * 4), lexicon
    )
    assert to_multiset(collocations) == to_multiset(
        [("en", "w0", "w1", 5, log2(5 * 1604 / (44 * 44)))]
    )

    [totals] = checkpointed_dfs
    totals.collect()
    assert count_shuffled_rows(totals) < 1.5 * len(rare_bigrams)


def test_skips_null_and_empty_texts_and_counts_duplicate_rows(
    spark, lexicon, either_join
):
    duplicate_rows = [(1, "en", "cats cat cats")] * 2 + [
        (2, "no", "studenter x"),
        (3, "nb", "studentene x"),
    ]
    edge_case_rows = [
        (4, None, "cat cat"),
        (5, "en", None),
        (6, "en", ""),
        (7, "en", "cat , cat"),
        (None, "en", "dogs cat"),
    ]
    texts = make_df(
        spark,
        duplicate_rows + edge_case_rows + [(8, "", "a b")] * 2,
        "text_id long, lang string, text string",
    )
    expected = [
        ("en", "cat", "cat", 4, 0.0),
        ("nb", "student", "x", 2, 0.0),
        ("", "a", "b", 2, 0.0),
    ]
    assert to_multiset(
        phrases.find_collocations(texts, lexicon, min_freq=2)
    ) == to_multiset(expected)
    assert phrases.find_collocations(texts.limit(0), lexicon).isEmpty()
