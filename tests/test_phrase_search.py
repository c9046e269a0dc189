"""Tests for searching synthetic texts for many phrases at once."""

import random

import pytest

from headword.corpus import batch_blocks
from headword.corpus.phrases import find_ngram_occurrences
from tests.helpers import to_multiset, make_df, count_shuffled_rows


@pytest.fixture
def search(spark, lexicon):
    """Return a callable that searches two batches with duplicate text IDs, and its expected result."""
    rng = random.Random(2)
    words = [f"w{i}" for i in range(12)]
    texts = [(i // 4, i % 2, rng.choices(words, k=400)) for i in range(24)]
    phrases = {(i % 3, tuple(rng.choices(words, k=1 + i % 5))) for i in range(600)} | {
        (0, tuple(texts[0][2]))
    }
    expected = []
    for batch_id, phrase in phrases:
        batch_texts = [
            (text_id, tuple(tokens))
            for text_id, text_batch_id, tokens in texts
            if text_batch_id == batch_id
        ]
        hits = [
            text_id
            for text_id, tokens in batch_texts
            for i in range(400)
            if tokens[i : i + len(phrase)] == phrase
        ]
        expected.append(
            (
                batch_id,
                "en",
                " ".join(phrase),
                len(hits),
                len(set(hits)),
                min(hits, default=None),
            )
        )
    rows = [
        (text_id, batch_id, "en", " ".join(tokens))
        for text_id, batch_id, tokens in texts
    ]
    phrases_df = make_df(
        spark,
        [row[:3] for row in expected],
        "batch_id long, lang string, original_form string",
    )
    texts_df = make_df(
        spark, rows, "text_id long, batch_id long, lang string, text string"
    )
    return lambda: find_ngram_occurrences(phrases_df, texts_df, lexicon), to_multiset(
        expected
    )


def test_shuffles_texts_instead_of_ngrams(search, no_broadcast):
    run_search, expected = search
    result = run_search()
    assert to_multiset(result.collect()) == expected
    assert count_shuffled_rows(result) < 5 * len(expected)


def test_splitting_batches_across_blocks_preserves_all_matches(search, monkeypatch):
    monkeypatch.setattr(batch_blocks, "BYTES_PER_PART", 2000)
    run_search, expected = search
    assert to_multiset(run_search()) == expected
