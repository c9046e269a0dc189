"""Tests that sketches and samples stay within their documented error bounds relative to exact counts."""

import random
from collections import Counter
from datetime import date
from itertools import pairwise

import pytest

from headword.corpus.sketches import (
    daily_summaries,
    estimate_vocabulary,
    frequent_pairs,
)
from headword.dictionary.usage import changed_token_sample
from headword.queries.common_sql import TOKENS_CTE, utc_date_sql
from headword.queries.workspace import Workspace
from tests.helpers import make_corpus, run_sql


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_within_error_bounds(estimate_rows, exact_counts):
    totals = Counter()
    for (lang, _, _), count in exact_counts.items():
        totals[lang] += count
    thresholds = {lang: max(4, total / 5000) for lang, total in totals.items()}
    estimates = {row[:3]: row for row in estimate_rows}
    assert len(estimates) == len(estimate_rows) > 0
    assert {
        pair for pair, count in exact_counts.items() if count >= thresholds[pair[0]]
    } <= estimates.keys()
    for pair, row in estimates.items():
        assert row.n_pairs == totals[row.lang]
        assert exact_counts[pair] >= thresholds[row.lang] / 2
        assert 0 <= row.approx_freq - exact_counts[pair] <= thresholds[row.lang] / 2


def test_estimates_vocabulary_for_date_range_from_daily_summaries(
    spark, odd_dir, lexicon
):
    summaries = daily_summaries(Workspace(spark, str(odd_dir)).texts, lexicon)
    estimates = (
        estimate_vocabulary(summaries, date(2025, 3, 4), date(2025, 3, 5))
        .filter("day IS NULL")
        .collect()
    )
    _, exact_counts = run_sql(
        odd_dir,
        f"""WITH {TOKENS_CTE} SELECT lang, count(*), count(DISTINCT form), count(DISTINCT lemma) FROM tokens
        WHERE {utc_date_sql("arrived_at")} BETWEEN '2025-03-04' AND '2025-03-05' GROUP BY lang""",
    )
    expected = {
        lang: (n_tokens, approx_count(n_forms), approx_count(n_lemmas))
        for lang, n_tokens, n_forms, n_lemmas in exact_counts
    }
    assert {row.lang: row[2:] for row in estimates} == expected


def test_frequent_pairs_stay_within_error_bounds_when_sketch_overflows(spark, lexicon):
    vocabulary = [f"w{rank}" for rank in range(1, 20_000)]
    words = random.Random(1).choices(
        vocabulary, [1 / rank for rank in range(1, 20_000)], k=400_000
    )
    texts = [words[start : start + 200] for start in range(0, len(words), 200)]
    # These pairs arrive after the sketch overflows, with counts around the threshold (80) and just below half of it.
    texts += [
        ["late", f"burst{count}"] for count in (39, 79, 80, 81) for _ in range(count)
    ]
    exact_counts = Counter(("en", *pair) for text in texts for pair in pairwise(text))

    estimate_rows = frequent_pairs(
        make_corpus(spark, map(" ".join, texts)), lexicon
    ).collect()
    assert_within_error_bounds(estimate_rows, exact_counts)
    assert any(row.approx_freq != exact_counts[row[:3]] for row in estimate_rows)
