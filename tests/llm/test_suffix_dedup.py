import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from headword.llm import suffix_dedup
from headword.llm.suffix_dedup import (
    _plan,
    remove_spans_as_bytes,
    remove_spans,
    repeated_spans,
)
from headword.llm.suffix_runs import tournament_merge
from headword.llm.suffix_windows import WindowRules
from tests.helpers import to_multiset, make_df
from tests.llm.brute_force import repeated_windows

SCHEMA = "doc_id long, text string"


def assert_matches_brute_force(spark, rows, width, **options):
    result_rows = repeated_spans(
        make_df(spark, rows, SCHEMA).repartition(5), min_bytes=width, **options
    ).collect()
    expected = repeated_windows(rows, width)
    assert any(expected.values())
    actual = to_multiset(
        (row.doc_id, row.text, tuple(map(tuple, row.repeated_spans)))
        for row in result_rows
    )
    assert actual == to_multiset((*row, expected[row]) for row in rows)


def random_text(rng, length, alphabet="abcdé 日\0"):
    return "".join(rng.choices(alphabet, k=length))


def make_overlapping_texts(seed, count):
    """Generate rows with shuffled IDs whose texts mix random noise with excerpts from a shared passage."""
    rng = random.Random(seed)
    passage = random_text(rng, 1500)

    def make_segment():
        start = rng.randrange(len(passage))
        return (
            random_text(rng, rng.randrange(120))
            + passage[start : start + rng.randrange(200)]
        )

    ids = rng.sample(range(-count, count), count)
    return [
        (doc_id, "".join(make_segment() for _ in range(rng.randrange(6))))
        for doc_id in ids
    ]


class ReadCountingKey(bytes):
    """A key that counts how often its bytes are read."""

    reads = 0

    def __getitem__(self, index):
        ReadCountingKey.reads += 1
        return super().__getitem__(index)


def with_common_prefix_lengths(keys):
    return [
        (len(os.path.commonprefix([prev_key, key])), key)
        for prev_key, key in zip([b"", *keys], keys)
    ]


@given(
    st.lists(
        st.lists(st.text("ab", min_size=5, max_size=5).map(str.encode), max_size=9),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_yields_sorted_keys_with_common_prefix_lengths(runs):
    merged = list(
        tournament_merge(
            [iter(with_common_prefix_lengths(sorted(run))) for run in runs], 5
        )
    )
    assert [
        (prefix_len, key) for _, prefix_len, key in merged
    ] == with_common_prefix_lengths(sorted(sum(runs, [])))
    for run_index, run in enumerate(runs):
        assert [
            key for source_run, _, key in merged if source_run == run_index
        ] == sorted(run)


def test_loser_tree_reads_shared_prefix_once_per_run():
    keys = [b"x" * 500 + b"%04d" % i for i in range(800)]
    runs = [
        iter(
            [
                (prefix_len, ReadCountingKey(key))
                for prefix_len, key in with_common_prefix_lengths(keys[run_index::8])
            ]
        )
        for run_index in range(8)
    ]
    ReadCountingKey.reads = 0
    assert [key for _, _, key in tournament_merge(runs, 504)] == keys
    assert ReadCountingKey.reads < 2 * 8 * 500 + 20 * len(keys)


@pytest.mark.parametrize("width", [16, 100])
def test_spans_match_brute_force(spark, width):
    assert_matches_brute_force(spark, make_overlapping_texts(width, 200), width)


def test_multi_level_merge_matches_brute_force(spark):
    assert_matches_brute_force(
        spark, make_overlapping_texts(1, 200), 100, bucket_bytes=5000, fan_out=3
    )


def test_buckets_in_same_task_are_merged_separately(spark, few_tasks):
    assert_matches_brute_force(
        spark, make_overlapping_texts(3, 200), 100, bucket_bytes=5000, fan_out=6
    )


def test_detects_hot_keys_and_stays_exact_under_skew(spark):
    rng = random.Random(2)
    shared_line = random_text(rng, 95, "abcdefgh ")
    rows = [
        (doc_id, random_text(rng, 8, "xyz") + shared_line + random_text(rng, 8, "xyz"))
        for doc_id in range(4000)
    ]
    texts_df = make_df(
        spark,
        [(doc_id, 0, text.encode()) for doc_id, text in rows],
        "doc long, variant long, text binary",
    )
    assert len(_plan(texts_df, WindowRules(100), 1 << 20).hot_heads) > 0
    assert_matches_brute_force(spark, rows, 100, fan_out=3)


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    text_a, text_b, text_c = (random_text(rng, 100, "abcdefgh") for _ in range(3))
    long_text = random_text(rng, 700_000, "abcdefgh")
    rows = [
        (1, None),
        (2, ""),
        (3, text_a),
        (3, text_a),
        (4, text_a[:99]),
        (5, text_b[:50]),
        (6, text_b[50:]),
        (7, text_b),
    ]
    rows += [
        (None, text_a),
        (None, None),
        (8, text_c + "x"),
        (8, text_c + "y"),
        (9, "a" * 300_000),
        (10, "ab" * 70),
    ]
    rows += [
        (11, long_text),
        (12, long_text[524_200:524_400]),
        (0, long_text[600_000:600_100]),
    ]
    assert_matches_brute_force(spark, rows, 100)


def test_removes_spans_at_byte_or_character_boundaries(spark):
    shared_text = "".join(map(chr, range(48, 64)))
    rows = [(1, shared_text + "é"), (2, "<" + shared_text + "è>"), (3, None)]
    spans_df = repeated_spans(make_df(spark, rows, SCHEMA), min_bytes=16).orderBy(
        "doc_id"
    )
    columns = col("text"), col("repeated_spans")
    result_rows = spans_df.select(
        remove_spans_as_bytes(*columns), remove_spans(*columns)
    ).collect()
    assert list(map(tuple, result_rows)) == [
        (rows[0][1].encode(), rows[0][1]),
        (b"<\xa8>", "<>"),
        (None, None),
    ]


def test_retried_task_produces_same_runs_regardless_of_input_order(spark, monkeypatch):
    original_merge_level = suffix_dedup._merge_level
    merge_inputs = []
    monkeypatch.setattr(
        suffix_dedup,
        "_merge_level",
        lambda *args: merge_inputs.append(to_multiset(args[0]))
        or original_merge_level(*args),
    )
    partitioner = suffix_dedup._SuffixPartitioner(
        WindowRules(100), np.array([b"b"], "S24"), 4, np.array([], int)
    )
    monkeypatch.setattr(suffix_dedup, "_plan", lambda *_: partitioner)
    rows = make_overlapping_texts(4, 100)
    for ordered_rows in (rows, rows[::-1]):
        repeated_spans(make_df(spark, ordered_rows, SCHEMA).coalesce(1), fan_out=3)
    assert len(merge_inputs) == 4 and merge_inputs[:2] == merge_inputs[2:]
