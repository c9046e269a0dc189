import json
from pathlib import Path

import pytest

from headword import (
    lemmatize_keyed,
    lemmatize_lines,
    lemmatize_ngram_counts,
    lemmatize_term_counts,
)
from headword.jobs.requests import export_lines
from headword.operators import json_export
from headword.operators.json_export import lines_to_json, term_counts_to_json
from tests import odd_tables
from tests.helpers import to_multiset, make_df
from tests.odd_tables import SMILEY, START, WIDE_A

LOG_SCHEMA = "batch_id long, line_key long, sent_at long, entry_id long, lang string, text string"


def make_counts_df(spark, column, counts):
    rows = [(1, "en", form, freq) for form, freq in counts]
    return make_df(
        spark, rows, f"batch_id long, lang string, {column} string, freq int"
    )


@pytest.mark.parametrize(
    "merge, expected",
    [
        ("first", {"cat": 3, "run": 2, "black cat": 6, "x": 2}),
        ("sum", {"cat": 8, "run": 13, "black cat": 6, "x": 3}),
    ],
)
def test_merges_terms_with_same_lemma(spark, lexicon, merge, expected):
    counts = [
        ("cat", 1),
        ("cat", 2),
        ("cats", 5),
        ("ran", 2),
        ("run", 7),
        ("running", 4),
        ("black cats", 6),
    ]
    df = make_counts_df(
        spark, "term", [*counts, (WIDE_A, 1), (SMILEY, 2), ("dogs", None)]
    )
    assert (
        dict(
            lemmatize_term_counts(df, lexicon, merge=merge)
            .select("lemma", "freq")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("merge, freq", [("first", 6), ("sum", 8)])
def test_merges_ngrams_with_same_lemmas(spark, lexicon, merge, freq):
    df = make_counts_df(
        spark, "original_form", [("black cats", 5), ("black cat", 3), ("dogs ran", 2)]
    )
    merged = lemmatize_ngram_counts(df, lexicon, merge=merge, group_cols=())
    assert to_multiset(merged) == to_multiset(
        [
            ("en", "black cat", "black cat", freq, 2, 8),
            ("en", "dog run", "dogs ran", 2, 1, 2),
        ]
    )


def test_rejects_unknown_merge_strategy(spark, lexicon):
    with pytest.raises(ValueError, match="merge must be"):
        lemmatize_term_counts(make_counts_df(spark, "term", []), lexicon, merge="last")


def test_keys_are_preserved_or_replaced_by_line_numbers(spark, lexicon):
    entries = [
        (1, 10, 0, 1, "en", "dogs"),
        (1, -4, 0, 2, "en", "cats"),
        (1, 2, 5, 3, "en", "ran"),
    ]
    log_df = make_df(
        spark,
        [*entries, (1, 2, 5, 4, "en", None), (1, 2, 4, 9, "en", "older")],
        LOG_SCHEMA,
    )
    keyed = lemmatize_keyed(log_df, lexicon).select("line_key", "lemmatized")
    numbered = lemmatize_lines(log_df, lexicon).select("line_no", "lemmatized")
    assert dict(keyed.collect()) == {-4: "cat", 2: None, 10: "dog"}
    assert dict(numbered.collect()) == {0: "cat", 1: None, 2: "dog"}


def assemble_json_parts(parts):
    bodies = {}
    for part in parts.orderBy("offset").collect():
        assert part.offset == len(bodies.setdefault(part.batch_id, "").encode())
        bodies[part.batch_id] += part.body
    return bodies


def test_each_exported_body_is_a_complete_json_object(spark, odd_dir, tmp_path):
    rows = [
        (key, key // 25_000, -key, "en", f"cats #{key}", START, START)
        for key in range(25_001)
    ]
    log_path = odd_tables.write(tmp_path / "log.parquet", "keyed_texts", rows)
    table = export_lines(
        spark,
        keyed_texts=log_path,
        lexicon=odd_dir / "lexicon.parquet",
        output=tmp_path / "out",
    )
    lines = [
        line
        for file in Path(*table.current_folders()).glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    small_body, large_body = sorted(
        (json.loads(json.loads(line)["body"]) for line in lines), key=len
    )
    assert small_body == {"0": "cat #25000"}
    assert list(large_body.items()) == [
        (str(line_no), f"cat #{24_999 - line_no}") for line_no in range(25_000)
    ]


def test_oversized_body_raises_error_suggesting_bytes_per_part(spark, monkeypatch):
    monkeypatch.setattr(json_export, "MAX_BODY_BYTES", 10)
    with pytest.raises(
        ValueError, match="'batch_id': 7, 'n_bytes': 11.*bytes_per_part"
    ):
        lines_to_json(
            make_df(
                spark, [(7, 0, "abc")], "batch_id long, line_no long, lemmatized string"
            )
        )


def test_bytes_per_part_splits_batch_into_bounded_parts(spark, lexicon):
    log_rows = [(1, key * 7, 0, key, "en", f"cats #{key}") for key in range(105)] + [
        (2, 0, 0, 999, None, '"\x1f/é\n}')
    ]
    parts = lines_to_json(
        lemmatize_lines(make_df(spark, log_rows, LOG_SCHEMA), lexicon),
        bytes_per_part=100,
    )
    assert max(len(part.body.encode()) for part in parts.collect()) < 100 + len(
        ',"104":"cat #104"'
    )

    bodies = assemble_json_parts(parts)
    assert list(json.loads(bodies[1]).items()) == [
        (str(key), f"cat #{key}") for key in range(105)
    ]
    assert bodies[2] == '{"0":"\\"\\u001F/é\\n}"}'


def test_exported_counts_are_in_utf16_order_across_parts(spark):
    counts = [
        (1, None, lemma, freq)
        for freq, lemma in enumerate([WIDE_A, "b", SMILEY, "", "a"])
    ]
    df = make_df(spark, counts, "batch_id long, lang string, lemma string, freq long")
    expected_body = f'{{"":3,"a":4,"b":1,"{SMILEY}":2,"{WIDE_A}":0}}'
    assert term_counts_to_json(df).collect() == [(1, None, expected_body)]
    assert assemble_json_parts(term_counts_to_json(df, bytes_per_part=8)) == {
        1: expected_body
    }
