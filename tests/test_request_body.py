"""Tests for request body decoding. All payloads, including the malformed ones, are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from headword.functions.request_body import decode_body
from tests.helpers import make_df


def decode(spark, route, bodies, data_type="string"):
    df = make_df(spark, zip(bodies), f"body {data_type}").coalesce(1)
    return [
        row[0]
        for row in df.select(
            decode_body(lit(route), col("body").cast("string"))
        ).collect()
    ]


def test_body_must_be_single_strict_json_object(spark):
    bodies = [
        " ",
        "[]",
        "null",
        '"a"',
        "{}{}",
        "{} x",
        "{},",
        "{a:1}",
        "{'a':'b'}",
        '{"a":"b",}',
        '{"a":"\t"}',
    ]
    bodies += [
        '{"a":NaN}',
        '{"a":-Infinity}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":+1}',
        '{"a":"\\x"}',
        "{/**/}",
        "\x0c{}",
    ]
    bodies += ["\N{BYTE ORDER MARK}{}", '{"a":' + "[" * 100_000]
    assert {result.error for result in decode(spark, "lines", bodies)} == {"malformed"}


def test_validates_syntax_of_deeply_nested_json(spark):
    def nested(inner, suffix=""):
        return (
            '{"lines":{"a]":2},"extra":'
            + '[{"[\\"":' * 20_000
            + inner
            + "}]" * 20_000
            + "}"
            + suffix
        )

    valid, *invalid = decode(
        spark,
        "counts",
        [nested("1"), nested("1,"), nested("[}"), nested('"'), nested("1", "]")],
    )
    assert (valid.error, valid.texts, valid.freqs) == (None, ["a]"], [2])
    assert {result.error for result in invalid} == {"malformed"}


def test_invalid_utf8_is_malformed(spark):
    assert decode(spark, "lines", [b'{"a":"\xff"}'], "binary")[0].error == "malformed"


def test_route_is_validated_before_body(spark):
    assert [result.error for result in decode(spark, "Lines", [None, "{}"])] == [
        "unknown_route"
    ] * 2
    assert [result.error for result in decode(spark, "counts", [None, ""])] == [
        "empty"
    ] * 2


def test_decodes_lines_body(spark):
    examples = {
        ' {"9":"x", "2":"y", "\\u0039":"z"}\n': ["z", "y"],
        '{"a":1,"a":""}': [""],
        '{"a":"\\ud83d"}': ["?"],
        "{}": [],
        '{"a":"x","a":1}': "bad_value",
        '{"a":null}': "bad_value",
        '{"a":["x"]}': "bad_value",
        '{"a":' + "9" * 5000 + "}": "bad_value",
    }
    assert [
        result.error or result.texts for result in decode(spark, "lines", examples)
    ] == list(examples.values())


def test_decodes_counts_body(spark):
    examples = {
        '{"lines":{"a":0,"b":2.7},"a":5,"c":1}': {"a": 5, "b": 2},
        '{"lines":{"a":-1.9,"lines":2},"a":"5"}': {"a": -1, "lines": 2},
        '{"lines":{"a":1},"lines":{"b":1,"b":12e1},"c":1e999}': {"b": 120},
        '{"lines":{"a":9223372036854775807.9,"b":-9223372036854775808}}': {
            "a": 2**63 - 1,
            "b": -(2**63),
        },
        '{"lines":{"a":0.99999999999999999999,"b":1e-99999999999999999999}}': {
            "a": 0,
            "b": 0,
        },
        '{"lines":{}}': {},
        '{"lines":{"a":1},"a":9223372036854775808}': "bad_value",
        '{"lines":{"a":1e99999999999999999999}}': "bad_value",
        '{"lines":{"a":true}}': "bad_value",
        '{"lines":{"\\ud83d":"x","?":1}}': "bad_value",
        '{"lines":"{}"}': "bad_value",
        "{}": "bad_value",
    }
    results = decode(spark, "counts", examples)
    assert [
        result.error or dict(zip(result.texts, result.freqs)) for result in results
    ] == list(examples.values())


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.dictionaries(st.text(), st.text()), min_size=15), st.booleans())
def test_string_valued_objects_round_trip(spark, payloads, ensure_ascii):
    bodies = [json.dumps(payload, ensure_ascii=ensure_ascii) for payload in payloads]
    results = decode(spark, "lines", bodies)
    assert [result.texts for result in results] == [
        list(payload.values()) for payload in payloads
    ]
