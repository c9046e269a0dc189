"""Strict decoding of JSON request bodies.

Spark's JSON functions are too lenient for this: they ignore text after the closing brace and lose
precision on long numbers. Each body is therefore decoded once by Python's parser, in Arrow batches,
and all downstream processing uses the resulting columns.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

LINES_ROUTE = "lines"
COUNTS_ROUTE = "counts"
# The member of a counts body whose keys are the terms.
TERMS_MEMBER = "lines"

_SPARK_TYPE = "struct<error: string, texts: array<string>, freqs: array<bigint>>"
_ARROW_TYPE = pa.struct(
    {
        "error": pa.string(),
        "texts": pa.list_(pa.string()),
        "freqs": pa.list_(pa.int64()),
    }
)
# Consumes string literals, even unterminated ones, so that only brackets outside strings match as brackets.
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*+"?|[][{}]', re.DOTALL)
# Only the body and its members are read. More deeply nested values just need to be well formed.
_LEVELS_READ = 2


class _Number(str):
    """The raw text of a JSON number, which avoids rounding and is converted only when used as a count."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _encode_utf8(text: str) -> bytes:
    """Encode as UTF-8. Lone surrogate escapes are valid JSON but cannot be encoded, so they become ``?``."""
    return text.encode("utf-8", "replace")


def _parse_count(outer_value: object, inner_value: object) -> int | None:
    """Return the integer part of the first numeric argument, or None if there is none or it overflows int64."""
    number = outer_value if type(outer_value) is _Number else inner_value
    if type(number) is not _Number:
        return None
    # Check the approximate magnitude first, so that an exponent such as 1e999999999 is never expanded.
    magnitude = abs(float(number))
    if magnitude > 2.0**64:
        return None
    integer_part = int(Decimal(number)) if magnitude >= 1 else 0
    return integer_part if -(2**63) <= integer_part < 2**63 else None


def _read_lines(members: dict) -> dict:
    if any(type(value) is not str for value in members.values()):
        return {"error": "bad_value"}
    return {"texts": [_encode_utf8(value) for value in members.values()]}


def _read_counts(members: dict) -> dict:
    terms = members.get(TERMS_MEMBER)
    if not isinstance(terms, dict):
        return {"error": "bad_value"}
    freqs = [
        _parse_count(members.get(term), inner_value)
        for term, inner_value in terms.items()
    ]
    if None in freqs:
        return {"error": "bad_value"}
    counts = dict(zip(map(_encode_utf8, terms), freqs))
    return {"texts": list(counts), "freqs": list(counts.values())}


def _collapse_nested_json(parser: json.JSONDecoder, text: str) -> str:
    """Validate deeply nested values iteratively, innermost first, and replace them with empty arrays."""
    stack, start = [[]], 0
    for match in _STRING_OR_BRACKET.finditer(text):
        if match[0] in ("[", "{"):
            stack[-1].append(text[start : match.start()])
            stack.append([])
            start = match.start()
        elif match[0] in ("]", "}") and len(stack) > 1:
            value = "".join(stack.pop()) + text[start : match.end()]
            start = match.end()
            parser.decode(value)
            stack[-1].append("[]" if len(stack) > _LEVELS_READ else value)
    if len(stack) > 1:
        raise ValueError("A bracket is never closed.")
    return "".join(stack[0]) + text[start:]


def _parse(parser: json.JSONDecoder, text: str) -> object:
    try:
        return parser.decode(text)
    except RecursionError:
        return parser.decode(_collapse_nested_json(parser, text))


def _decode(parser: json.JSONDecoder, route: str | None, body: bytes | None) -> dict:
    if route not in (LINES_ROUTE, COUNTS_ROUTE):
        return {"error": "unknown_route"}
    if not body:
        return {"error": "empty"}
    try:
        members = _parse(parser, body.decode("utf-8"))
    except ValueError:
        return {"error": "malformed"}
    if not isinstance(members, dict):
        return {"error": "malformed"}
    return _read_lines(members) if route == LINES_ROUTE else _read_counts(members)


def _decode_batch(routes: pa.Array, bodies: pa.Array) -> pa.Array:
    parser = json.JSONDecoder(
        parse_int=_Number, parse_float=_Number, parse_constant=_reject_constant
    )
    requests = zip(routes.to_pylist(), bodies.to_pylist())
    return pa.array(
        [_decode(parser, route, body) for route, body in requests], _ARROW_TYPE
    )


def decode_body(route: Column, body: Column) -> Column:
    """Decode a request body into ``struct<error, texts, freqs>`` without raising on invalid input.

    ``error`` is null, ``unknown_route``, ``empty``, ``malformed`` or ``bad_value``. On success,
    ``texts`` lists the lines or terms in document order, and on the counts route ``freqs``
    lists the term counts. A duplicate key keeps its first position and its last value.
    """
    # Marked non-deterministic so that a filter on the error does not decode every body a second time.
    decode_udf = arrow_udf(_decode_batch, _SPARK_TYPE).asNondeterministic()
    return decode_udf(make_valid_utf8(route), body.cast("binary"))
