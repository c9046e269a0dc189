"""Validate raw JSON requests, parse them into DataFrames and build their responses.

A request has a ``request_id``, a ``route``, a ``lang`` and a ``body``. For the ``lines`` route, the
body is an object of strings: ``{"7":"some text"}``. For the ``counts`` route, the terms are the keys
of the ``lines`` object. A term's count is the top-level number with the same key, falling back to
its value inside ``lines``: ``{"lines":{"cats":0},"cats":5}``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from headword.functions.arrays import zip_named
from headword.functions.json_text import json_member, json_object
from headword.functions.language import resolves_to_any
from headword.functions.request_body import COUNTS_ROUTE, LINES_ROUTE, decode_body
from headword.functions.text import utf16_sort_key
from headword.operators.lexicon import Lexicon
from headword.operators.texts import lemmatize_text_array
from headword.plans.copies import deduplicate_by_id


def deduplicate_requests(requests: DataFrame, route: str | None = None) -> DataFrame:
    """Deduplicate requests by ``request_id``, optionally filtering to ``route`` first."""
    if route is not None:
        requests = requests.filter(col("route") == route)
    return deduplicate_by_id(requests, "request_id")


def decode_requests(requests: DataFrame) -> DataFrame:
    """Add the ``error``, ``texts`` and ``freqs`` columns produced by :func:`decode_body`."""
    decoded_df = requests.withColumn("_decoded", decode_body(col("route"), col("body")))
    return decoded_df.select(*requests.columns, "_decoded.*")


def reject_unsupported_languages(
    decoded_df: DataFrame, languages: Iterable[str]
) -> DataFrame:
    """Set ``error`` to ``no_model`` for valid requests whose resolved language is not in ``languages``."""
    is_supported = resolves_to_any(col("lang"), languages)
    return decoded_df.withColumn(
        "error", coalesce("error", when(~is_supported, "no_model"))
    )


def get_accepted_requests(decoded_df: DataFrame) -> DataFrame:
    """Return the requests that have no error, with their original columns."""
    return decoded_df.filter(col("error").isNull()).drop("error", "texts", "freqs")


def get_rejected_requests(decoded_df: DataFrame) -> DataFrame:
    """Return the requests that have an error, with their original columns plus ``error``."""
    return decoded_df.filter(col("error").isNotNull()).drop("texts", "freqs")


def parse_lines(requests: DataFrame) -> DataFrame:
    """Parse valid ``lines`` requests into ``(request_id, line_no, lang, text)`` rows.

    Lines are numbered from 0 in document order; their JSON keys are discarded.
    """
    decoded_df = decode_requests(deduplicate_requests(requests, LINES_ROUTE))
    lines_df = decoded_df.select(
        "request_id", "lang", posexplode("texts").alias("line_no", "text")
    )
    return lines_df.select("request_id", col("line_no").cast("long"), "lang", "text")


def parse_term_counts(requests: DataFrame) -> DataFrame:
    """Parse valid ``counts`` requests into ``(request_id, term, lang, freq)`` rows."""
    decoded_df = decode_requests(deduplicate_requests(requests, COUNTS_ROUTE))
    terms_df = decoded_df.select(
        "request_id", "lang", inline(zip_named(term="texts", freq="freqs"))
    )
    return terms_df.select("request_id", "term", "lang", "freq")


def build_responses(decoded_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build ``(request_id, route, error, response)`` for each decoded request without exploding its row.

    A ``lines`` response maps "0", "1" and so on to the lemmatized lines. A ``counts`` response maps
    lemmas, in UTF-16 order, to the count of their first term. Requests with an error get a null response.
    """

    def add_sort_keys(item: Column) -> Column:
        return struct(
            utf16_sort_key(item["lemma"]).alias("key"),
            utf16_sort_key(item["term"]),
            item.alias("item"),
        )

    def format_first_count(entry: Column, index: Column) -> Column:
        is_first = ~entry["key"].eqNullSafe(get("ordered", index - 1)["key"])
        return when(
            is_first, json_member(entry["item"]["lemma"], entry["item"]["freq"])
        )

    items = zip_named(lemma="lemmatized", term="texts", freq="freqs")
    lines = transform("lemmatized", lambda line, index: json_member(index, line))
    members = when(col("route") == LINES_ROUTE, lines).otherwise(
        transform("ordered", format_first_count)
    )
    return (
        lemmatize_text_array(
            decoded_df, lexicon, when(col("error").isNull(), col("texts"))
        )
        .withColumn("ordered", sort_array(transform(items, add_sort_keys)))
        .select("request_id", "route", "error", json_object(members).alias("response"))
    )
