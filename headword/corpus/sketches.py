"""Approximate corpus statistics from fixed-size sketches, for when exact aggregation is too expensive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
)

from headword.corpus.phrases import extract_lemma_bigrams
from headword.corpus.words import resolve_text_languages
from headword.functions.pairs import pack_pair, unpack_pair
from headword.functions.text import tokenize
from headword.functions.utc import utc_date
from headword.operators.lexicon import Lexicon
from headword.plans.ranking import fan_in_bucket

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations out.
HLL_REGISTER_BITS = 14
# The error of a frequent-items sketch tracking m items is at most this factor times the total count, divided by m.
FREQUENT_ITEMS_ERROR = 2.625


def _summary_merge_exprs() -> list[Column]:
    return [
        F.sum("n_tokens").alias("n_tokens"),
        hll_union_agg("forms").alias("forms"),
        hll_union_agg("lemmas").alias("lemmas"),
    ]


def daily_summaries(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute ``n_tokens`` and HyperLogLog sketches ``forms`` and ``lemmas`` per language and UTC day of ``arrived_at``."""
    dated_texts = resolve_text_languages(texts).select(
        "lang", utc_date("arrived_at").alias("day"), "text"
    )
    tokens = dated_texts.select("lang", "day", explode(tokenize("text")).alias("token"))
    # Hash the strings first, because the sketch would ignore an empty lemma.
    partial_summaries = (
        lexicon.lookup(tokens)
        .withColumn("lane", fan_in_bucket())
        .groupBy("lang", "day", "lane")
        .agg(
            count("*").alias("n_tokens"),
            hll_sketch_agg(xxhash64("token"), HLL_REGISTER_BITS).alias("forms"),
            hll_sketch_agg(xxhash64("lemma"), HLL_REGISTER_BITS).alias("lemmas"),
        )
    )
    return partial_summaries.groupBy("lang", "day").agg(*_summary_merge_exprs())


def estimate_vocabulary(
    summaries: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Estimate distinct form and lemma counts for a date range, using only :func:`daily_summaries` output.

    Returns ``(lang, day, n_tokens, approx_forms, approx_lemmas)``: one row per day, plus a rollup row
    with a null day for the whole range, in which a string seen on several days counts once.
    """
    if first_day is not None:
        summaries = summaries.filter(col("day") >= first_day)
    if last_day is not None:
        summaries = summaries.filter(col("day") <= last_day)
    merged = summaries.groupingSets([["lang", "day"], ["lang"]], "lang", "day").agg(
        *_summary_merge_exprs()
    )
    return merged.select(
        "lang",
        "day",
        "n_tokens",
        hll_sketch_estimate("forms").alias("approx_forms"),
        hll_sketch_estimate("lemmas").alias("approx_lemmas"),
    )


def frequent_pairs(
    texts: DataFrame, lexicon: Lexicon, one_in: int = 5000, min_freq: int = 4
) -> DataFrame:
    """Find frequent lemma bigrams per language in a single pass that shuffles only sketches.

    Let T be the greater of ``min_freq`` and ``n_pairs / one_in``. Every pair that occurs at least T
    times is returned, and none that occurs fewer than T/2 times. ``approx_freq`` never underestimates
    and overestimates by at most T/2. Returns ``(lang, first_lemma, second_lemma, approx_freq, n_pairs)``.
    """
    max_tracked = lit(int(2 * one_in * FREQUENT_ITEMS_ERROR) + 1)
    packed = pack_pair(col("first_lemma"), col("second_lemma"))
    sketches = (
        extract_lemma_bigrams(texts, lexicon)
        .withColumn("lane", fan_in_bucket())
        .groupBy("lang", "lane")
        .agg(
            count("*").alias("n_pairs"),
            call_function("approx_top_k_accumulate", packed, max_tracked).alias(
                "sketch"
            ),
        )
        .groupBy("lang")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    # At most 2 * one_in pairs can occur T/2 times each, so k = 2 * one_in covers all of them.
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    estimates = sketches.select(
        "lang", "n_pairs", inline(top_k).alias("packed", "approx_freq")
    )
    frequent = estimates.filter(
        col("approx_freq") >= greatest(lit(min_freq), col("n_pairs") / one_in)
    )
    first, second = unpack_pair(col("packed"))
    return frequent.select(
        "lang",
        first.alias("first_lemma"),
        second.alias("second_lemma"),
        "approx_freq",
        "n_pairs",
    )
