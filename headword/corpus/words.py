"""Corpus transformations shared by the analyses. Per-text processing is done within each text's row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    explode,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from headword.functions.language import resolve_language
from headword.functions.text import is_word, mask_non_words, tokenize
from headword.operators.lexicon import Lexicon


def resolve_text_languages(texts: DataFrame) -> DataFrame:
    """Drop rows with a null ``lang`` or ``text`` and resolve language aliases in ``lang``."""
    has_lang_and_text = col("lang").isNotNull() & col("text").isNotNull()
    return texts.filter(has_lang_and_text).withColumn(
        "lang", resolve_language(col("lang"))
    )


def count_forms(texts: DataFrame) -> DataFrame:
    """Count tokens as ``(form, lang, freq)``, so that each form needs to be looked up only once."""
    tokens = resolve_text_languages(texts).select(
        "lang", explode(tokenize("text")).alias("form")
    )
    return tokens.groupBy("form", "lang").agg(count("*").alias("freq"))


def count_words_with_lemmas(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count each distinct word and look up its lemma, returning ``(form, lang, freq, lemma, known)``."""
    return lexicon.lookup_vocabulary(count_forms(texts).filter(is_word("form")))


def lemmatize_words(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with the arrays ``words`` and ``lemmas``: one element per token, null for non-words."""
    words = (
        resolve_text_languages(texts)
        .withColumn("words", mask_non_words(tokenize("text")))
        .drop("text")
    )
    return lexicon.lookup_lists(words, col("words"))


def _group_lemma_runs(
    texts: DataFrame,
    lemma_at: Callable[[Column], Column],
    summarize_run: Callable[..., Column],
) -> DataFrame:
    """Collapse runs of equal lemmas in column ``ordered`` into ``terms``, using ``summarize_run(start, length)``."""

    def run_start(_: Column, index: Column) -> Column:
        return when(~lemma_at(index).eqNullSafe(lemma_at(index - 1)), index)

    def build_term(start: Column, index: Column) -> Column:
        end = coalesce(get("starts", index + 1), size("ordered"))
        return struct(lemma_at(start).alias("lemma"), summarize_run(start, end - start))

    with_run_starts = texts.withColumn(
        "starts", array_compact(transform("ordered", run_start))
    )
    return with_run_starts.select(
        "text_id", "lang", transform("starts", build_term).alias("terms")
    )


def collect_lemma_positions(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(text_id, lang, terms)`` per text, with one ``struct<lemma, positions>`` per distinct word lemma."""
    indexed_lemmas = transform(
        "lemmas", lambda lemma, pos: struct(lemma.alias("lemma"), pos.alias("pos"))
    )
    sorted_lemmas = sort_array(
        F.filter(indexed_lemmas, lambda word: word["lemma"].isNotNull())
    )
    return _group_lemma_runs(
        lemmatize_words(texts, lexicon).withColumn("ordered", sorted_lemmas),
        lambda index: get("ordered", index)["lemma"],
        lambda start, length: F.slice("ordered", start + 1, length)["pos"].alias(
            "positions"
        ),
    )


def lemma_bags(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each text's bag of words as ``(text_id, lang, terms)``, with one ``struct<lemma, tf>`` per lemma."""
    return _group_lemma_runs(
        lemmatize_words(texts, lexicon).withColumn(
            "ordered", sort_array(array_compact("lemmas"))
        ),
        lambda index: get("ordered", index),
        lambda start, length: length.alias("tf"),
    )
