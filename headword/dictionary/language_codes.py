"""Validate input language codes before a run. In this module's results, ``lang`` is the raw, unresolved code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit, size, when

from headword.functions.arrays import best_by
from headword.functions.language import model_name, resolve_language
from headword.functions.text import is_word, tokenize
from headword.operators.lexicon import Lexicon
from headword.plans.joins import lookup_join


def build_language_report(
    texts: DataFrame, stored: Lexicon, offered: Lexicon
) -> DataFrame:
    """Report how each language code in ``texts``, including null, resolves and whether it has a dictionary.

    Returns ``(lang, resolved_lang, model, n_texts, stored, offered)``, where ``lang`` is the raw code.
    """
    report = texts.groupBy("lang").agg(count("*").alias("n_texts"))
    report = report.withColumn("resolved_lang", resolve_language(col("lang")))
    for name, lexicon in (("stored", stored), ("offered", offered)):
        supported_langs = lexicon.languages.select(
            col("lang").alias("resolved_lang"), lit(True).alias(name)
        )
        report = report.join(supported_langs, "resolved_lang", "left").fillna(
            False, [name]
        )
    model = model_name(col("resolved_lang")).alias("model")
    return report.select("lang", "resolved_lang", model, "n_texts", "stored", "offered")


def suggest_languages(
    texts: DataFrame, lexicon: Lexicon, min_known: int = 3
) -> DataFrame:
    """Suggest a language for texts that match another dictionary much better than their declared one, if any.

    The language whose dictionary matches the most words is suggested if it matches at least ``min_known``
    words, at least half of the text's words, and over twice as many as the declared language. Returns
    ``(text_id, lang, suggested_lang, n_words, n_known, n_known_suggested)``.
    """
    words = (
        texts.select(
            "text_id",
            col("lang").alias("code"),
            F.filter(tokenize("text"), is_word).alias("words"),
        )
        .withColumn("n_words", size("words").cast("long"))
        .select("text_id", "code", "n_words", explode_outer("words").alias("form"))
    )
    text_keys = ["text_id", "code", "n_words"]
    matches = lookup_join(
        words, lexicon.entries.select("form", "lang"), ["form"], small=lexicon.is_small
    )
    declared_count = when(
        col("lang") == resolve_language(col("code")), col("count")
    ).otherwise(0)
    best_count = col("n_known_suggested")
    return (
        matches.groupBy(*text_keys, "lang")
        .count()
        .groupBy(*text_keys)
        .agg(
            best_by("lang", "count").alias("suggested_lang"),
            F.sum(declared_count).alias("n_known"),
            F.max("count").alias("n_known_suggested"),
        )
        .filter(
            (best_count >= min_known)
            & (2 * best_count >= col("n_words"))
            & (best_count > 2 * col("n_known"))
        )
        .select(
            "text_id",
            col("code").alias("lang"),
            "suggested_lang",
            "n_words",
            "n_known",
            best_count,
        )
    )
