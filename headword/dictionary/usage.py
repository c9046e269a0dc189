"""Dictionary coverage and usage reports for a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from headword.corpus.words import resolve_text_languages
from headword.functions.arrays import array_lag, zip_named
from headword.functions.text import is_word, tokenize
from headword.operators.lexicon import Lexicon
from headword.operators.texts import explode_lemmas
from headword.plans.joins import lookup_join
from headword.plans.ranking import top_n_per_group


def coverage(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count known and changed tokens per language, and the vocabulary size before and after lemmatization.

    Returns ``(lang, n_texts, n_tokens, n_known, n_changed, n_forms, n_lemmas, coverage)``.
    """
    # Count each text once via its first token; the outer explode keeps an empty text as one row with a null form.
    tokens = resolve_text_languages(texts).select(
        "lang", posexplode_outer(tokenize("text")).alias("pos", "form")
    )
    form_counts = tokens.groupBy("lang", "form").agg(
        count_if(coalesce("pos", lit(0)) == 0).alias("n_texts"),
        count("pos").alias("n_tokens"),
    )
    form_metrics = lexicon.lookup_vocabulary(form_counts).withColumns(
        {
            "n_known": when(col("known"), col("n_tokens")).otherwise(0),
            "n_changed": when(col("lemma") != col("form"), col("n_tokens")).otherwise(
                0
            ),
            "n_forms": col("form").isNotNull().cast("long"),
        }
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_texts", "n_tokens", "n_known", "n_changed", "n_forms")
    ]
    per_lemma = form_metrics.groupBy("lang", "lemma").agg(*sum_exprs)
    per_language = per_lemma.groupBy("lang").agg(
        *sum_exprs, count("lemma").alias("n_lemmas")
    )
    return per_language.withColumn("coverage", try_divide("n_known", "n_tokens"))


def filter_unknown_words(forms: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep rows whose ``form`` is an out-of-vocabulary word in a language that has a dictionary."""
    join_keys = ["form", "lang"]
    known = lexicon.entries.select(*join_keys)
    unknown = lookup_join(
        lexicon.served_rows(forms),
        known,
        join_keys,
        "left_anti",
        small=lexicon.is_small,
    )
    return unknown.filter(is_word("form"))


def _explode_form_occurrences(texts: DataFrame) -> DataFrame:
    """Explode texts to one ``form`` row per token; ``once_per_text`` flags one occurrence of each form per text."""
    sorted_forms = (
        resolve_text_languages(texts)
        .withColumn("forms", sort_array(tokenize("text")))
        .drop("text")
    )
    exploded = sorted_forms.select(
        "*", inline(zip_named(form="forms", previous=array_lag("forms", 1)))
    )
    return exploded.withColumn(
        "once_per_text", ~col("form").eqNullSafe(col("previous"))
    ).drop("forms", "previous")


def top_unknown_forms(
    texts: DataFrame, lexicon: Lexicon, limit: int = 200
) -> DataFrame:
    """Rank the most frequent out-of-vocabulary words per language, as candidates for new dictionary entries.

    Returns ``(lang, form, place, freq, n_texts, n_batches)``.
    """
    counts = (
        filter_unknown_words(_explode_form_occurrences(texts), lexicon)
        .groupBy("lang", "form")
        .agg(
            count("*").alias("freq"),
            count_if("once_per_text").alias("n_texts"),
            count_distinct("batch_id").alias("n_batches"),
        )
    )
    top_forms = top_n_per_group(counts, ["lang"], [desc("freq"), "form"], limit)
    return top_forms.select("lang", "form", "place", "freq", "n_texts", "n_batches")


def ambiguous_forms_in_use(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the corpus forms that have multiple lemmas, as ``(lang, form, lemma, chosen, freq, n_texts)``.

    There is one row per candidate lemma, and ``chosen`` flags the one that lookup returns.
    """
    join_keys = ["lang", "form"]
    form_counts = (
        lookup_join(
            _explode_form_occurrences(texts),
            lexicon.ambiguous.select(*join_keys),
            join_keys,
            "left_semi",
            small=lexicon.is_small,
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("freq"), count_if("once_per_text").alias("n_texts"))
    )
    candidates = form_counts.join(lexicon.ambiguous, join_keys).select(
        "*", posexplode("candidates").alias("rank", "lemma")
    )
    return candidates.select(
        *join_keys, "lemma", (col("rank") == 0).alias("chosen"), "freq", "n_texts"
    )


def changed_token_sample(
    texts: DataFrame, lexicon: Lexicon, size: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample the tokens changed by lemmatization in each language, for manual review.

    Tokens are sampled by a hash of their text id and position, so the result does not depend on
    row order. Returns ``(text_id, pos, lang, token, lemma)``.
    """
    tokens = explode_lemmas(
        resolve_text_languages(texts).select("text_id", "lang", "text"), lexicon
    )
    changed = tokens.filter(col("lemma") != col("token"))
    sample_key = xxhash64(lit(seed), "text_id", "pos")
    sampled = top_n_per_group(changed, ["lang"], [sample_key, "text_id", "pos"], size)
    return sampled.select("text_id", "pos", "lang", "token", "lemma")
