"""Lemma frequencies per language, batch and day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    desc,
    from_json,
    inline,
    is_valid_utf8,
    sort_array,
    to_json,
    when,
)

from headword.corpus.words import count_words_with_lemmas, lemmatize_words
from headword.functions.arrays import array_lag, best_by, zip_named
from headword.functions.utc import utc_date
from headword.operators.lexicon import Lexicon
from headword.plans.gathering import apply_colocated
from headword.plans.lineage import pin
from headword.plans.ranking import top_n_per_group

# With the default options, JSON containing a very long word is parsed as null.
STRICT_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "mode": "FAILFAST"}


def top_lemmas(texts: DataFrame, lexicon: Lexicon, limit: int = 100) -> DataFrame:
    """Return the most frequent lemmas per language as ``(lang, lemma, place, freq, n_forms, share)``.

    ``n_forms`` counts the lemma's distinct surface forms; ``share`` is its relative frequency in the language.
    """
    word_counts = count_words_with_lemmas(texts, lexicon)
    lemma_counts = pin(
        word_counts.groupBy("lang", "lemma").agg(
            F.sum("freq").alias("freq"), count("*").alias("n_forms")
        )
    )
    totals = lemma_counts.groupBy("lang").agg(F.sum("freq").alias("n_words"))
    top = top_n_per_group(lemma_counts, ["lang"], [desc("freq"), "lemma"], limit).join(
        totals, "lang"
    )
    return top.select(
        "lang",
        "lemma",
        "place",
        "freq",
        "n_forms",
        (col("freq") / col("n_words")).alias("share"),
    )


def _repartition_by_batch(texts: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition by batch and language, serializing ``words`` as JSON (about half the size of Spark arrays)."""
    json_cols = {"_lemmas": to_json("words.lemma"), "_forms": to_json("words.form")}
    # JSON would corrupt lemmas that are not valid UTF-8, so affected texts fall back to the original array.
    fallback_words = when(~is_valid_utf8(array_join("words.lemma", " ")), col("words"))
    shuffled = (
        texts.withColumns(json_cols)
        .withColumn("words", fallback_words)
        .repartition(n_tasks, "batch_id", "lang")
    )
    lemmas, forms = (
        from_json(name, "array<string>", STRICT_JSON_OPTIONS) for name in json_cols
    )
    return shuffled.withColumn(
        "words", coalesce("words", zip_named(lemma=lemmas, form=forms))
    ).drop(*json_cols)


def explode_word_occurrences(
    texts: DataFrame, lexicon: Lexicon, n_tasks: int | None = None
) -> DataFrame:
    """Explode texts into one row per word, with its ``form`` and ``lemma``.

    ``once_per_text`` flags one occurrence of each lemma per text, so counting the flags gives document
    frequency without shuffling text ids. If ``n_tasks`` is set, the output is partitioned by batch and
    language into that many partitions.
    """
    words = F.filter(
        zip_named(lemma="lemmas", form="words"), lambda word: word["form"].isNotNull()
    )
    with_sorted_words = (
        lemmatize_words(texts, lexicon)
        .withColumn("words", sort_array(words))
        .drop("lemmas")
    )
    if n_tasks:
        # Repartition after the lookup, because Spark loses partitioning information across it.
        with_sorted_words = _repartition_by_batch(with_sorted_words, n_tasks)
    lemmas = col("words.lemma")
    exploded = with_sorted_words.select(
        "*",
        inline(
            zip_named(form="words.form", lemma=lemmas, previous=array_lag(lemmas, 1))
        ),
    )
    return exploded.withColumn(
        "once_per_text", ~col("lemma").eqNullSafe(col("previous"))
    ).drop("words", "previous")


def _count_by_batch(
    texts: DataFrame, lexicon: Lexicon, n_tasks: int | None = None
) -> DataFrame:
    group_cols = ["lemma", "lang", "batch_id"]
    return (
        explode_word_occurrences(texts, lexicon, n_tasks)
        .groupBy(*group_cols, "form")
        .agg(count("*").alias("form_freq"), count_if("once_per_text").alias("n_marked"))
        .groupBy(*group_cols)
        .agg(
            F.sum("form_freq").alias("freq"),
            F.sum("n_marked").alias("n_texts"),
            count("*").alias("n_forms"),
            best_by("form", "form_freq").alias("top_form"),
        )
        .select("batch_id", "lang", "lemma", "freq", "n_texts", "n_forms", "top_form")
    )


def batch_lemma_counts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count lemmas per batch, returning ``(batch_id, lang, lemma, freq, n_texts, n_forms, top_form)``.

    ``top_form`` is the lemma's most frequent surface form, for display; ties go to the form that sorts first.
    Small batches are shuffled once, as one row per text. Large batches are aggregated across many tasks.
    """
    return apply_colocated(
        partial(_count_by_batch, lexicon=lexicon), texts, "batch_id", "text"
    )


def daily_lemma_counts(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count words and texts per lemma and UTC date of ``written_at``, as ``(day, lang, lemma, freq, n_texts)``."""
    daily_texts = texts.select(utc_date("written_at").alias("day"), "lang", "text")
    grouped = explode_word_occurrences(daily_texts, lexicon).groupBy(
        "day", "lang", "lemma"
    )
    return grouped.agg(
        count("*").alias("freq"), count_if("once_per_text").alias("n_texts")
    )
