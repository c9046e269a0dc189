"""Suggest dictionary entries for unknown compound words by longest-suffix matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    left,
    lit,
    right,
    sequence,
    when,
)

from headword.corpus.words import count_words_with_lemmas
from headword.operators.lexicon import Lexicon
from headword.plans.joins import lookup_join
from headword.plans.lineage import pin
from headword.plans.ranking import max_row_per_key


def split_compounds(
    texts: DataFrame, lexicon: Lexicon, min_head: int = 3, min_tail: int = 5
) -> DataFrame:
    """Split unknown words into a ``head`` and the longest ``tail`` that is a known form.

    Only the tail of a compound inflects, so ``lemma`` is the unchanged head followed by the tail's
    lemma. The head need not be in the dictionary, as it is often a bare stem. Returns
    ``(lang, form, head, tail, lemma, freq)``.
    """
    length = F.length("form")
    tail_length = col("tail_length")
    # Cap tails at the longest entry's length, so that tokens with thousands of characters stay cheap.
    max_form_lengths = lexicon.usable.groupBy("lang").agg(
        F.max(length).alias("longest")
    )
    max_tail = least(length - min_head, col("longest"))
    splits = (
        lookup_join(
            pin(count_words_with_lemmas(texts, lexicon).filter("NOT known")),
            max_form_lengths,
            ["lang"],
        )
        .withColumn(
            "tail_length",
            explode(when(max_tail >= min_tail, sequence(lit(min_tail), max_tail))),
        )
        .withColumns(
            {
                "head": left("form", length - tail_length),
                "tail": right("form", tail_length),
            }
        )
    )
    best_splits = max_row_per_key(
        lexicon.lookup(splits, "tail").filter("known"),
        ["form", "lang"],
        ["tail_length"],
    )
    return best_splits.select(
        "lang", "form", "head", "tail", concat("head", "lemma").alias("lemma"), "freq"
    )
