"""Suggest dictionary entries for unknown words at edit distance 1 from a known form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    concat,
    explode,
    left,
    levenshtein,
    lit,
    sequence,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from headword.corpus.words import count_forms
from headword.functions.text import is_word
from headword.operators.lexicon import Lexicon
from headword.plans.joins import lookup_join
from headword.plans.lineage import pin


def _with_deletion_variants(words: DataFrame) -> DataFrame:
    """Emit one row for ``form`` itself and one per single-character deletion, hashed into ``variant``.

    Two words at edit distance 1 always share a variant. A variant is shared only by words within
    one insertion of it, so the join key is not skewed, however many words have the same stem or
    suffix.
    """
    delete_pos = col("gap")
    variant = xxhash64(
        "lang", concat(left("form", delete_pos), substr("form", delete_pos + 2))
    )
    with_positions = words.withColumn(
        "gap", explode(sequence(lit(0), F.length("form")))
    )
    return with_positions.withColumn("variant", variant).drop("gap")


def find_nearest_known_forms(
    texts: DataFrame, lexicon: Lexicon, min_length: int = 5
) -> DataFrame:
    """Match unknown words to known forms that differ by one character insertion, deletion or substitution.

    Returns ``(lang, form, known_form, lemma, n_candidates, freq)``. ``known_form`` is the candidate
    that is most frequent in the corpus, with ties broken lexicographically.
    """
    entries = lexicon.entries.drop("model")
    vocabulary = pin(
        count_forms(texts).join(entries, ["form", "lang"], "full").fillna(0, ["freq"])
    )
    vocabulary = vocabulary.withColumn("length", F.length("form"))
    known = vocabulary.filter(col("lemma").isNotNull())
    unknown = vocabulary.filter(
        col("lemma").isNull() & (col("length") >= min_length) & is_word("form")
    )
    # Very long tokens are expensive to expand into variants, and can only match an entry of similar length.
    length = col("length")
    candidate_lengths = known.select(
        "lang", explode(sequence(length - 1, length + 1)).alias("length")
    ).distinct()
    unknown = lookup_join(unknown, candidate_lengths, ["lang", "length"], "left_semi")

    candidate = struct((-col("freq")).alias("rarity"), "form", "lemma", "lang")
    known_variants = _with_deletion_variants(known).select(
        "variant", candidate.alias("target")
    )
    # Spark's size estimate ignores the explode, so hint a sort-merge join to avoid broadcasting the variants.
    matches = (
        _with_deletion_variants(unknown.select("lang", "form", "freq"))
        .join(known_variants.hint("merge"), "variant")
        .filter(
            when(
                col("lang") == col("target.lang"), levenshtein("form", "target.form", 1)
            )
            == 1
        )
        .groupBy("form", "lang", "freq")
        .agg(collect_set("target").alias("targets"))
    )
    best_match = array_min("targets")
    n_candidates = size("targets").cast("long").alias("n_candidates")
    return matches.select(
        "lang",
        "form",
        best_match["form"].alias("known_form"),
        best_match["lemma"].alias("lemma"),
        n_candidates,
        "freq",
    )
