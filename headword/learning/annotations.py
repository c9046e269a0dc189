"""Dictionary training and evaluation using annotated sentences."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, explode, inline, lit, when

from headword.functions.arrays import best_by
from headword.functions.language import model_name, resolve_language
from headword.operators.lexicon import Lexicon
from headword.plans.joins import lookup_join
from headword.plans.lineage import pin

TRAIN = "train"
TEST = "test"


def filter_fold(sentences: DataFrame, fold: str) -> DataFrame:
    """Return the sentences in the given fold."""
    return sentences.filter(col("fold") == fold)


def extract_annotated_tokens(sentences: DataFrame) -> DataFrame:
    """Return one ``(lang, form, lemma)`` row per token with a non-null form, with ``lang`` resolved."""
    tokens = sentences.select(
        resolve_language(col("lang")).alias("lang"), inline("tokens")
    )
    return tokens.filter(col("form").isNotNull())


def extract_labelled_tokens(sentences: DataFrame) -> DataFrame:
    """Return the rows from :func:`extract_annotated_tokens` that have a lemma label."""
    return extract_annotated_tokens(sentences).filter(col("lemma").isNotNull())


def build_training_pairs(sentences: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Union usable lexicon entries and labelled training tokens into ``(lang, form, lemma)`` rows."""
    return lexicon.usable.unionByName(
        extract_labelled_tokens(filter_fold(sentences, TRAIN))
    )


def find_unseen_forms(sentences: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the distinct ``(lang, form)`` rows in the test fold that are absent from the training pairs."""
    key_cols = ["lang", "form"]
    test_forms = extract_annotated_tokens(filter_fold(sentences, TEST)).select(
        *key_cols, lit(False).alias("seen")
    )
    train_forms = build_training_pairs(sentences, lexicon).select(
        *key_cols, lit(True).alias("seen")
    )
    return (
        test_forms.unionByName(train_forms)
        .groupBy(*key_cols)
        .agg(bool_or("seen").alias("seen"))
        .filter("NOT seen")
        .drop("seen")
    )


def train_lexicon(sentences: DataFrame) -> DataFrame:
    """Map each form in the training fold to its most frequent label, breaking ties by the smallest label.

    Returns dictionary rows ``(lang, form, model, lemma)`` with ``support``, the number of the form's
    tokens with this label, and ``n_tokens``, its total number of labelled tokens.
    """
    label_counts = (
        extract_labelled_tokens(filter_fold(sentences, TRAIN))
        .groupBy("lang", "form", "lemma")
        .count()
    )
    top_labels = label_counts.groupBy("form", "lang").agg(
        best_by("lemma", "count").alias("lemma"),
        F.max("count").alias("support"),
        F.sum("count").alias("n_tokens"),
    )
    return top_labels.select(
        "lang",
        "form",
        model_name(col("lang")).alias("model"),
        "lemma",
        "support",
        "n_tokens",
    )


def score_lexicons(sentences: DataFrame, lexicons: Mapping[str, Lexicon]) -> DataFrame:
    """Evaluate each named lexicon on the labelled tokens of the test fold, without retokenizing them.

    Returns ``(lang, dictionary, n_tokens, n_known, n_right, accuracy)``. An unknown form falls back to
    itself as the lemma, so it can still be correct. Identical tokens are aggregated first and looked up once.
    """
    label_counts = (
        extract_labelled_tokens(filter_fold(sentences, TEST))
        .groupBy("lang", "form", col("lemma").alias("label"))
        .count()
    )
    eval_df = label_counts.withColumn("dictionary", explode(lit(list(lexicons))))
    entry_dfs = [
        lexicon.entries.withColumn("dictionary", lit(name))
        for name, lexicon in lexicons.items()
    ]
    is_correct = coalesce("lemma", "form") == col("label")
    return (
        eval_df.join(
            reduce(DataFrame.unionByName, entry_dfs),
            ["form", "lang", "dictionary"],
            "left",
        )
        .groupBy("lang", "dictionary")
        .agg(
            F.sum("count").alias("n_tokens"),
            F.sum(when(col("lemma").isNotNull(), col("count")).otherwise(0)).alias(
                "n_known"
            ),
            F.sum(when(is_correct, col("count")).otherwise(0)).alias("n_right"),
        )
        .withColumn("accuracy", col("n_right") / col("n_tokens"))
    )


def score_proposed_entries(sentences: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Evaluate the trained entries that are missing from ``lexicon`` or conflict with it.

    Returns ``(lang, form, old_lemma, new_lemma, right_before, right_after, published)``. The two counts
    are the language's correctly lemmatized test tokens before and after applying all its proposals;
    ``published`` is true if the count increases.
    """
    join_keys = ["form", "lang"]
    existing = lexicon.entries.select(*join_keys, col("lemma").alias("old_lemma"))
    trained = train_lexicon(sentences).select(
        *join_keys, col("lemma").alias("new_lemma")
    )
    proposals = pin(
        trained.join(existing, join_keys, "left").filter(
            ~col("old_lemma").eqNullSafe(col("new_lemma"))
        )
    )

    def count_correct(*prediction_cols: str) -> Column:
        return F.sum(
            when(coalesce(*prediction_cols, "form") == col("lemma"), col("count"))
        )

    label_counts = (
        extract_labelled_tokens(filter_fold(sentences, TEST))
        .groupBy(*join_keys, "lemma")
        .count()
    )
    eval_df = label_counts.join(existing, join_keys, "left").join(
        proposals.drop("old_lemma"), join_keys, "left"
    )
    scores = eval_df.groupBy("lang").agg(
        count_correct("old_lemma").alias("right_before"),
        count_correct("new_lemma", "old_lemma").alias("right_after"),
    )
    scored = lookup_join(proposals, pin(scores), ["lang"], "left").fillna(0)
    published = (col("right_after") > col("right_before")).alias("published")
    return scored.select(
        "lang",
        "form",
        "old_lemma",
        "new_lemma",
        "right_before",
        "right_after",
        published,
    )


def find_disputed_entries(
    sentences: DataFrame, lexicon: Lexicon, min_tokens: int = 2
) -> DataFrame:
    """Find entries whose form is more often annotated with a different lemma, across all folds.

    A label needs at least ``min_tokens`` tokens, so that a single annotation error does not flag an entry.
    Returns ``(lang, form, lemma, label, n_lemma, n_label)``: the lookup result, the most frequent label,
    and the number of tokens annotated with each.
    """
    label_counts = (
        extract_labelled_tokens(sentences)
        .groupBy("form", "lang", col("lemma").alias("label"))
        .count()
    )
    return (
        lexicon.lookup_vocabulary(label_counts)
        .filter("known")
        .groupBy("form", "lang", "lemma")
        .agg(
            best_by("label", "count").alias("label"),
            F.sum(when(col("label") == col("lemma"), col("count")).otherwise(0)).alias(
                "n_lemma"
            ),
            F.max("count").alias("n_label"),
        )
        .filter((col("n_label") > col("n_lemma")) & (col("n_label") >= min_tokens))
        .select("lang", "form", "lemma", "label", "n_lemma", "n_label")
    )
