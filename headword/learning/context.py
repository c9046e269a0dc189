"""Lemma disambiguation based on neighbouring words.

The model is naive Bayes. A lemma's suffix is a proxy for its part of speech, so every labelled token
contributes neighbour-suffix co-occurrence counts. These generalize to ambiguous words that never
appear in the training sentences.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log1p,
    lower,
    posexplode,
    right,
    stack,
)

from headword.functions.arrays import array_lead, array_lag, best_by, zip_named
from headword.functions.language import resolve_language
from headword.operators.lexicon import Lexicon
from headword.plans.joins import lookup_join
from headword.plans.lineage import pin
from headword.sources.table import Table

SUFFIX_LENGTHS = (2, 4)
# A neighbour needs roughly this many observations to outweigh the prior probability of a suffix.
SMOOTHING = 10

_FEATURE_COLS = ["lang", "kind", "cue", "target"]
_FORM_FEATURE_KIND = "form"


def _explode_tokens_with_context(sentences: DataFrame) -> DataFrame:
    """Return one row per token with its ``pos``, its struct fields and the forms ``before`` and ``after`` it."""
    forms = col("tokens.form")
    context_windows = zip_named(
        token="tokens", before=array_lag(forms, 1), after=array_lead(forms, 1)
    )
    lang = resolve_language(col("lang")).alias("lang")
    exploded = sentences.select(
        "sentence_id", lang, posexplode(context_windows).alias("pos", "window")
    )
    return exploded.select(
        "sentence_id", "lang", "pos", "window.token.*", "window.before", "window.after"
    )


def _explode_features() -> Column:
    """Explode a token and ``lemma`` into ``(kind, cue, target)`` rows: feature type, observed value and target."""
    features = [(_FORM_FEATURE_KIND, col("form"), col("lemma"))]
    for side in ("before", "after"):
        neighbour = coalesce(lower(side), lit(""))
        features += [
            (f"{side} {n}", neighbour, right("lemma", lit(n))) for n in SUFFIX_LENGTHS
        ]
    fields = [
        field for kind, cue, target in features for field in (lit(kind), cue, target)
    ]
    return stack(lit(len(features)), *fields).alias("kind", "cue", "target")


@dataclass(frozen=True)
class ContextModel:
    """``weights`` holds each feature's log-odds contribution to a lemma's score; unseen features contribute zero."""

    weights: DataFrame

    @classmethod
    def learn(cls, sentences: DataFrame) -> ContextModel:
        """Train a model on the labelled tokens of ``sentences``."""
        labelled = _explode_tokens_with_context(sentences).dropna(
            subset=["form", "lemma"]
        )
        counts = pin(
            labelled.select("lang", _explode_features()).groupBy(*_FEATURE_COLS).count()
        )
        form_counts, neighbour_counts = (
            counts.filter((col("kind") == _FORM_FEATURE_KIND) == is_form)
            for is_form in (True, False)
        )

        suffix_counts = pin(
            neighbour_counts.groupBy("lang", "kind", "target").agg(
                F.sum("count").alias("with_ending")
            )
        )
        totals = suffix_counts.groupBy("lang", "kind").agg(
            F.sum("with_ending").alias("n_tokens")
        )
        suffix_counts = lookup_join(suffix_counts, totals, ["lang", "kind"])
        prior_count = SMOOTHING * col("with_ending") / col("n_tokens")
        neighbour_weights = lookup_join(
            neighbour_counts, suffix_counts, ["lang", "kind", "target"]
        ).select(
            *_FEATURE_COLS,
            (log1p(col("count") / prior_count) / len(SUFFIX_LENGTHS)).alias("weight"),
        )
        return cls(
            neighbour_weights.unionByName(
                form_counts.select(*_FEATURE_COLS, log1p("count").alias("weight"))
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ContextModel:
        return cls(Table(spark, path).read())

    def save(self, path: str) -> Table:
        return Table(self.weights.sparkSession, path).replace(self.weights)

    def choose(self, sentences: DataFrame, lexicon: Lexicon) -> DataFrame:
        """Predict a lemma for every token with multiple candidates in ``lexicon``, ignoring any labels.

        Returns ``(sentence_id, pos, lang, form, chosen)``. If no feature matches, the smallest lemma
        is chosen, as in a plain lookup.
        """
        tokens = _explode_tokens_with_context(sentences).drop("lemma")
        ambiguous_tokens = lookup_join(
            tokens, lexicon.ambiguous, ["lang", "form"], small=lexicon.is_small
        )
        token_cols = ["sentence_id", "pos", "lang", "form"]
        candidate_features = ambiguous_tokens.withColumn(
            "lemma", explode("candidates")
        ).select(*token_cols, "lemma", _explode_features())
        # Sum the weights as scaled integers so that the result does not depend on aggregation order.
        score = coalesce(F.sum((1e6 * col("weight")).cast("long")), lit(0))
        return (
            lookup_join(candidate_features, self.weights, _FEATURE_COLS, "left")
            .groupBy(*token_cols, "lemma")
            .agg(score.alias("score"))
            .groupBy(*token_cols)
            .agg(best_by("lemma", "score").alias("chosen"))
            .withColumn("pos", col("pos").cast("long"))
        )
