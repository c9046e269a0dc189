"""Lemma prediction for out-of-vocabulary words using per-language inflection patterns.

Every known form-lemma pair defines a *rewrite rule*: set the case, strip trailing characters, append a suffix.
The model records which rules occur with which word endings. For a new word, each of its endings
votes for the candidate lemmas that its rules produce. Longer endings get a higher weight, as do
candidates that are already known lemmas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    lower,
    sequence,
    split,
    substr,
    try_divide,
    upper,
    when,
    zip_with,
)

from headword.functions.arrays import best_by
from headword.plans.joins import fits_broadcast, lookup_join
from headword.plans.lineage import pin
from headword.sources.table import Table

# Vote multipliers, applied per character of the matched ending and for a known lemma, respectively.
WEIGHT_PER_CHARACTER = 3
KNOWN_LEMMA_WEIGHT = 300
# Added to an ending's count to avoid overconfident rules based on only one or two examples.
SMOOTHING = 2

_CONTEXT_COLS = ["lang", "shape", "ending"]
_REWRITE_COLS = ["casing", "cut", "suffix"]


def _case_shape(form: Column) -> Column:
    return (
        when(form == lower(form), "lower")
        .when(form == upper(form), "upper")
        .otherwise("mixed")
    )


def _apply_casing(form: Column, casing: Column) -> Column:
    capitalized = concat(upper(F.left(form, lit(1))), lower(substr(form, lit(2))))
    return (
        when(casing == "lower", lower(form))
        .when(casing == "capital", capitalized)
        .otherwise(form)
    )


def _common_prefix_length(first: Column, second: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    char_matches = zip_with(
        split(first, ""), split(second, ""), lambda left, right: left.eqNullSafe(right)
    )
    return least(
        array_position(array_append(char_matches, False), False).cast("int") - 1,
        length(first),
    )


def _explode_endings(
    words: DataFrame, min_length: Column, max_length: Column
) -> DataFrame:
    """Return one row per ``ending`` of ``form`` with ``min_length`` to ``max_length`` characters, inclusive."""
    max_length = least(length("form"), max_length)
    with_shape = words.withColumns(
        {"shape": _case_shape(col("form")), "lowered": lower("form")}
    )
    with_lengths = with_shape.withColumn(
        "length",
        explode(when(min_length <= max_length, sequence(min_length, max_length))),
    )
    return with_lengths.withColumn("ending", F.right("lowered", "length")).drop(
        "lowered", "length"
    )


@dataclass(frozen=True)
class InflectionModel:
    """``rules`` holds the ``confidence`` of each rewrite per ending; ``lemmas`` lists the known lemmas."""

    rules: DataFrame
    lemmas: DataFrame

    @classmethod
    def learn(
        cls, pairs: DataFrame, max_ending: int = 6, min_confidence: float = 0.01
    ) -> InflectionModel:
        """Train on ``(lang, form, lemma)`` rows, deduplicated because unseen words behave like rare ones.

        A rule matches up to ``max_ending`` trailing characters; a pair that changes more is treated as
        irregular and produces no rule. A rewrite whose share of an ending's examples is below
        ``min_confidence`` is dropped as label noise.
        """
        form, lemma = col("form"), col("lemma")
        has_same_prefix = F.left(form, lit(2)) == F.left(lemma, lit(2))
        casing = (
            when(lemma == lower(lemma), "lower")
            .when(has_same_prefix, "keep")
            .otherwise("capital")
        )
        rewrites = (
            pairs.select("lang", "form", "lemma")
            .distinct()
            .withColumn("casing", casing)
            .withColumn("recased", _apply_casing(form, col("casing")))
            .withColumn("kept", _common_prefix_length(col("recased"), lemma))
            .withColumns(
                {
                    "cut": length("recased") - col("kept"),
                    "suffix": substr(lemma, col("kept") + 1),
                }
            )
        )
        counts = pin(
            _explode_endings(rewrites, col("cut"), lit(max_ending))
            .groupBy(*_CONTEXT_COLS, *_REWRITE_COLS)
            .count()
        )
        totals = counts.groupBy(*_CONTEXT_COLS).agg(F.sum("count").alias("n_examples"))
        confidence = (col("count") / (col("n_examples") + SMOOTHING)).alias(
            "confidence"
        )
        with_totals = lookup_join(
            counts, totals, _CONTEXT_COLS, small=fits_broadcast(counts)
        )
        rules = with_totals.select(*_CONTEXT_COLS, *_REWRITE_COLS, confidence)
        return cls(
            rules.filter(col("confidence") >= min_confidence),
            pairs.select("lang", "lemma").distinct(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> InflectionModel:
        model_df = Table(spark, path).read()
        is_rule = col("lemma").isNull()
        return cls(
            model_df.filter(is_rule).drop("lemma"),
            model_df.filter(~is_rule).select("lang", "lemma"),
        )

    def save(self, path: str) -> Table:
        """Write rules and lemmas to a single table so that the model is replaced atomically."""
        model_df = self.rules.unionByName(self.lemmas, allowMissingColumns=True)
        return Table(model_df.sparkSession, path).replace(model_df)

    def guess(self, words: DataFrame) -> DataFrame:
        """Predict lemmas for distinct ``(lang, form)`` rows and return ``(lang, form, guess, confidence)``.

        ``confidence`` is the prediction's share of the weighted votes. A word that matches no rule falls
        back to itself as the lemma, with confidence 0.
        """
        [(max_length,)] = self.rules.agg(F.max(length("ending"))).collect()
        endings = _explode_endings(
            words.select("lang", "form"), lit(0), lit(max_length or 0)
        )
        with_rules = lookup_join(endings, self.rules, _CONTEXT_COLS, "left")
        recased = _apply_casing(col("form"), col("casing"))
        rewritten = concat(F.left(recased, length(recased) - col("cut")), "suffix")
        # Votes are scaled integers so that their sum does not depend on aggregation order.
        vote = (
            1e6 * col("confidence") * F.pow(lit(WEIGHT_PER_CHARACTER), length("ending"))
        ).cast("long")
        vote_totals = with_rules.groupBy(
            "lang", "form", coalesce(rewritten, "form").alias("lemma")
        ).agg(coalesce(F.sum(vote), lit(0)).alias("votes"))
        known_lemmas = self.lemmas.withColumn("weight", lit(KNOWN_LEMMA_WEIGHT))
        with_weights = lookup_join(vote_totals, known_lemmas, ["lang", "lemma"], "left")
        scored = with_weights.withColumn(
            "score", col("votes") * coalesce("weight", lit(1))
        )
        confidence = coalesce(try_divide(F.max("score"), F.sum("score")), lit(0.0))
        return scored.groupBy("lang", "form").agg(
            best_by("lemma", "score").alias("guess"), confidence.alias("confidence")
        )
