"""Classify URLs with allow/block rules, falling back to logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from headword.llm.frames import restore_columns, set_aside

NGRAM_LENGTHS = (3, 4, 5)
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ALLOW, BLOCK = "allow", "block"


def _parse_url_parts(url: Column) -> dict[str, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return {"host": translate(host, UPPER_CASE, UPPER_CASE.lower()), "path": path}


def _char_ngrams(col_name: str) -> Column:
    """Return a column's overlapping n-grams, with boundary markers, prefixed by the first letter of its name."""
    padded = concat(lit("^"), lower(col_name), lit("$"))
    ngram_arrays = [
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."))
        for length in NGRAM_LENGTHS
    ]
    return transform(
        concat(*ngram_arrays), lambda ngram: concat(lit(col_name[0]), ngram)
    )


def _with_features(parsed: DataFrame, n_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="ngrams", outputCol="present", numFeatures=n_features, binary=True
    )
    hashed = hashing_tf.transform(
        parsed.withColumn("ngrams", concat(_char_ngrams("host"), _char_ngrams("path")))
    )
    return Normalizer(inputCol="present", outputCol="features").transform(hashed)


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return ``(length, verdict, rule)`` for the longest matching rule, or null. Ties resolve to block."""
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError(
            f"A rule is a host and a path, as in 'example.com/', and maps to {ALLOW!r} or {BLOCK!r}."
        )

    def match_rule(rule: str, verdict: str) -> Column:
        host, slash, path = rule.partition("/")
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(slash + path)
        return when(is_match, struct(lit(len(rule)), lit(verdict), lit(rule)))

    matches = array(*[match_rule(*rule) for rule in rules.items()])
    return array_max(
        matches.cast("array<struct<length: int, verdict: string, rule: string>>")
    )


@dataclass(frozen=True)
class UrlFilter:
    """A URL classifier. Its ``model`` can be saved and loaded like any other Spark ML model."""

    model: LogisticRegressionModel

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        *,
        url_col: str = "url",
        label_col: str = "blocked",
        n_features: int = 1 << 16,
        penalty: float = 1e-4,
    ) -> UrlFilter:
        """Fit the model on all rows of a small table, where a label of true or 1 marks a URL to block.

        Rows with a null URL or label are dropped and the rest are deduplicated. One empty URL labelled
        as allowed is always added, so an empty table produces a filter that allows everything.
        """
        spark = labelled.sparkSession
        valid_df = (
            labelled.select(url_col, col(label_col).cast("double"))
            .toDF("url", "label")
            .dropna()
        )
        examples = valid_df.union(spark.range(1).select(lit(""), lit(0.0))).distinct()
        parsed = examples.withColumns(_parse_url_parts(col("url"))).coalesce(
            spark.sparkContext.defaultParallelism
        )
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, tol=1e-4
        )
        return cls(estimator.fit(_with_features(parsed, n_features)))

    def judge(
        self,
        pages: DataFrame,
        rules: Mapping[str, str] | None = None,
        *,
        threshold: float = 0.5,
        url_col: str = "url",
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` to each row, without a shuffle.

        ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule matches its host and all
        subdomains when its path is a prefix of the URL's path; the longest match takes precedence.
        If no rule matches, a URL is blocked when it scores at or above ``threshold``. Long URLs are
        not truncated. A URL that is null or has no ``://`` is scored with an empty host and path.
        """
        parsed = set_aside(pages, **_parse_url_parts(col(url_col)))
        scored = self.model.transform(_with_features(parsed, self.model.numFeatures))
        scored = scored.withColumns(
            {
                "score": vector_to_array("probability")[1],
                "match": _longest_matching_rule(rules or {}),
            }
        )
        model_verdict = when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
        return restore_columns(
            scored,
            host=col("host"),
            path=col("path"),
            rule=col("match.rule"),
            verdict=coalesce("match.verdict", model_verdict),
            score=col("score"),
        )
