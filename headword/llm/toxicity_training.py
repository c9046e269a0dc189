"""Train a toxicity lexicon from labelled documents.

Words and stems that occur mostly in toxic texts are selected as candidates. A logistic regression
with non-negative weights then keeps the terms that predict the labels and drops those that
merely co-occur with them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    pmod,
    split,
    when,
    xxhash64,
)

from headword.llm.folding import TextNormalizer
from headword.llm.frames import low_memory_settings
from headword.llm.toxicity import (
    EXCEPTION_PHRASES,
    TermMatcher,
    ToxicityLexicon,
    length_factor,
)
from headword.plans.lineage import pin, scratch_scope

STEM_LENGTHS = range(4, 9)
# Minimum toxic document frequency and minimum odds ratio for a candidate term.
MIN_TOXIC_TEXTS = 2
MIN_ODDS_RATIO = 12
# Regularization strengths, in units of a single example's loss.
L1_PENALTY = 0.01
L2_PENALTY = 0.004
TOLERANCE = 1e-4


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return materialized ``(folded, toxic)`` rows, deduplicated by text and labelled by majority vote."""

    def normalize_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalizer = TextNormalizer()
        for texts in batches:
            yield pa.array(
                (normalizer(text.as_py()) for text in texts),
                pa.string(),
                size=len(texts),
            )

    sampled_labels = (
        labels.dropna().orderBy(xxhash64("id"), "toxic").limit(max_examples)
    )
    votes = (
        documents.join(broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(avg("toxic").alias("share"))
    )
    labelled = votes.select(
        arrow_udf(normalize_texts, "string")("text"),
        col("share") > 0.5,
        xxhash64("text"),
    )
    examples = pin(labelled.toDF("folded", "toxic", "lot"))
    # A labelled id can join to any number of texts, so limiting the labels alone does not bound the sample.
    return examples.filter(
        pmod("lot", lit(max(1, examples.count()))) < max_examples
    ).drop("lot")


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> list[str]:
    toxic, word, n_toxic, n_clean = map(col, ("toxic", "word", "n_toxic", "n_clean"))
    words = examples.select(
        toxic, explode(array_distinct(split("folded", " "))).alias("word")
    ).filter(word != "")
    counts = pin(
        words.groupBy(word).agg(
            count_if(toxic).alias("n_toxic"), count_if(~toxic).alias("n_clean")
        )
    )
    [(total_toxic, total_clean)] = counts.agg(F.sum(n_toxic), F.sum(n_clean)).collect()
    if not total_toxic or not total_clean:
        return []
    stems = [
        when(length(word) >= size, concat(left(word, lit(size)), lit("*")))
        for size in STEM_LENGTHS
    ]
    word_terms = counts.withColumn("term", explode(array_compact(array(word, *stems))))
    terms = word_terms.groupBy("term").agg(
        F.sum(n_toxic).alias("n_toxic"),
        F.sum(n_clean).alias("n_clean"),
        F.max(n_toxic).alias("commonest"),
        F.min(xxhash64(word)).alias("first_word"),
    )
    is_word_or_shared_stem = ~col("term").endswith("*") | (
        2 * col("commonest") < n_toxic
    )
    is_predictive = (n_toxic >= MIN_TOXIC_TEXTS) & (
        n_toxic * total_clean >= MIN_ODDS_RATIO * (n_clean + 0.5) * total_toxic
    )
    weighted_log_lift = n_toxic * log(
        n_toxic / (n_toxic + n_clean) * (total_toxic + total_clean) / total_toxic
    )
    # Among stems that match the same words, keep the longest to minimize false positives.
    equivalent_terms = terms.filter(is_word_or_shared_stem & is_predictive).groupBy(
        "first_word", n_toxic, n_clean
    )
    top_terms = (
        equivalent_terms.agg(F.max("term").alias("term"))
        .orderBy(weighted_log_lift.desc(), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]


def _extract_term_features(
    examples: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> pa.Table:
    """Return each example's label, matched term indices and length-normalized term counts."""

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms, exceptions)
        for batch in batches:
            matches = [
                (matcher.count(text), length_factor(text.count(" ") + 1))
                for text in batch["folded"].to_pylist()
            ]
            term_ids = pa.array(
                [list(counts) for counts, _ in matches], pa.list_(pa.int32())
            )
            values = [
                [count * factor for count in counts.values()]
                for counts, factor in matches
            ]
            columns = [
                batch["toxic"],
                term_ids,
                pa.array(values, pa.list_(pa.float32())),
            ]
            yield pa.record_batch(columns, ["toxic", "terms", "values"])

    return examples.mapInArrow(
        match_terms, "toxic boolean, terms array<int>, values array<float>"
    ).toArrow()


def _fit_logistic_regression(
    features: pa.Table, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias using accelerated projected gradient descent with adaptive restart."""
    # Examples with no matches differ only by label, so collapse them into two weighted rows.
    # Adding a pseudocount of 0.5 to each keeps the bias finite.
    has_match = pc.greater(pc.list_value_length(features["terms"]), 0)
    unmatched = (
        np.bincount(
            features["toxic"].filter(pc.invert(has_match)).to_numpy().astype(int),
            minlength=2,
        )
        + 0.5
    )
    features = features.filter(has_match)
    labels = np.append(features["toxic"].to_numpy(), [0, 1])
    sample_weights = np.append(np.ones(len(features)), unmatched)
    # The bias is the last parameter; its feature value is 1 in every row.
    rows = np.append(
        pc.list_parent_indices(features["terms"]).to_numpy(), np.arange(len(labels))
    )
    columns = np.append(
        pc.list_flatten(features["terms"]).to_numpy(), np.full(len(labels), n_terms)
    )
    values = np.append(
        pc.list_flatten(features["values"]).to_numpy(), np.ones(len(labels))
    )
    is_weight = np.arange(n_terms + 1) < n_terms
    curvature = (
        np.bincount(
            columns, values * (sample_weights * np.bincount(rows, values))[rows]
        )
        / 4
        + L2_PENALTY
    )

    params = lookahead = np.zeros(n_terms + 1)
    momentum_steps = 0
    while True:
        probabilities = 0.5 + 0.5 * np.tanh(
            np.bincount(rows, values * lookahead[columns]) / 2
        )
        gradient = np.bincount(
            columns, values * (sample_weights * (probabilities - labels))[rows]
        )
        updated = (
            lookahead
            - (gradient + is_weight * (L1_PENALTY + L2_PENALTY * lookahead)) / curvature
        )
        updated[is_weight & (updated < 0)] = 0
        if (
            np.abs(updated - params).max() < TOLERANCE
            and np.abs((updated - lookahead) * curvature).max() < L1_PENALTY
        ):
            return updated[:-1], float(updated[-1])
        momentum_steps = (
            0
            if ((lookahead - updated) * curvature) @ (updated - params) > 0
            else momentum_steps + 1
        )
        params, lookahead = updated, updated + (updated - params) * momentum_steps / (
            momentum_steps + 3
        )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 40_000,
    max_terms: int = 2_000,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityLexicon:
    """Learn up to ``max_terms`` terms from the documents of a hash-based sample of up to ``max_examples`` labels.

    Labels are 1 for toxic and 0 for clean. Labels with a null id or value are ignored, and null texts
    are treated as empty. Duplicate texts count once, and tied labels resolve to clean. Distinct texts
    with the same id share its label and are downsampled by hash to about ``max_examples`` in total. If
    either class has no examples, the lexicon is empty and every text scores the smoothed toxic rate.
    """
    texts_df = documents.select(id_col, text_col).toDF("id", "text")
    labels_df = labels.select(id_col, col(label_col).cast("int")).toDF("id", "toxic")
    with low_memory_settings(documents.sparkSession), scratch_scope():
        examples = _build_training_examples(texts_df, labels_df, max_examples)
        terms = _select_candidate_terms(examples, max_terms)
        weights, bias = _fit_logistic_regression(
            _extract_term_features(examples, terms, exceptions), len(terms)
        )
    positive_weights = {
        term: weight
        for term, weight in zip(terms, weights.round(2).tolist())
        if weight > 0
    }
    return ToxicityLexicon(positive_weights, round(bias, 2), tuple(exceptions))
