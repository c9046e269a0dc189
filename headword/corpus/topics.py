"""Per-language topic modelling using latent Dirichlet allocation with variational EM (Blei, Ng and Jordan, 2003).

Spark's built-in LDA would need one fit per language and holds the whole model in one process, which
limits the vocabulary size. Here the model is a DataFrame with one row per language and lemma. Texts are
partitioned into blocks once, and each iteration sends a block only the model rows for its own lemmas.
All languages are therefore trained together, on the full vocabulary, without reshuffling the corpus.

Each model row is shuffled once per block that contains its lemma. Blocks are therefore large and hold a
single language where possible, and each task processes its block in small slices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    ln,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    transform,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from headword.corpus.words import lemma_bags
from headword.functions.arrays import collect_ordered
from headword.functions.slices import bounded_slices
from headword.functions.vectors import as_lists, as_matrix, hashed_noise, vector_sum
from headword.operators.lexicon import Lexicon
from headword.plans.blocks import block_count, dealt
from headword.plans.identifiers import with_hashed_ids
from headword.plans.joins import fits_broadcast, lookup_join
from headword.plans.lineage import cached, pin, release_checkpoints
from headword.plans.ranking import add_group_offsets, top_n_per_group

# Dirichlet priors: small values favour few topics per text and few lemmas per topic.
DOC_TOPIC_PRIOR = 0.1
TOPIC_LEMMA_PRIOR = 0.05
# Scale of the noise that breaks the symmetry between topics at initialization.
INIT_NOISE = 0.3
# A text's topic distribution has converged once a step shifts at most this fraction of its mass.
DOC_TOPIC_TOLERANCE = 2e-3
TERMS_PER_BLOCK = 8_000_000
TERMS_PER_SLICE = 30_000
SLICE_SCHEMA = "block int, text_id array<long>, lang array<string>, lengths binary, rows binary, counts binary"
TERM_COLS = ["lengths", "rows", "counts"]
LEMMA_MASS_SCHEMA = "id long, gathered array<double>"
DOC_TOPIC_SCHEMA = "text_id long, lang string, mix array<double>"


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) using one step of the recurrence followed by the asymptotic series."""
    return (x + 0.5 + 1 / (24 * (x + 0.5))) * np.exp(-1 / x)


def _infer_topic_weights(
    term_probs: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Infer each text's topic weights. ``lengths`` is the number of terms per text; axis 0 indexes topics."""
    gamma = np.ones((len(term_probs), len(lengths)), np.float32)
    active_docs = np.arange(len(lengths))
    while len(active_docs):
        current = gamma[:, active_docs]
        offsets = np.cumsum(lengths) - lengths
        is_active = np.ones(len(lengths), bool)
        # Converged texts are frozen immediately, but the arrays are compacted only when that halves the work.
        while 2 * lengths[is_active].sum() > len(counts):
            weights = _exp_digamma(current)
            scaled_counts = counts / np.einsum(
                "tn,tn->n", term_probs, np.repeat(weights, lengths, axis=1)
            )
            updated = np.where(
                is_active,
                DOC_TOPIC_PRIOR
                + weights
                * np.add.reduceat(term_probs * scaled_counts, offsets, axis=1),
                current,
            )
            current, is_active = updated, np.abs(updated - current).sum(
                axis=0
            ) > 2 * DOC_TOPIC_TOLERANCE * updated.sum(axis=0)
        gamma[:, active_docs], term_mask = current, np.repeat(is_active, lengths)
        term_probs = np.compress(term_mask, term_probs, axis=1)
        counts = counts[term_mask]
        active_docs = active_docs[is_active]
        lengths = lengths[is_active]
    return gamma


def _encode_slices(block: pa.Table) -> pa.Table:
    """Pack a block's texts into one row per slice, encoding each lemma as an index into the block's sorted ids."""
    terms = pc.list_flatten(block["ids"]).combine_chunks().dictionary_encode()
    id_ranks = np.unique(terms.dictionary.to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )
    row_indices = id_ranks[terms.indices.to_numpy()]
    counts = pc.list_flatten(block["counts"]).to_numpy()
    lengths = pc.list_value_length(block["ids"]).to_numpy()
    text_offsets = np.array(
        [0, *[part.stop for part in bounded_slices(lengths, TERMS_PER_SLICE)]], np.int32
    )
    term_splits = np.cumsum(lengths)[text_offsets[1:-1] - 1]
    return pa.table(
        {
            "block": block["block"].take(text_offsets[:-1]),
            "text_id": pa.ListArray.from_arrays(
                text_offsets, block["text_id"].combine_chunks()
            ),
            "lang": pa.ListArray.from_arrays(
                text_offsets, block["lang"].combine_chunks()
            ),
            "lengths": [
                part.tobytes() for part in np.split(lengths, text_offsets[1:-1])
            ],
            "rows": [part.tobytes() for part in np.split(row_indices, term_splits)],
            "counts": [part.tobytes() for part in np.split(counts, term_splits)],
        }
    )


def _infer_block(
    block: pa.Table, model: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run the E-step per slice, yielding topic distributions, term indices into the sorted ``model`` and expected counts."""
    topic_lemma_probs = np.ascontiguousarray(
        as_matrix(model.sort_by("id")["chances"]).T
    )
    for encoded_slice in zip(*block.select(TERM_COLS).columns):
        lengths, row_indices, counts = (
            np.frombuffer(values.as_buffer(), np.int32) for values in encoded_slice
        )
        term_probs = np.take(topic_lemma_probs, row_indices, axis=1)
        gamma = _infer_topic_weights(term_probs, counts.astype(np.float32), lengths)
        expected_counts = term_probs * np.repeat(_exp_digamma(gamma), lengths, axis=1)
        expected_counts *= counts / expected_counts.sum(axis=0)
        yield (
            gamma / gamma.sum(axis=0, dtype=np.float64)
        ).T, row_indices, expected_counts


def _compute_lemma_masses(block: pa.Table, model: pa.Table) -> pa.Table:
    masses = np.zeros((len(model["chances"][0]), len(model)))
    for _, row_indices, expected_counts in _infer_block(block, model):
        for topic_masses, topic_counts in zip(
            masses, expected_counts.astype(np.float64)
        ):
            np.add.at(topic_masses, row_indices, topic_counts)
    return pa.table({"id": model["id"].sort(), "gathered": as_lists(masses.T)})


def _compute_doc_topics(block: pa.Table, model: pa.Table) -> pa.Table:
    doc_topics = np.concatenate(
        [slice_topics for slice_topics, _, _ in _infer_block(block, model)]
    )
    return pa.table(
        {name: pc.list_flatten(block[name]) for name in ("text_id", "lang")}
        | {"mix": as_lists(doc_topics)}
    )


@dataclass(frozen=True)
class TopicModelResult:
    """The result of :func:`fit_topic_model`.

    ``model`` has ``(lang, lemma, chances)``, the lemma's probability under each of its language's
    topics. ``mixes`` has ``(text_id, lang, mix)``, the topic distribution of each text.
    """

    model: DataFrame
    mixes: DataFrame

    def labels(self, n_lemmas: int = 5) -> DataFrame:
        """Label each topic with lemmas that are both probable and distinctive, as ``(lang, topic, topic_lemmas)``."""
        mean_prob = aggregate("chances", lit(0.0), lambda acc, prob: acc + prob) / size(
            "chances"
        )
        lemma_probs = self.model.withColumn("average", mean_prob)
        lemma_probs = lemma_probs.select(
            "*", posexplode("chances").alias("topic", "chance")
        )
        relevance = col("chance") * ln(col("chance") / col("average"))
        scored = lemma_probs.select(
            "lang", "topic", "lemma", relevance.alias("relevance")
        )
        top_lemmas = top_n_per_group(
            scored, ["lang", "topic"], [desc("relevance"), "lemma"], n_lemmas
        )
        label = array_join(collect_ordered(col("lemma"), col("place")), ", ")
        return top_lemmas.groupBy("lang", "topic").agg(label.alias("topic_lemmas"))

    def labelled_mixes(self) -> DataFrame:
        """Return ``(text_id, lang, topic, weight, topic_lemmas)`` per text and topic; a text's weights sum to 1."""
        weights = self.mixes.select(
            "text_id", "lang", posexplode_outer("mix").alias("topic", "weight")
        )
        labelled = lookup_join(weights, pin(self.labels()), ["lang", "topic"])
        return labelled.select(
            "text_id", "lang", col("topic").cast("long"), "weight", "topic_lemmas"
        )


def _normalize(masses: DataFrame, n_topics: int, small: bool) -> DataFrame:
    """Normalize ``masses`` into smoothed probabilities (``chances``) that sum to 1 per language and topic."""
    totals = masses.groupBy("lang").agg(
        vector_sum("masses", n_topics).alias("totals"), count("*").alias("n_lemmas")
    )

    def smoothed_prob(mass: Column, total: Column) -> Column:
        return (mass + TOPIC_LEMMA_PRIOR) / (
            total + TOPIC_LEMMA_PRIOR * col("n_lemmas")
        )

    with_totals = lookup_join(masses, totals, ["lang"], small=small)
    return with_totals.select(
        "id",
        "lang",
        "askers",
        zip_with("masses", "totals", smoothed_prob).alias("chances"),
    )


def _partition_into_blocks(bags: DataFrame) -> tuple[DataFrame, int]:
    """Assign texts to evenly sized blocks by hashing each into its language's contiguous range of term offsets."""
    lang_sizes = pin(bags.groupBy("lang").agg(F.sum(size("counts")).alias("n_terms")))
    [(n_terms,)] = lang_sizes.agg(F.sum("n_terms")).collect()
    n_blocks = block_count(bags.sparkSession, n_terms, TERMS_PER_BLOCK)
    lang_offsets = add_group_offsets(
        lang_sizes, [], "lang", "first_term", col("n_terms")
    )
    term_offset = col("first_term") + pmod(xxhash64("text_id"), "n_terms")
    block = (term_offset / math.ceil((n_terms or 1) / n_blocks)).cast("int")
    return (
        lookup_join(bags, lang_offsets, ["lang"]).select(
            *bags.columns, block.alias("block")
        ),
        n_blocks,
    )


def fit_topic_model(
    texts: DataFrame,
    lexicon: Lexicon,
    n_topics: int = 10,
    tolerance: float = 0.005,
    seed: int = 0,
) -> TopicModelResult:
    """Fit ``n_topics`` topics per language and infer the topic distribution of every text that contains a word.

    Stops once an iteration reassigns at most a ``tolerance`` fraction of each language's words between topics.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    bags = pin(lemma_bags(texts, lexicon)).where(size("terms") > 0)
    lemmas = bags.select("lang", explode("terms.lemma").alias("lemma")).distinct()
    vocabulary, hash_id = with_hashed_ids(lemmas, ["lang", "lemma"])
    ids = transform("terms.lemma", lambda lemma: hash_id("lang", lemma))
    initial_masses = transform(
        hashed_noise(col("id"), n_topics, seed), lambda noise: 1 + INIT_NOISE * noise
    )
    block_bags, n_blocks = _partition_into_blocks(
        bags.select(
            "text_id", "lang", ids.alias("ids"), col("terms.tf").alias("counts")
        )
    )
    block_lemmas = block_bags.select("block", explode("ids").alias("id")).distinct()
    routing_table = (
        block_lemmas.repartition("id")
        .groupBy("id")
        .agg(collect_list("block").alias("askers"))
    )
    masses = pin(
        vocabulary.drop("lemma")
        .join(routing_table, "id")
        .withColumn("masses", initial_masses)
    )
    small = fits_broadcast(
        vocabulary.select("lang").distinct().withColumn("totals", lit([0.0] * n_topics))
    )

    def array_sum(values: Column | str) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    l1_change = array_sum(
        zip_with("masses", "before", lambda new, old: F.abs(new - old))
    )
    reassigned_fraction = F.sum("change") / 2 / F.sum(array_sum("masses"))
    slices = (
        dealt(block_bags, n_blocks)
        .groupBy("block")
        .applyInArrow(_encode_slices, SLICE_SCHEMA)
    )
    with cached(dealt(slices, n_blocks).sortWithinPartitions("block")) as blocks:
        # Materialize the cache first; only then can later plans rely on its partitioning and sort order.
        blocks.write.save(format="noop", mode="append")

        def cogroup_with_model(model: DataFrame, *columns: str) -> PandasCogroupedOps:
            model_rows = model.select(
                "id",
                col("chances").cast("array<float>"),
                explode("askers").alias("asker"),
            )
            model_by_block = dealt(model_rows, n_blocks, "asker").groupBy("asker")
            return (
                blocks.select("block", *TERM_COLS, *columns)
                .groupBy("block")
                .cogroup(model_by_block)
            )

        max_delta = math.inf
        while max_delta > tolerance:
            partial_masses = cogroup_with_model(
                _normalize(masses, n_topics, small)
            ).applyInArrow(_compute_lemma_masses, LEMMA_MASS_SCHEMA)
            new_masses = (
                partial_masses.repartition("id")
                .groupBy("id")
                .agg(vector_sum("gathered", n_topics).alias("masses"))
            )
            prev_checkpoint = masses
            prev_masses = prev_checkpoint.select(
                "id", "lang", "askers", col("masses").alias("before")
            ).hint("shuffle_hash")
            masses = pin(
                prev_masses.join(new_masses, "id")
                .withColumn("change", l1_change)
                .drop("before")
            )
            release_checkpoints(prev_checkpoint)
            max_delta = (
                masses.groupBy("lang")
                .agg(reassigned_fraction.alias("moved"))
                .agg(F.max("moved"))
                .first()[0]
                or 0
            )

        model = _normalize(masses, n_topics, small)
        doc_topics = pin(
            cogroup_with_model(model, "text_id", "lang").applyInArrow(
                _compute_doc_topics, DOC_TOPIC_SCHEMA
            )
        )
    return TopicModelResult(
        vocabulary.join(model.select("id", "chances"), "id").drop("id"), doc_topics
    )
