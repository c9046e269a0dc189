"""Weighted PageRank of the lemmas in each language's co-occurrence network."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit

from headword.corpus.arc_blocks import Sweep, first_arcs, network_in_blocks
from headword.plans.joins import lookup_join
from headword.plans.lineage import pin, release_checkpoints

CHECKPOINT_INTERVAL = 7
INFLOW_SCHEMA = "id long, strength double, rank double, old_rank double, inflow double"


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the Chebyshev acceleration weight for each PageRank iteration (Golub and Varga, 1961).

    For an undirected network, the iteration matrix has real eigenvalues in ``[-damping, damping]``. These
    weights are optimal for that range: at damping 0.85, each step scales the error by 0.56 instead of 0.85.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _compute_inflows(
    ranks: pa.Table, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> pa.Table:
    contribs = ranks["rank"].to_numpy() / ranks["strength"].to_numpy()
    offsets = first_arcs(ends)
    return ranks.take(ends[offsets]).append_column(
        "inflow", pa.array(np.add.reduceat(contribs[starts] * weights, offsets))
    )


def _run_iteration(
    sweep: Sweep, ranks: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Propagate rank along every arc once. ``residual`` is the unaccelerated update minus the old rank."""
    state_aggs = [F.max(name).alias(name) for name in ("strength", "rank", "old_rank")]
    inflows = (
        sweep(ranks.drop("residual"), _compute_inflows, INFLOW_SCHEMA)
        .groupBy("id")
        .agg(F.sum("inflow").alias("inflow"), *state_aggs)
    )
    update = (1 - damping) + damping * col("inflow")
    return inflows.select(
        "id",
        "strength",
        (weight * update + (1 - weight) * col("old_rank")).alias("rank"),
        col("rank").alias("old_rank"),
        (update - col("rank")).alias("residual"),
    )


def _relative_error_bound(ranks: DataFrame, nodes: DataFrame, damping: float) -> float:
    """Compute an upper bound on every node's relative error from the residuals.

    Residuals propagate into the error the same way the teleport term ``1 - damping`` propagates into
    the ranks. So if the residuals are within some fraction of that term, the errors are within the same
    fraction of the ranks. Likewise, if they are within some fraction of each node's strength, the errors
    are within that fraction of ``strength / (1 - damping)``, which is the tighter bound around hubs.
    """
    residual = F.abs("residual")
    strength_per_rank = col("strength") / greatest("old_rank", lit(1 - damping))
    bound = least(
        F.max(residual), F.max(residual / col("strength")) * F.max(strength_per_rank)
    )
    node_langs = nodes.select("id", "lang").hint("shuffle_hash")
    bounds_by_lang = (
        ranks.join(node_langs, "id").groupBy("lang").agg(bound.alias("bound"))
    )
    [(max_bound,)] = bounds_by_lang.agg(F.max("bound")).collect()
    return (max_bound or 0.0) / (1 - damping)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank over ``cooccurrence`` edges, returning ``(lang, lemma, strength, score)``.

    All languages are processed in the same iterations, and scores sum to 1 per language. Iteration
    stops once every score's relative error is guaranteed to be within ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    with network_in_blocks(edges) as (lemmas, sweep):
        lang_stats = pin(
            lemmas.groupBy("lang").agg(
                count("*").alias("n_nodes"), avg("strength").alias("average")
            )
        )
        nodes = lookup_join(lemmas, lang_stats, ["lang"])
        # Ranks average 1 during iteration. Initialize from strength, which approximates rank in an undirected network.
        initial_rank = (1 - damping) + damping * col("strength") / col("average")
        ranks = nodes.select(
            "id",
            col("strength").cast("double"),
            initial_rank.alias("rank"),
            initial_rank.alias("old_rank"),
        )
        weights, error_bound = _chebyshev_weights(damping), math.inf
        while error_bound > tolerance / (1 + tolerance):
            prev_ranks = ranks
            for weight in islice(weights, CHECKPOINT_INTERVAL):
                ranks = _run_iteration(sweep, ranks, damping, weight)
            ranks = pin(ranks)
            release_checkpoints(prev_ranks)
            error_bound = _relative_error_bound(ranks, lemmas, damping)

    score = (col("old_rank") + col("residual")) / col("n_nodes")
    return nodes.join(ranks.drop("strength"), "id").select(
        "lang", "lemma", "strength", score.alias("score")
    )
