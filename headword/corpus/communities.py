"""Louvain community detection on each language's lemma network (Blondel et al., 2008).

Each node moves to the neighbouring community with the highest modularity gain. Communities are then
aggregated into single nodes, and the process repeats on the smaller network. Modularity subtracts the edge
weight expected from node strength alone, so function words do not collapse everything into one community.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from headword.corpus.network import Network
from headword.functions.arrays import best_by
from headword.plans.joins import JoinFn, lookup_join, repeated_join
from headword.plans.lineage import pin, release_checkpoints

# Moving all nodes at once would make neighbours oscillate between communities. Each iteration therefore moves
# a pseudorandom sample, and the sample fraction decays whenever an iteration fails to reduce the remaining gain.
INITIAL_MOVE_FRACTION = 0.7
MIN_MOVE_FRACTION = 0.1
MOVE_FRACTION_DECAY = 0.85


def _find_best_moves(
    join_arcs: JoinFn, assignments: DataFrame, small: bool
) -> DataFrame:
    """Find the ``best`` neighbouring community and its ``gain`` for each ``(id, strength, community)`` node.

    Arcs must have a ``pull`` column: the null model's expected weight to node ``to``, per unit of strength.
    """
    volumes = assignments.groupBy("community").agg(
        F.sum("strength").alias("volume"), F.count("*").alias("count")
    )
    neighbours = join_arcs(
        lookup_join(
            assignments,
            volumes.drop("count"),
            ["community"],
            small=small,
            counts=volumes,
        )
    )
    candidates = neighbours.groupBy("to", "lang", "pull", "community", "volume").agg(
        F.sum("weight").alias("weight"),
        F.max(when(col("id") == col("to"), col("strength"))).alias("own"),
    )
    is_current = col("own").isNotNull()
    score = col("weight") - col("pull") * (col("volume") - coalesce("own", lit(0)))
    return candidates.groupBy(col("to").alias("id"), "lang").agg(
        F.max("own").alias("strength"),
        F.max(when(is_current, col("community"))).alias("community"),
        F.max(struct(score, is_current, "community"))["community"].alias("best"),
        (F.max(score) - F.max(when(is_current, score))).alias("gain"),
    )


def _run_local_moving(
    network: Network, resolution: float, tolerance: float
) -> DataFrame | None:
    """Move nodes from singleton communities until convergence. Return None if already converged at the start."""
    totals = network.nodes.groupBy("lang").agg(F.sum("strength").alias("total"))
    expected_weights = lookup_join(
        network.nodes, totals, ["lang"], small=network.small
    ).select(
        col("id").alias("to"),
        "lang",
        (resolution * col("strength") / col("total")).alias("pull"),
    )
    arcs = lookup_join(
        network.arcs_with_loops(), expected_weights, ["to"], small=network.small
    )
    assignments = best_moves = network.nodes.select(
        "id", "strength", col("id").alias("community")
    )
    excess_gain = greatest(
        2 * F.sum("gain") / F.sum("strength") - tolerance, lit(0.0)
    ).alias("excess")
    move_fraction = INITIAL_MOVE_FRACTION
    remaining_gain = math.inf
    with repeated_join(arcs, "id", network.small, then_by="to") as join_arcs:
        for iteration in count():
            prev_moves, best_moves = best_moves, pin(
                _find_best_moves(join_arcs, assignments, network.small)
            )
            release_checkpoints(prev_moves)
            prev_remaining_gain, remaining_gain = (
                remaining_gain,
                best_moves.groupBy("lang")
                .agg(excess_gain)
                .agg(F.sum("excess"))
                .first()[0],
            )
            if not remaining_gain:
                return best_moves.select("id", "community") if iteration else None
            if remaining_gain >= prev_remaining_gain:
                move_fraction = max(
                    MIN_MOVE_FRACTION, MOVE_FRACTION_DECAY * move_fraction
                )
            should_move = (
                pmod(xxhash64(lit(iteration), "id"), lit(1000)) < 1000 * move_fraction
            )
            community = when(should_move, col("best")).otherwise(col("community"))
            assignments = best_moves.select(
                "id", "strength", community.alias("community")
            )


def _aggregate_network(network: Network, assignments: DataFrame) -> Network:
    """Collapse each community into one node. Internal arcs are dropped but still count towards its strength."""
    arcs = network.arcs
    for endpoint in ("id", "to"):
        joined = lookup_join(
            arcs,
            assignments.toDF(endpoint, "community"),
            [endpoint],
            small=network.small,
        )
        arcs = joined.withColumn(endpoint, col("community")).drop("community")
    arcs = (
        arcs.filter(col("id") != col("to"))
        .groupBy("id", "to")
        .agg(F.sum("weight").alias("weight"))
    )
    nodes = network.nodes.join(assignments, "id").groupBy(
        col("community").alias("id"), "lang"
    )
    return Network(
        pin(nodes.agg(F.sum("strength").alias("strength"))), pin(arcs), network.small
    )


def _compute_modularity(aggregated: Network, resolution: float) -> DataFrame:
    """Compute ``modularity`` per language from an aggregated network with one node per community."""
    external_weights = aggregated.arcs.groupBy("id").agg(
        F.sum("weight").alias("leaving")
    )
    total_strength = F.sum(col("strength").cast("double"))
    expected_fraction = F.sum(F.pow("strength", 2)) / (total_strength * total_strength)
    modularity = (
        1
        - coalesce(F.sum("leaving"), lit(0)) / total_strength
        - resolution * expected_fraction
    )
    return (
        aggregated.nodes.join(external_weights, "id", "left")
        .groupBy("lang")
        .agg(modularity.alias("modularity"))
    )


def detect_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 0.002
) -> DataFrame:
    """Assign each node of the ``cooccurrence`` edges to one community within its language.

    Returns ``(lang, lemma, community, community_size, strength, modularity)``. Each community is labelled
    with its highest-strength lemma, and modularity is per language. At each level, nodes move until the
    combined gain of their best moves is at most ``tolerance`` in every language. Aggregation repeats
    until the same holds for whole communities. A higher ``resolution`` produces smaller communities.
    The result is deterministic.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    network = lemma_network = Network.from_edges(edges)
    assigned = lemma_network.nodes
    while (
        assignments := _run_local_moving(network, resolution, tolerance)
    ) is not None:
        assigned = lookup_join(assigned, assignments, ["id"], small=lemma_network.small)
        assigned = assigned.withColumn("id", col("community")).drop("community")
        prev_network = network
        network = _aggregate_network(network, assignments)
        release_checkpoints(prev_network.arcs)

    assigned = pin(assigned)
    labels = assigned.groupBy("id").agg(
        best_by("lemma", "strength").alias("community"),
        F.count("*").alias("community_size"),
    )
    labelled = lookup_join(assigned, labels, ["id"], small=lemma_network.small)
    scored = lookup_join(
        labelled,
        _compute_modularity(network, resolution),
        ["lang"],
        small=lemma_network.small,
    )
    return scored.select(
        "lang", "lemma", "community", "community_size", "strength", "modularity"
    )
