"""Connected components of an edge list.

Uses iterative graph contraction: each node picks a leader from among itself and its neighbours,
and only edges between different leaders are kept. With randomized leaders, each contraction
removes a constant fraction of the nodes, even on a single long path (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from headword.plans.joins import fits_broadcast, lookup_join
from headword.plans.lineage import pin, release_checkpoints


def _assign_leaders(
    edges_df: DataFrame, src_rank: Column, dst_rank: Column
) -> DataFrame:
    """Set each node's ``leader`` to the lowest-ranked endpoint of its edges."""
    endpoints = [
        struct(rank.alias("rank"), col(endpoint).alias("node"))
        for endpoint, rank in (("one", src_rank), ("other", dst_rank))
    ]
    candidates_df = edges_df.select(
        least(*endpoints).alias("offer"), explode(array("one", "other")).alias("node")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(
    edges_df: DataFrame, leaders_df: DataFrame, small: bool
) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    for endpoint in ("one", "other"):
        joined_df = lookup_join(
            edges_df,
            leaders_df.withColumnRenamed("node", endpoint),
            [endpoint],
            small=small,
        )
        edges_df = joined_df.withColumn(endpoint, col("leader")).drop("leader")
    cross_df = edges_df.filter(col("one") != col("other"))
    return cross_df.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    ).distinct()


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the checkpointed, non-null edges ``(one, other)``.

    A component's ID is its smallest node. The first contraction prefers ``other`` as the leader, so
    star graphs with their centre in that column converge in one iteration.
    """
    ranks = lit(1), lit(0)
    levels, checkpoints, small = [], [], False
    for level in count():
        leaders_df = pin(_assign_leaders(edges_df, *ranks))
        small = small or fits_broadcast(leaders_df)
        levels.append((leaders_df, small))
        edges_df = pin(_contract_edges(edges_df, leaders_df, small))
        release_checkpoints(*checkpoints)
        checkpoints = [edges_df]
        if edges_df.isEmpty():
            break
        ranks = xxhash64(lit(level), "one"), xxhash64(lit(level), "other")

    roots_df, small = levels.pop()
    for leaders_df, level_small in reversed(levels):
        joined_df = lookup_join(
            leaders_df,
            roots_df.toDF("leader", "final"),
            ["leader"],
            "left",
            small=small,
        )
        checkpoints += [leaders_df, roots_df]
        roots_df = pin(
            joined_df.select("node", coalesce("final", "leader").alias("leader"))
        )
        small = level_small
    release_checkpoints(*checkpoints)
    component_ids_df = roots_df.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(roots_df, component_ids_df, ["leader"], small=small).select(
        "node", "component"
    )
