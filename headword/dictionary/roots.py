"""Resolve lemmas transitively, since a lemma can itself be a form of another lemma.

Uses pointer jumping: each iteration self-joins the jump table, multiplying the jump length. The number
of iterations is logarithmic in the length of the longest chain or cycle, and no row stores a full path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    least,
    lit,
    struct,
)

from headword.corpus.words import count_forms
from headword.operators.lexicon import Lexicon
from headword.plans.joins import lookup_join, compute_table_stats
from headword.plans.lineage import pin, release_checkpoints

JUMPS_PER_PASS = 4


def _compose_jumps(
    jumps: DataFrame, how: str, small: bool, **merge_exprs: Column
) -> DataFrame:
    """Compose ``form`` to ``target`` jumps. ``merge_exprs`` combine a jump's columns with the next one's (``onward``)."""
    next_jumps = jumps.select(
        "lang", struct(*merge_exprs).alias("onward"), col("form").alias("target")
    )
    for _ in range(JUMPS_PER_PASS - 1):
        jumps = (
            lookup_join(jumps, next_jumps, ["target", "lang"], how, small=small)
            .withColumns(merge_exprs)
            .drop("onward")
        )
    return pin(jumps)


def _find_cycles(edges: DataFrame) -> DataFrame:
    """Return the forms that lie on a cycle, with the cycle's smallest form as ``root``.

    The inner join drops jumps past the end of a chain. Once an iteration leaves the set of targets
    unchanged, those targets are exactly the cycle nodes. Each jump tracks the smallest form on its path.
    """
    target = col("onward.target")
    root = least("root", "onward.root")
    n_targets = count_distinct("lang", "target")
    jumps = edges.withColumn("root", col("form"))
    stats = compute_table_stats(jumps, n_targets=n_targets)
    while stats.n_targets:
        prev_jumps = jumps
        jumps = _compose_jumps(
            jumps.withColumn("old_root", col("root")),
            "inner",
            stats.small,
            target=target,
            root=root,
        )
        release_checkpoints(prev_jumps)
        root_changed = bool_or(col("root") != col("old_root"))
        prev_stats = stats
        stats = compute_table_stats(jumps, n_targets=n_targets, lowered=root_changed)
        if stats.n_targets == prev_stats.n_targets and not stats.lowered:
            break
    cycle_nodes = jumps.select("lang", col("target").alias("form")).distinct()
    return jumps.join(cycle_nodes, ["form", "lang"], "left_semi").select(
        "lang", "form", "root"
    )


def _resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Follow acyclic edges to their terminal nodes, returning ``(lang, form, target, hops)``."""
    target = coalesce("onward.target", "target")
    hops = col("hops") + coalesce("onward.hops", lit(0))
    jumps = edges.withColumn("hops", lit(1).cast("long"))
    max_hops = 1
    # A jump with fewer than max_hops hops has reached the end of its chain.
    while (
        stats := compute_table_stats(jumps, longest=F.max("hops"))
    ).longest == max_hops:
        prev_jumps = jumps
        jumps = _compose_jumps(jumps, "left", stats.small, target=target, hops=hops)
        max_hops = max_hops * JUMPS_PER_PASS
        release_checkpoints(prev_jumps)
    return jumps


def find_lemma_roots(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Resolve each known form in the corpus to its root lemma, returning ``(lang, form, root, hops, cyclic)``.

    Repeated lookup either ends at a string that maps to itself or is unknown, or enters a cycle. ``root``
    is that terminal string or the cycle's smallest form, and ``hops`` is the number of lookups needed to
    reach the terminal string or enter the cycle.
    """
    join_keys = ["lang", "form"]
    inflected_entries = lexicon.entries.filter(col("lemma") != col("form"))
    edges = pin(inflected_entries.select(*join_keys, col("lemma").alias("target")))
    cycles = pin(_find_cycles(edges))
    chains = _resolve_chain_ends(edges.join(cycles, join_keys, "left_anti"))

    known_forms = (
        count_forms(texts)
        .join(lexicon.entries, join_keys, "left_semi")
        .join(chains, join_keys, "left")
    )
    chain_ends = known_forms.select(
        *join_keys,
        coalesce("target", "form").alias("end"),
        coalesce("hops", lit(0)).alias("hops"),
    )
    resolved = lookup_join(
        chain_ends, cycles.withColumnRenamed("form", "end"), ["lang", "end"], "left"
    )
    return resolved.select(
        *join_keys,
        coalesce("root", "end").alias("root"),
        "hops",
        col("root").isNotNull().alias("cyclic"),
    )
