"""Mix sources to target weights using hash-threshold sampling instead of a sort.

Each document has a deterministic sampling hash (the ``draw`` column). A source's target size consists
of a number of full passes plus a remainder, which is filled by the documents whose hash is at or below
a threshold. A histogram of size by the leading hash bits identifies the bucket that contains the
threshold. Only that bucket is refined, using more bits, until it contains a single hash value.

The hashes do not depend on the budget, so a mix is a superset of every mix with a smaller budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from headword.llm.frames import restore_columns, low_memory_settings, set_aside
from headword.llm.shingles import count_words
from headword.plans.joins import fits_broadcast, lookup_join
from headword.plans.lineage import pin, release_checkpoints
from headword.plans.ranking import add_group_offsets

SAMPLE_HASH_BITS = 60
BITS_PER_HISTOGRAM = 12


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` rows, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    sources = pin(documents.select(col(source_col).alias("source")).distinct())
    numbered = add_group_offsets(sources, [], asc_nulls_last("source"), "number")
    weight = lit([float(weight) for weight in weights])[
        (col("number") % len(weights)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> Column:
    """Allocate ``budget`` to sources by weight, redistributing the excess until no source exceeds its cap."""
    cap = col("source_size") * float(max_passes)
    weight = col("weight")
    n_capped = -1
    size_per_weight = 0.0
    while True:
        is_capped = cap <= weight * size_per_weight
        [(count, capped_size, uncapped_weight)] = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).collect()
        if count == n_capped or not uncapped_weight:
            return least(cap, weight * size_per_weight)
        n_capped = count
        size_per_weight = max(
            size_per_weight, (budget - (capped_size or 0)) / uncapped_weight
        )


def _refine_threshold_buckets(
    doc_sizes: DataFrame, buckets: DataFrame, shift: int, can_broadcast: bool
) -> DataFrame:
    """Split each ``bucket`` on the next hash bits and keep the sub-bucket where the cumulative size exceeds ``rest``."""
    in_bucket = lookup_join(doc_sizes, buckets, ["group"], small=can_broadcast).filter(
        shiftright("draw", shift + BITS_PER_HISTOGRAM) == col("bucket")
    )
    histogram = in_bucket.groupBy(
        "group", "budget", "passes", "rest", shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("group", "budget").orderBy("bucket")
    ) - col("size")
    return histogram.withColumn("rest", col("rest") - preceding_size).filter(
        "rest >= 0 AND rest < size"
    )


def _find_sampling_thresholds(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return ``(group, budget, threshold)`` for each quota that has a remainder."""
    can_broadcast = fits_broadcast(quotas)
    refinements = []
    buckets = quotas.filter("rest > 0").select(
        "group", "budget", "passes", "rest", lit(0).alias("bucket")
    )
    for shift in range(SAMPLE_HASH_BITS - BITS_PER_HISTOGRAM, -1, -BITS_PER_HISTOGRAM):
        refinements.append(
            pin(_refine_threshold_buckets(doc_sizes, buckets, shift, can_broadcast))
        )
        buckets = refinements[-1].filter("lowest < highest").select(*buckets.columns)
        if buckets.isEmpty():
            break
    # Include the boundary document if that brings the total closer to the target.
    threshold = when(2 * col("rest") >= col("size"), col("lowest")).otherwise(
        col("lowest") - 1
    )
    converged = reduce(DataFrame.union, refinements).filter("lowest = highest")
    return converged.select("group", "budget", threshold.alias("threshold"))


def plan_mixes(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 3,
    seed: int = 0,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix for each budget.

    ``weights`` has rows ``(source, weight)``; sources without a positive weight are not sampled. A
    budget is a multiple of the corpus size, and ``size`` defaults to the word count of ``text``. Adds
    ``size``, ``source_size`` and two arrays with one element per budget: the source's ``targets`` and
    the document's ``copies``. Each source is within half a document of its target, and no document is
    sampled more than ``max_passes`` times, even if that leaves part of the budget unused.

    All input rows and columns are preserved. Null is treated as a regular source. Null and empty texts
    have size 0. Within a source, rows with the same id, or a null id, are sampled together.
    """
    rows = set_aside(
        documents,
        group=struct(col(source_col).alias("source")),
        draw=shiftrightunsigned(xxhash64(lit(seed), id_col), 64 - SAMPLE_HASH_BITS),
        size=coalesce(
            (count_words("text") if size is None else size).cast("long"), lit(0)
        ),
    )
    with low_memory_settings(documents.sparkSession):
        doc_sizes = pin(rows.drop("given"))
        source_weights = weights.groupBy(struct("source").alias("group")).agg(
            F.sum("weight").alias("weight")
        )
        source_stats = (
            doc_sizes.groupBy("group")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "group", "left")
        )
        sources = pin(
            source_stats.withColumn(
                "weight", greatest(col("weight").cast("double"), lit(0.0))
            )
        )
        total_size = sources.agg(F.sum("source_size")).first()[0] or 0
        targets = array(
            *[
                _allocate_budget(sources, budget * total_size, max_passes)
                for budget in budgets
            ]
        )
        quotas = sources.select(
            "group", "source_size", posexplode(targets).alias("budget", "target")
        )
        quotas = quotas.withColumn(
            "passes", floor(col("target") / greatest("source_size", lit(1)))
        )
        quotas = quotas.withColumn(
            "rest", col("target") - col("passes") * col("source_size")
        )
        thresholds = quotas.join(
            _find_sampling_thresholds(doc_sizes, quotas), ["group", "budget"], "left"
        ).fillna({"threshold": -1})
        sorted_rules = sort_array(
            collect_list(struct("budget", "target", "passes", "threshold"))
        )
        rules = pin(
            thresholds.groupBy("group", "source_size").agg(sorted_rules.alias("rules"))
        )
        release_checkpoints(doc_sizes, sources)
        with_rules = lookup_join(rows, rules, ["group"])
    copies = transform(
        "rules",
        lambda rule: rule.passes.cast("int")
        + (col("draw") <= rule.threshold).cast("int"),
    )
    return restore_columns(
        with_rules,
        size=col("size"),
        source_size=col("source_size"),
        targets=col("rules.target"),
        copies=copies,
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Resample ``documents`` using the copy counts from :func:`plan_mixes`, with size measured in words."""
    rows = set_aside(
        documents, doc_id=col(id_col), text=col(text_col), source=col(source_col)
    )
    planned = plan_mixes(
        rows, weights, budgets=[budget], max_passes=max_passes, seed=seed
    )
    return restore_columns(
        planned.select("given", explode(array_repeat(lit(0), col("copies")[0])))
    )
