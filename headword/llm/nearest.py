"""Approximate nearest neighbor search by inner product, with recall calibrated against brute force.

A k-means tree is fitted on a sample (see ``kmeans_tree``), and every vector is assigned to a leaf.
Leaves are packed contiguously into shards of bounded size (the ``shelf`` column), so a large leaf spans
several shards. Each query is routed once to every shard that contains a leaf it probes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from headword.llm.arrays import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from headword.llm.embeddings import is_valid_vector, to_padded_matrix
from headword.llm.frames import compute_num_tasks, low_memory_settings
from headword.llm.kmeans_tree import KMeansTree
from headword.llm.leaf_scan import MATCH_SCHEMA, find_top_k_matches
from headword.plans.lineage import pin, release_checkpoints
from headword.plans.sharing import broadcast_by_value

# Limits on the number of vector components in the training sample, a shard and a query block.
MAX_SAMPLE_CELLS = 8_000_000
CELLS_PER_SHARD = 2_000_000
QUERY_BLOCK_CELLS = 1_000_000
# Minimum number of sample rows used to fit a leaf.
MIN_LEAF_SAMPLE = 8
ROUTED_QUERIES = 64
PROBE_GROWTH_FACTOR = 1.1


class Calibration(NamedTuple):
    """The number of leaves to probe per query and the resulting recall, measured against brute force."""

    n_leaves: int
    recall: float


def _deduplicate_vectors(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    rows = embeddings.select(col(id_col).cast("long"), vector_col).toDF("id", "vector")
    return (
        rows.filter(col("id").isNotNull() & is_valid_vector("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample_by_hash(
    rows: DataFrame, n_rows: int, sample_size: int, seed: int
) -> pa.Table:
    """Sample at most ``sample_size`` of the ``n_rows`` rows deterministically by hashing the id."""
    hash_bucket = pmod(xxhash64(lit(seed), "id"), lit(max(n_rows, 1)))
    return (
        rows.filter(hash_bucket < 2 * sample_size + 64)
        .orderBy(hash_bucket, "id")
        .limit(sample_size)
        .toArrow()
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _select_leaves(
    tree: KMeansTree, sizes: list[int], query: np.ndarray, n_leaves: int, k: int
) -> list[int]:
    """Return the first ``n_leaves`` non-empty leaves, adding more until they hold ``k`` vectors besides the query."""
    selected, n_vectors = [], 0
    for leaf in filter(sizes.__getitem__, tree.leaves_for(query)):
        selected.append(leaf)
        n_vectors += sizes[leaf]
        if len(selected) >= n_leaves and n_vectors > k:
            break
    return selected


def _route_queries(
    tree: Broadcast,
    sizes: np.ndarray,
    shelf_rows: int,
    n_leaves: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, with the leaves to probe in that shard."""
    leaf_offsets = lengths_to_offsets(sizes)
    size_list = sizes.tolist()
    first_shard = leaf_offsets[:-1] // shelf_rows
    n_shards = (leaf_offsets[1:] - 1) // shelf_rows - first_shard + 1
    for batch in batches:
        for chunk in pa.table(batch).to_batches(ROUTED_QUERIES):
            queries = to_padded_matrix(chunk["vector"], tree.value.width)
            probes = [
                sorted(_select_leaves(tree.value, size_list, query, n_leaves, k))
                for query in queries
            ]
            leaves = np.concatenate(probes)
            query_indices = np.repeat(np.arange(len(chunk)), list(map(len, probes)))
            shards = concat_ranges(first_shard[leaves], n_shards[leaves])
            query_indices = np.repeat(query_indices, n_shards[leaves])
            leaves = np.repeat(leaves, n_shards[leaves])
            run_starts = np.flatnonzero(
                run_start_mask(query_indices) | run_start_mask(shards)
            )
            routed = chunk.take(query_indices[run_starts]).append_column(
                "shelf", pa.array(shards[run_starts])
            )
            yield routed.append_column(
                "leaves",
                to_list_array(
                    leaves.astype(np.int32), np.diff(run_starts, append=len(leaves))
                ),
            )


class VectorIndex:
    """An index over the valid rows of ``embeddings`` for maximum inner product search.

    The tree is fitted on at most ``sample_rows`` rows, or fewer for high-dimensional vectors. Each node
    has up to ``branching`` children, and each leaf holds about ``leaf_rows`` vectors, sample size permitting.

    Rows with a null id or a null, empty, zero or non-finite vector are dropped from both the index and
    the queries. Rows are deduplicated by id, keeping the smallest vector. Short vectors are zero-padded.
    Other columns are ignored, and an empty index returns no results.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        *,
        branching: int = 32,
        leaf_rows: int = 64,
        sample_rows: int = 100_000,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ):
        self._spark = embeddings.sparkSession
        self._columns = (id_col, vector_col)
        self._seed = seed
        with low_memory_settings(self._spark):
            rows = pin(_deduplicate_vectors(embeddings, *self._columns))
            [(count, dim)] = rows.agg(
                F.count("*"), coalesce(F.max(F.size("vector")), lit(1))
            ).collect()
            sample_table = _sample_by_hash(
                rows, count, min(sample_rows, MAX_SAMPLE_CELLS // dim), seed
            )
            sample = (
                to_padded_matrix(sample_table["vector"], dim)
                if count
                else np.zeros((1, dim))
            )
            samples_per_leaf = max(
                MIN_LEAF_SAMPLE, leaf_rows * len(sample_table) / max(count, 1)
            )
            tree = self._tree = broadcast_by_value(
                self._spark, KMeansTree(sample, branching, samples_per_leaf, seed)
            )

            def assign_leaves(vectors: pa.Array) -> pa.Array:
                return pa.array(tree.value.leaf_of(to_padded_matrix(vectors, dim)))

            self._filed = pin(
                rows.withColumn("leaf", arrow_udf(assign_leaves, "int")("vector"))
            )
            release_checkpoints(rows)
        self._width = dim
        self._sizes = np.zeros(tree.value.n_nodes, np.int64)
        for leaf, size in self._filed.groupBy("leaf").count().collect():
            self._sizes[leaf] = size
        rows_per_core = math.ceil(count / self._spark.sparkContext.defaultParallelism)
        self._shelf_rows = max(1, min(CELLS_PER_SHARD // dim, rows_per_core))

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, n_trials: int = 256
    ) -> Calibration:
        """Increase the number of probed leaves until recall@k reaches ``recall`` on up to ``n_trials`` sampled queries.

        The ground truth is computed in a single brute-force pass over all vectors.
        """
        dim = self._width
        tree = self._tree.value
        valid_queries = _deduplicate_vectors(queries, *self._columns)
        trials = _sample_by_hash(
            valid_queries, valid_queries.count(), n_trials, self._seed + 1
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from find_top_k_matches(
                    trials, pa.table(batch), dim, k
                ).to_batches()

        ground_truth = _rank_top_k(
            self._filed.mapInArrow(brute_force_search, MATCH_SCHEMA), k
        )
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
        )
        true_leaf_ranks, sizes = [], self._sizes.tolist()
        for query_id, query in zip(
            trials["id"].to_pylist(), to_padded_matrix(trials["vector"], dim)
        ):
            rank_by_leaf = {
                leaf: rank
                for rank, leaf in enumerate(
                    _select_leaves(tree, sizes, query, len(sizes), k), 1
                )
            }
            true_leaf_ranks += [
                rank_by_leaf[leaf] for leaf in true_leaves.get(query_id, [])
            ]
        n_leaves = 1
        required_probes = np.array(true_leaf_ranks or [1])
        while (measured_recall := float(np.mean(required_probes <= n_leaves))) < min(
            recall, 1
        ):
            n_leaves = math.ceil(n_leaves * PROBE_GROWTH_FACTOR)
        return Calibration(n_leaves, measured_recall)

    def search(self, queries: DataFrame, k: int, n_leaves: int) -> DataFrame:
        """Probe ``n_leaves`` leaves per query and return its top ``k`` matches as ``(query_id, rank, id, score)``.

        The query's own id is excluded. Scores are exact double-precision inner products, and ties are
        broken by smallest id. A query gets fewer than ``k`` rows only if the index has too few vectors.
        """
        dim = self._width
        valid_queries = _deduplicate_vectors(queries, *self._columns).filter(
            lit(bool(self._sizes.any()))
        )
        n_blocks = max(1, math.ceil(valid_queries.count() * dim / QUERY_BLOCK_CELLS))
        route = partial(
            _route_queries, self._tree, self._sizes, self._shelf_rows, n_leaves, k
        )
        routed = valid_queries.mapInArrow(
            route, f"{valid_queries.schema.toDDL()}, shelf long, leaves array<int>"
        )
        routed = routed.withColumn("block", pmod(F.hash("id"), lit(n_blocks)))

        # Safe to broadcast: the number of leaves is bounded by the sample size.
        leaves = {
            "leaf": np.arange(len(self._sizes)),
            "start": lengths_to_offsets(self._sizes)[:-1],
            "size": self._sizes,
        }
        with_offsets = self._filed.join(
            broadcast(self._spark.createDataFrame(pa.table(leaves))), "leaf"
        )
        shard = expr(
            f"(start + pmod(xxhash64(id), size)) div {self._shelf_rows}"
        ).alias("shelf")
        blocks = explode(sequence(lit(0), lit(n_blocks - 1))).alias("block")
        sharded = with_offsets.select("id", "vector", "leaf", shard, blocks)

        def search_shard(shard_queries: pa.Table, shard_vectors: pa.Table) -> pa.Table:
            return find_top_k_matches(shard_queries, shard_vectors, dim, k)

        n_tasks = compute_num_tasks(
            self._spark,
            4 * n_blocks * math.ceil(max(1, self._sizes.sum()) / self._shelf_rows),
        )
        grouped = [
            df.repartition(n_tasks, "shelf", "block").groupBy("shelf", "block")
            for df in (routed, sharded)
        ]
        top_k = _rank_top_k(
            grouped[0].cogroup(grouped[1]).applyInArrow(search_shard, MATCH_SCHEMA), k
        )
        return top_k.select(
            "query_id", "rank", col("id").alias(self._columns[0]), "score"
        )
