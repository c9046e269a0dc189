"""Near-duplicate detection for embeddings using LSH bucketing, candidate verification and connected components.

Exact duplicates are collapsed first. In each hash table, a vector is assigned to its primary bucket and
to a few additional probe buckets (see ``cross_polytope``). Skewed buckets are split into blocks, and each
pair of blocks is compared as one tile. A tile outputs only link counts and a spanning forest, so pairs
are never shuffled. Tables are searched sequentially, so only one table's shuffle files are on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from headword.llm.cross_polytope import CrossPolytopeHash
from headword.llm.embeddings import is_valid_vector, to_padded_matrix, unit_rows
from headword.llm.frames import low_memory_settings
from headword.plans.components import connected_components
from headword.plans.joins import fits_broadcast, lookup_join
from headword.plans.lineage import pin, checkpoint_result

# Two 64-bit hashes form the fingerprint that identifies a distinct vector.
FINGERPRINT_COLS = ["high", "low"]
LINK_RESULT_SCHEMA = "high long, low long, id long, n_links long, root long"
# Hadamard rotations are not random enough below this dimension.
MIN_WIDTH = 32


def _probe_buckets(
    hasher: CrossPolytopeHash, n_tables: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors = unit_rows(to_padded_matrix(batch["vector"], hasher.width))
        for table_idx in range(n_tables):
            buckets = hasher.probes(unit_vectors, table_idx).ravel()
            yield pa.record_batch(
                {"table": np.full(len(buckets), table_idx), "bucket": buckets}
            )


def _assign_tiles(
    distinct_df: DataFrame,
    hasher: CrossPolytopeHash,
    table_idx: int,
    skewed_df: DataFrame,
    can_broadcast: bool,
) -> DataFrame:
    """Replicate each vector to every tile that includes its block, in each bucket it probes."""

    def compute_probes(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(
                hasher.probes(
                    unit_rows(to_padded_matrix(vectors, hasher.width)), table_idx
                )
            )
        )

    bucketed_df = distinct_df.select(
        "*",
        posexplode(arrow_udf(compute_probes, "array<long>")("vector")).alias(
            "probe", "bucket"
        ),
    )
    blocked_df = lookup_join(
        bucketed_df,
        skewed_df.filter(col("table") == table_idx).drop("table"),
        ["bucket"],
        "left",
        small=can_broadcast,
    )
    blocked_df = blocked_df.fillna({"n_blocks": 1}).withColumn(
        "block", pmod("high", "n_blocks")
    )
    paired_df = blocked_df.withColumn(
        "partner", explode(sequence(lit(0).cast("long"), col("n_blocks") - 1))
    )
    tile_id = least("block", "partner") * col("n_blocks") + greatest("block", "partner")
    return paired_df.withColumn("tile", tile_id).drop("n_blocks")


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given the edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while np.any(roots[roots] != roots):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _verify(
    tile: pa.Table, hasher: CrossPolytopeHash, table_idx: int, threshold: float
) -> pa.Table:
    """Verify a tile's candidate pairs and return the link count and component root of each linked vector.

    A pair is a candidate if its first vector probes the primary bucket of the second in this table but
    not in any earlier table.
    """
    tile = tile.sort_by([(name, "ascending") for name in ("id", *FINGERPRINT_COLS)])
    ids, copy_counts, probe_ranks = (
        tile[name].to_numpy() for name in ("id", "copies", "probe")
    )
    blocks = tile["block"].to_numpy()
    partner_blocks = tile["partner"].to_numpy()
    unit_vectors = unit_rows(to_padded_matrix(tile["vector"], hasher.width))
    primary_idx = np.flatnonzero(probe_ranks == 0)
    left, right = np.nonzero(unit_vectors @ unit_vectors[primary_idx].T >= threshold)
    pairs = np.stack([left, primary_idx[right]])
    pairs = pairs[
        :, (pairs[0] < pairs[1]) & (partner_blocks[pairs[0]] == blocks[pairs[1]])
    ]
    for prev_table_idx in range(table_idx):
        if pairs.size:
            pairs = pairs[:, ~hasher.collide(*pairs, unit_vectors, prev_table_idx)]
    n_links = np.bincount(
        pairs.ravel(), copy_counts[pairs[::-1].ravel()], len(tile)
    ).astype(np.int64)
    key_columns = {name: tile[name] for name in (*FINGERPRINT_COLS, "id")}
    return pa.table(
        key_columns
        | {"n_links": n_links, "root": ids[_find_component_roots(len(tile), *pairs)]}
    ).filter(n_links > 0)


def _search_table(
    tiles_df: DataFrame, hasher: CrossPolytopeHash, table_idx: int, threshold: float
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify(tile, hasher, table_idx, threshold)

    return pin(
        tiles_df.groupBy("bucket", "tile").applyInArrow(verify_tile, LINK_RESULT_SCHEMA)
    )


def _search_hash_tables(
    distinct_df: DataFrame,
    hasher: CrossPolytopeHash,
    threshold: float,
    recall: float,
    block_rows: int,
) -> DataFrame:
    """Search enough hash tables to reach the target ``recall`` and union their results."""
    n_tables = hasher.tables_for(threshold, recall)
    probes_df = distinct_df.select("vector").mapInArrow(
        partial(_probe_buckets, hasher, n_tables), "table long, bucket long"
    )
    block_counts_df = probes_df.groupBy("bucket", "table").agg(
        ceil(count("*") / block_rows).alias("n_blocks")
    )
    skewed_df = pin(block_counts_df.filter(col("n_blocks") > 1))
    can_broadcast = fits_broadcast(skewed_df)
    tile_dfs = (
        _assign_tiles(distinct_df, hasher, table_idx, skewed_df, can_broadcast)
        for table_idx in range(n_tables)
    )
    return reduce(
        DataFrame.union,
        [
            _search_table(df, hasher, table_idx, threshold)
            for table_idx, df in enumerate(tile_dfs)
        ],
    )


def _assign_components(
    vectors_df: DataFrame, distinct_df: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return ``(id, n_links, component)`` for every row, counting both near and exact duplicates as links."""
    counts_df = matches_df.groupBy(*FINGERPRINT_COLS).agg(
        F.sum("n_links").alias("n_links")
    )
    linked_df = distinct_df.join(counts_df, FINGERPRINT_COLS, "left").fillna(
        {"n_links": 0}
    )
    linked_df = linked_df.withColumn(
        "n_links", col("n_links") + col("copies") - 1
    ).filter(col("n_links") > 0)
    linked_df = pin(
        linked_df.select(*FINGERPRINT_COLS, "n_links", col("id").alias("root"))
    )
    members_df = pin(
        lookup_join(
            vectors_df.drop("vector"), linked_df, FINGERPRINT_COLS, "left"
        ).select("id", "n_links", "root")
    )
    edges_df = (
        members_df.select("id", "root")
        .union(matches_df.select("id", "root"))
        .filter("id != root")
        .distinct()
    )
    components_df = pin(connected_components(pin(edges_df.toDF("one", "other")))).toDF(
        "id", "component"
    )
    joined_df = lookup_join(members_df, components_df, ["id"], "left").fillna(
        {"n_links": 0}
    )
    return joined_df.select(
        "id", "n_links", coalesce("component", "id").alias("component")
    )


def find_near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.999,
    n_probes: int = 4,
    bucket_rows: int = 128,
    block_rows: int = 1024,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``(id, n_links, component_id, kept)`` for each input row.

    ``component_id`` is the smallest id in the component, and ``kept`` is true for rows with that id.

    Two vectors are linked only if their double-precision cosine similarity is at least ``threshold``. A pair
    exactly at the threshold is found with probability ``recall``, more similar pairs with higher probability,
    and exact duplicates always. The bucket count targets ``bucket_rows`` distinct vectors per bucket, and a
    tile holds two blocks of about ``block_rows`` rows each.

    Rows with a null id, or with a null, empty, zero or non-finite vector, have no links. Shorter vectors
    are zero-padded. Duplicate rows link to each other, and rows with the same id belong to the same
    component. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    vectors_df = embeddings.select(col(id_col).cast("long"), vector_col).toDF(
        "id", "vector"
    )
    is_valid = col("id").isNotNull() & is_valid_vector("vector")
    vectors_df = vectors_df.withColumns(
        {
            name: when(is_valid, xxhash64(lit(name), "vector"))
            for name in FINGERPRINT_COLS
        }
    )

    def compute_components() -> DataFrame:
        agg_exprs = (
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        distinct_df = pin(
            vectors_df.filter(col("high").isNotNull())
            .groupBy(*FINGERPRINT_COLS)
            .agg(*agg_exprs)
        )
        [(n_distinct, width)] = distinct_df.agg(
            count("*"), greatest(F.max(size("vector")), lit(MIN_WIDTH))
        ).collect()
        bits = max(
            MIN_WIDTH.bit_length(), math.ceil(math.log2(1 + n_distinct / bucket_rows))
        )
        hasher = CrossPolytopeHash(1 << (width - 1).bit_length(), bits, n_probes, seed)
        return _assign_components(
            vectors_df,
            distinct_df,
            _search_hash_tables(distinct_df, hasher, threshold, recall, block_rows),
        )

    with low_memory_settings(embeddings.sparkSession):
        components_df = checkpoint_result(compute_components).toDF(
            id_col, "n_links", "component_id"
        )
    return components_df.withColumn("kept", col("component_id").eqNullSafe(col(id_col)))
