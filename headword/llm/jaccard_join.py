"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with the rarest tokens first.

Similar sets share at least one prefix token (see ``rare_first``). A pairwise join on those tokens would
emit every pair in a cluster of near-duplicates many times. Instead, each prefix token is assigned a
*leader*, the set in which it appears earliest, and each set is shuffled once to each leader of its prefix
tokens. Filtering and verification then run within each leader's group (see ``prefix_filters``).

Each group is split into blocks of bounded size. The first pass compares each block with itself and the
leader. The second pass compares the blocks with each other, one pair per tile. When only connected
components are needed, members already connected to the leader are not compared with each other, so even
a very large cluster of near-duplicates takes linear time.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    to_json,
    when,
    xxhash64,
)

from headword.llm.frames import (
    MEGABYTE,
    restore_columns,
    low_memory_settings,
    set_aside,
)
from headword.llm.prefix_filters import join_tile
from headword.llm.rare_first import build_ordered_sets
from headword.plans.components import connected_components
from headword.plans.joins import lookup_join
from headword.plans.lineage import pin, checkpoint_result, release_checkpoints
from headword.plans.settings import get_shuffle_partitions

# Rows with a non-null ``one`` are links. The remaining rows identify members connected to their leader.
LINK_RESULT_SCHEMA = "one long, other long, jaccard double, leader long, row long"
TOKEN_BYTES = 8
# Fixed per-member overhead, in tokens, used when sizing blocks. It also bounds the number of pairs per tile.
MEMBER_TOKENS = 500


def _block_id(n_blocks: Column | str, seed: int) -> Column:
    return pmod(xxhash64("row", lit(seed)), n_blocks)


def _build_group_members(distinct_df: DataFrame) -> DataFrame:
    """Return ``(row, leader, size, n_tokens, places)`` for each set and each leader of its prefix tokens.

    ``places`` lists the positions in the set's prefix whose tokens are assigned to that leader.
    """
    n_tokens = (length("tokens") / TOKEN_BYTES).cast("long").alias("n_tokens")
    postings_df = distinct_df.select(
        "row", "size", n_tokens, posexplode("prefix").alias("place", "token")
    )
    position = col("size") - col("n_tokens") + col("place")
    sort_key = shiftleft(position, 32) + shiftrightunsigned(xxhash64("row"), 32)
    token_stats_df = postings_df.groupBy("token").agg(
        min_by("row", sort_key).alias("leader"), count("*").alias("n_sets")
    )
    leaders_df = pin(token_stats_df.filter(col("n_sets") > 1).drop("n_sets"))
    grouped = lookup_join(postings_df, leaders_df, ["token"]).groupBy(
        "row", "leader", "size", "n_tokens"
    )
    members_df = pin(grouped.agg(sort_array(collect_list("place")).alias("places")))
    release_checkpoints(leaders_df)
    return members_df


def _assign_blocks(
    members_df: DataFrame, block_tokens: int, threshold: Fraction
) -> tuple[DataFrame, bool]:
    """Hash each group into ``n_blocks`` blocks, with the block id in ``met``, and report whether any group was split.

    In split groups, the positional filter runs before the sets are shuffled: a member is kept only if it
    has enough tokens, from its first position in ``places`` onward, to match the group's smallest set.
    """
    members_df = members_df.withColumn(
        "share", least((col("n_tokens") + MEMBER_TOKENS) / block_tokens, lit(1.0))
    )
    group_stats_df = members_df.groupBy("leader").agg(
        ceil(F.sum("share")).alias("n_blocks"), F.min("size").alias("smallest")
    )
    large_groups_df = pin(group_stats_df.filter(col("n_blocks") > 1))
    joined_df = lookup_join(members_df, large_groups_df, ["leader"], "left").fillna(
        {"n_blocks": 1, "smallest": 0}
    )
    max_overlap = col("n_tokens") - col("places")[0]
    min_ratio = threshold / (1 + threshold)
    can_match = (
        max_overlap * min_ratio.denominator
        >= (col("size") + col("smallest")) * min_ratio.numerator
    )
    candidates_df = joined_df.filter(can_match | (col("row") == col("leader")))
    return (
        candidates_df.withColumn("met", _block_id("n_blocks", 0)),
        not large_groups_df.isEmpty(),
    )


def _build_within_block_tiles(members_df: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the group's leader into each tile."""
    all_blocks = sequence(lit(0).cast("long"), col("n_blocks") - 1)
    block_ids = when(col("row") == col("leader"), all_blocks).otherwise(array("met"))
    unique_labels = {name: col("row") for name in ("met", "side", "label")}
    return members_df.select(
        "leader", "row", "places", explode(block_ids).alias("tile")
    ).withColumns(unique_labels)


def _build_cross_block_tiles(members_df: DataFrame, core_df: DataFrame) -> DataFrame:
    """Hash core and non-core members into separate new blocks and build a tile for each pair of blocks.

    Core members are already connected to their leader, so pairs of two core blocks are skipped.
    """
    members_df = members_df.join(
        core_df.withColumn("in_core", lit(True)), ["row", "leader"], "left"
    ).fillna(False)
    in_core = col("in_core")
    zero = lit(0).cast("long")
    block_counts_df = members_df.groupBy("leader").agg(
        ceil(F.sum(when(~in_core, col("share")).otherwise(0))).alias("n_loose"),
        ceil(F.sum(when(in_core, col("share")).otherwise(0))).alias("n_core"),
    )
    n_non_core = col("n_loose")
    n_total = col("n_loose") + col("n_core")
    blocked_df = lookup_join(
        members_df, pin(block_counts_df.filter(n_non_core > 0)), ["leader"]
    )
    blocked_df = blocked_df.withColumn(
        "block",
        when(in_core, n_non_core + _block_id("n_core", 1)).otherwise(
            _block_id(n_non_core, 1)
        ),
    )
    paired_df = blocked_df.withColumn(
        "partner",
        explode(sequence(zero, when(in_core, n_non_core).otherwise(n_total) - 1)),
    )
    return paired_df.select(
        "leader",
        "row",
        "places",
        "met",
        (least("block", "partner") * n_total + greatest("block", "partner")).alias(
            "tile"
        ),
        when(col("block") == col("partner"), col("row"))
        .otherwise(col("block"))
        .alias("side"),
        when(in_core, col("leader")).otherwise(col("row")).alias("label"),
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``width`` words
    yields a single shingle of all its words. Null, empty and blank texts have no shingles and no links.
    Long texts are not truncated. The threshold is inclusive. Rows with the same id are treated as one
    document that has the links of all their texts. Rows with a null id have no links and no component.

    Each task holds about ``block_bytes`` of text, or two blocks of ``block_tokens`` shingles, in memory.
    """

    width: int = 5
    threshold: float = 0.8
    id_col: str = "doc_id"
    text_col: str = "text"
    block_bytes: int = 4 * MEGABYTE
    block_tokens: int = 500_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must lie in (0, 1]."
            )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Find all similar pairs of distinct shingle sets, and the documents with identical sets.

        Returns two DataFrames. The first has ``(one, other, jaccard)``, where each set is represented by
        its smallest id and ``one <= other``. The second has ``(id, representative)`` for each document
        whose set is identical to that of a smaller id.
        """
        with low_memory_settings(documents.sparkSession):
            _, duplicates_df, links_df = self._join(documents, spanning=False)
        ordered_ids = least("one", "other").alias("one"), greatest(
            "one", "other"
        ).alias("other")
        return links_df.select(*ordered_ids, "jaccard"), duplicates_df.toDF(
            self.id_col, "representative"
        )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``(id, n_shingles, component_id)`` per input row, where ``component_id`` is the component's smallest id."""

        def compute_components() -> DataFrame:
            sets_df, duplicates_df, links_df = self._join(documents, spanning=True)
            components_df = pin(
                connected_components(
                    pin(duplicates_df.union(links_df.select("one", "other")))
                )
            )
            joined_df = lookup_join(
                sets_df.select("id", "size"),
                components_df.toDF("id", "component"),
                ["id"],
                "left",
            )
            return joined_df.withColumn("component", coalesce("component", "id"))

        with low_memory_settings(documents.sparkSession):
            return checkpoint_result(compute_components).toDF(
                self.id_col, "n_shingles", "component_id"
            )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row with the smallest id in each component, plus all rows with a null id. All columns are preserved."""
        with low_memory_settings(documents.sparkSession):
            components_df = (
                self.components(documents).toDF("id", "size", "component").dropna()
            )
            id_counts_df = components_df.groupBy(
                "id", (col("id") == col("component")).alias("stays")
            ).count()
            duplicate_ids_df = pin(
                id_counts_df.filter(~col("stays") | (col("count") > 1)).drop("count")
            )
            flagged_df = lookup_join(
                set_aside(documents, id=col(self.id_col).cast("long")),
                duplicate_ids_df,
                ["id"],
                "left",
            )
        deduped_df = flagged_df.filter(col("stays").isNull()).select("given")
        if not duplicate_ids_df.filter("stays").isEmpty():
            first_row = min_by("given", to_json("given")).alias("given")
            deduped_df = deduped_df.union(
                flagged_df.filter("stays").groupBy("id").agg(first_row).select("given")
            )
        return restore_columns(deduped_df)

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _join(
        self, documents: DataFrame, spanning: bool
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the ordered sets, links from exact duplicates to their representatives, and links between representatives."""
        texts_df = documents.select(col(self.id_col).cast("long"), self.text_col).toDF(
            "id", "text"
        )
        sets_df = pin(
            build_ordered_sets(texts_df, self.width, self._fraction, self.block_bytes)
        )
        candidates_df = sets_df.filter((size("prefix") > 0) & col("id").isNotNull())
        agg_exprs = [first(name).alias(name) for name in ("size", "prefix", "tokens")]
        signatures_df = candidates_df.groupBy("signature").agg(
            F.min("id").alias("representative"), *agg_exprs
        )
        distinct_df = pin(
            signatures_df.withColumn("row", monotonically_increasing_id())
        )
        joined_df = lookup_join(
            candidates_df,
            distinct_df.select("signature", "representative"),
            ["signature"],
        )
        duplicates_df = joined_df.filter(col("id") != col("representative")).select(
            "id", "representative"
        )

        members_df, has_split_groups = _assign_blocks(
            _build_group_members(distinct_df), self.block_tokens, self._fraction
        )
        matches_df = self._verify(
            _build_within_block_tiles(members_df), distinct_df, spanning
        )
        if has_split_groups:
            split_members_df = members_df.filter(
                (col("n_blocks") > 1) & (col("row") != col("leader"))
            )
            core_df = matches_df.filter(col("one").isNull()).select("row", "leader")
            matches_df = matches_df.union(
                self._verify(
                    _build_cross_block_tiles(split_members_df, core_df),
                    distinct_df,
                    spanning,
                )
            )
        return (
            sets_df,
            duplicates_df.toDF("one", "other"),
            matches_df.filter(col("one").isNotNull()),
        )

    def _verify(
        self, tiles_df: DataFrame, distinct_df: DataFrame, spanning: bool
    ) -> DataFrame:
        threshold = self._fraction

        def verify_tile(tile: pa.Table) -> pa.Table:
            # Sort the leader first because it is the most likely match.
            tile = tile.take(pc.sort_indices(pc.not_equal(tile["row"], tile["leader"])))
            links, labels = join_tile(tile, threshold, spanning)
            left, right, overlap = np.array(links, np.int64).reshape(-1, 3).T
            ids = tile["representative"].to_numpy()
            sizes = tile["size"].to_numpy()
            jaccard = overlap / (sizes[left] + sizes[right] - overlap)
            core_rows = tile.select(["leader", "row"]).filter(
                (labels == labels[0]) & spanning
            )
            link_rows = pa.table(
                {"one": ids[left], "other": ids[right], "jaccard": jaccard}
            )
            return pa.concat_tables([link_rows, core_rows], promote_options="default")

        enriched_df = tiles_df.join(
            distinct_df.select("row", "representative", "size", "tokens"), "row"
        )
        partitioned_df = enriched_df.repartition(
            get_shuffle_partitions(tiles_df.sparkSession), "leader", "tile"
        )
        return pin(
            partitioned_df.groupBy("leader", "tile").applyInArrow(
                verify_tile, LINK_RESULT_SCHEMA
            )
        )
