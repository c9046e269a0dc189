"""Co-locate rows by batch and language so that phrases can be processed without shuffling them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, octet_length, pmod, xxhash64

from headword.plans.blocks import block_count
from headword.plans.joins import lookup_join, compute_table_stats
from headword.plans.lineage import pin

BYTES_PER_BLOCK = 3_000_000
# A batch with more bytes than this in one language is split across multiple blocks.
BYTES_PER_PART = 1_500_000
BATCH_KEY_COLS = ["batch_id", "lang"]


def batch_hash() -> Column:
    """Hash the batch id and language. Used only to route rows, so collisions do not affect grouping."""
    return xxhash64(col("batch_id").cast("string"), "lang")


def get_batch_indices(block: pa.Table) -> np.ndarray:
    """Return the zero-based index of each row's ``(batch_id, lang)`` group within the block."""
    batch_codes, lang_codes = (
        block[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for name in BATCH_KEY_COLS
    )
    return np.unique(
        batch_codes.astype(np.int64) * len(block) + lang_codes, return_inverse=True
    )[1]


@dataclass(frozen=True)
class BatchBlockLayout:
    """Assignment of batches to ``n_blocks`` blocks. ``split`` holds ``n_parts`` for each oversized batch."""

    n_blocks: int
    split: DataFrame
    n_split: int
    small: bool

    @classmethod
    def for_texts(cls, texts: DataFrame) -> BatchBlockLayout:
        """Compute a layout from the text sizes of ``(batch_id, lang, text)`` rows."""
        size = F.sum(octet_length("text") + 1).alias("size")
        batch_sizes = pin(texts.groupBy(batch_hash().alias("batch_hash")).agg(size))
        [(total_bytes,)] = batch_sizes.agg(F.sum("size")).collect()
        split = batch_sizes.select(
            "batch_hash", ceil(col("size") / BYTES_PER_PART).alias("n_parts")
        ).filter("n_parts > 1")
        stats = compute_table_stats(split, n_split=count("*"))
        return cls(
            block_count(texts.sparkSession, total_bytes, BYTES_PER_BLOCK),
            split,
            stats.n_split,
            stats.small,
        )

    def place(self, rows: DataFrame, salt: Column) -> DataFrame:
        """Add ``block`` and ``is_split`` columns. For split batches, the integer ``salt`` selects the part."""
        hashed = rows.withColumn("batch_hash", batch_hash())
        with_n_parts = lookup_join(
            hashed, self.split, ["batch_hash"], "left", small=self.small
        ).fillna({"n_parts": 1})
        block = pmod(
            col("batch_hash") % self.n_blocks + pmod(salt, "n_parts"),
            lit(self.n_blocks),
        )
        assigned = with_n_parts.withColumns(
            {"block": block.cast("int"), "is_split": col("n_parts") > 1}
        )
        return assigned.drop("batch_hash", "n_parts")
