"""Sort each document's shingles by corpus-wide document frequency, rarest first.

The texts are shuffled once, into blocks. Each block sends its distinct shingles and their counts to
buckets, which sum the counts and return a one-byte frequency level per shingle. Pre-aggregating per
block limits skew: a bucket receives a shingle once per block, however frequent it is.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from headword.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    splitmix64,
    run_offsets,
    unpack_binary,
)
from headword.llm.frames import group_by_partition, compute_num_partitions
from headword.llm.shingles import ShingleSets, build_shingle_sets

COUNT_REQUEST_SCHEMA = "bucket int, asker int, keys binary, counts binary"
COUNT_RESPONSE_SCHEMA = "bucket int, asker int, levels binary"
ORDERED_SET_SCHEMA = (
    "id long, size long, signature binary, prefix array<long>, tokens binary"
)
# Per-row overhead added to the text size, which also bounds the number of rows per block.
ROW_BYTES = 128
# The frequency level is 0 for a shingle in one document and rises by this much each time document frequency doubles.
LEVELS_PER_DOUBLING = 4
MAX_FREQUENCY_LEVEL = 127


def _build_count_requests(
    block: pa.Table, shingle_sets: ShingleSets, n_buckets: int
) -> pa.Table:
    """Partition a block's shingle counts into one request per bucket.

    The high 32 bits of a fingerprint select the bucket, so only the low 32 bits are sent.
    Colliding shingles are counted together in every block, so the ordering stays consistent.
    """
    buckets = (
        (shingle_sets.vocabulary >> np.uint64(32)) * np.uint64(n_buckets)
        >> np.uint64(32)
    ).astype(np.int32)
    offsets = run_offsets(buckets)
    counts = np.bincount(shingle_sets.members).clip(max=0xFFFF)
    return pa.table(
        {
            "bucket": buckets[offsets[:-1]],
            "asker": pa.repeat(block["block"][0], len(offsets) - 1),
            "keys": pack_binary(shingle_sets.vocabulary.astype(np.uint32), offsets),
            "counts": pack_binary(counts.astype(np.uint16), offsets),
        }
    )


def _compute_frequency_levels(questions: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(questions["keys"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    doc_frequencies = np.bincount(
        key_indices, unpack_binary(questions["counts"], np.uint16)[0]
    )
    levels = np.minimum(
        LEVELS_PER_DOUBLING * np.log2(doc_frequencies), MAX_FREQUENCY_LEVEL
    ).astype(np.uint8)
    return questions.select(["bucket", "asker"]).append_column(
        "levels", pack_binary(levels[key_indices], offsets)
    )


def _sort_tokens_by_frequency(
    block: pa.Table, shingle_sets: ShingleSets, levels: np.ndarray, threshold: Fraction
) -> pa.Table:
    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(np.pad(np.cumsum(values), (1, 0))[shingle_sets.offsets])

    sizes = np.diff(shingle_sets.offsets)
    fingerprints = shingle_sets.vocabulary[shingle_sets.members]
    is_shared = levels[shingle_sets.members] > 0
    signatures = np.column_stack(
        [sum_per_text(fingerprints), sum_per_text(splitmix64(fingerprints))]
    )
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = sum_per_text(is_shared)
    prefix_lengths = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    candidate_indices = shingle_sets.members[
        is_shared & np.repeat(prefix_lengths > 0, sizes)
    ]
    tokens = levels[candidate_indices].astype(np.int64) << 56 | (
        shingle_sets.vocabulary[candidate_indices] >> np.uint64(8)
    ).astype(np.int64)
    offsets = lengths_to_offsets(n_shared * (prefix_lengths > 0))
    for row in np.flatnonzero(prefix_lengths):
        tokens[offsets[row] : offsets[row + 1]].sort()
    return pa.table(
        {
            "id": block["id"],
            "size": sizes,
            "signature": pack_binary(signatures, 2 * np.arange(len(sizes) + 1)),
            "prefix": to_list_array(
                tokens[concat_ranges(offsets[:-1], prefix_lengths)], prefix_lengths
            ),
            "tokens": pack_binary(tokens, offsets),
        }
    )


def build_ordered_sets(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one ``(id, size, signature, prefix, tokens)`` row for each ``(id, text)`` row.

    ``size`` is the number of distinct shingles, and equal sets have equal 128-bit signatures.
    ``tokens`` packs 64-bit integers in ascending order, which puts the rarest first. Shingles unique
    to one row would sort first but can never match, so they are dropped. ``prefix`` holds the remaining
    tokens used for prefix filtering; if it is empty, the row cannot match and ``tokens`` is empty too.
    """
    spark = texts.sparkSession
    [(total_bytes,)] = texts.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + ROW_BYTES)
    ).collect()
    n_blocks = compute_num_partitions(spark, total_bytes or 0, block_bytes)

    def request_counts(block: pa.Table) -> pa.Table:
        return _build_count_requests(
            block, build_shingle_sets(block["text"].combine_chunks(), width), n_blocks
        )

    def sort_tokens(block: pa.Table, responses: pa.Table) -> pa.Table:
        levels = unpack_binary(responses.sort_by("bucket")["levels"], np.uint8)[0]
        return _sort_tokens_by_frequency(
            block,
            build_shingle_sets(block["text"].combine_chunks(), width),
            levels,
            threshold,
        )

    block_id = pmod(xxhash64("id", "text"), lit(n_blocks)).cast("int")
    blocks = group_by_partition(texts.withColumn("block", block_id), "block", n_blocks)
    responses_df = group_by_partition(
        blocks.applyInArrow(request_counts, COUNT_REQUEST_SCHEMA), "bucket", n_blocks
    ).applyInArrow(_compute_frequency_levels, COUNT_RESPONSE_SCHEMA)
    return blocks.cogroup(
        group_by_partition(responses_df, "asker", n_blocks)
    ).applyInArrow(sort_tokens, ORDERED_SET_SCHEMA)
