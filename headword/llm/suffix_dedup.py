"""Exact substring deduplication with a suffix array built by a distributed merge sort.

1. Each task sorts the suffixes of a few megabytes of text at a time (see ``suffix_windows``).
2. It range-partitions them at sampled splitters into runs, which are front-coded and shuffled.
3. Each bucket merges its runs with a loser tree (see ``suffix_runs``). The merge also yields the
   longest common prefixes (LCPs), which identify the repeats. Matching compares bytes, never hashes.

With more buckets than ``fan_out``, intermediate levels merge and repartition the runs to keep them long.
Every task sorts its input first, so a retried task produces exactly the same runs.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    desc,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from headword.llm.arrays import (
    as_byte_strings,
    iter_group_indices,
    pack_binary,
    release_unused_memory,
    splitmix64,
    unpack_binary,
)
from headword.llm.frames import (
    MEGABYTE,
    restore_columns,
    group_by_partition,
    compute_num_partitions,
    low_memory_settings,
    set_aside,
    count_text_bytes,
)
from headword.llm.suffix_runs import Suffixes, encode_run, merge_runs
from headword.llm.suffix_windows import (
    CHUNK_SUFFIXES,
    SPAN_DTYPE,
    Document,
    WindowRules,
)
from headword.plans.lineage import pin, release_checkpoints
from headword.plans.sharing import broadcast_by_value

RUN_SCHEMA = "task int, run binary, spans binary"
SPAN_SCHEMA = "doc long, variant long, start long, end long"
MAX_ID = 2**63 - 1
# Sampling only affects bucket balance. It takes about one in 32 suffixes from a subset of the documents.
SAMPLES_PER_BUCKET = 128
SAMPLE_STRIDE = 32
# These cap the size of the partitioner. Additional buckets share a range and are hash-partitioned within it.
MAX_RANGES = 1024
MAX_HOT_PREFIXES = 100_000


def _hashes(matrix: np.ndarray, modulus: int) -> np.ndarray:
    hashes = np.zeros(len(matrix), np.uint64)
    for column in np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 8))).view("<u8").T:
        hashes = splitmix64(hashes ^ column)
    return (hashes % np.uint64(modulus)).astype(np.int64)


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Assigns each suffix to the bucket that sorts it.

    Suffixes with the same head (fixed-length prefix) must be co-located. A head frequent enough to skew
    its bucket is *hot*: its windows are sorted individually and hash-partitioned across all buckets by
    their full contents.
    """

    windows: WindowRules
    splitters: np.ndarray
    buckets_per_range: int
    hot_heads: np.ndarray

    @property
    def n_buckets(self) -> int:
        return (len(self.splitters) + 1) * self.buckets_per_range

    def sort(self, unsorted: Suffixes) -> Iterator[tuple[Suffixes, np.ndarray]]:
        """Yield sorted suffixes with their buckets assigned, along with the repeated spans found locally."""
        suffixes, spans = self.windows.sort_and_thin(unsorted)
        heads = suffixes.keys[:, : self.windows.head]
        first_bucket = (
            np.searchsorted(self.splitters, as_byte_strings(heads))
            * self.buckets_per_range
        )
        suffixes.places["bucket"] = first_bucket + _hashes(
            heads, self.buckets_per_range
        )
        is_hot = np.isin(_hashes(heads, MAX_ID), self.hot_heads)
        yield suffixes.take(~is_hot), spans
        hot_rows = np.flatnonzero(is_hot)
        chunk_size = CHUNK_SUFFIXES // self.windows.reach
        for start in range(0, len(hot_rows), chunk_size):
            expanded, spans = self.windows.sort_and_thin(
                self.windows.every_window(suffixes.take(hot_rows[start:][:chunk_size]))
            )
            expanded.places["bucket"] = _hashes(expanded.keys, self.n_buckets)
            yield expanded, spans


def _iter_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Document]:
    for batch in batches:
        yield from zip(
            batch["doc"].to_pylist(),
            batch["variant"].to_pylist(),
            (text.as_py() for text in batch["text"]),
        )


def _plan(
    texts: DataFrame, windows: WindowRules, bucket_bytes: int
) -> _SuffixPartitioner:
    total_bytes = max(1, count_text_bytes(texts, "text"))
    n_buckets = compute_num_partitions(texts.sparkSession, total_bytes, bucket_bytes)
    n_ranges = min(n_buckets, MAX_RANGES)

    def sample_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for keys, _, _ in windows.anchored_suffixes(_iter_documents(batches)):
            heads = keys[
                rng.integers(SAMPLE_STRIDE, size=len(keys)) == 0, : windows.head
            ]
            yield pa.record_batch(
                {"head": pack_binary(heads, np.arange(len(heads) + 1) * windows.head)}
            )

    def collect_heads(heads_df: DataFrame) -> np.ndarray:
        return unpack_binary(heads_df.toArrow()["head"], np.uint8)[0].reshape(
            -1, windows.head
        )

    fraction = min(
        1.0,
        n_buckets
        * SAMPLES_PER_BUCKET
        * SAMPLE_STRIDE
        / (total_bytes * windows.density),
    )
    sample_df = pin(
        texts.sample(fraction, seed=0).mapInArrow(sample_heads, "head binary")
    )
    frequent_df = (
        sample_df.groupBy("head")
        .count()
        .filter(col("count") >= SAMPLES_PER_BUCKET // 2)
    )
    hot_heads = _hashes(
        collect_heads(
            frequent_df.orderBy(desc("count"), "head").limit(MAX_HOT_PREFIXES)
        ),
        MAX_ID,
    )
    heads = collect_heads(
        sample_df.sample(n_ranges / n_buckets, seed=0).limit(
            4 * MAX_RANGES * SAMPLES_PER_BUCKET
        )
    )
    release_checkpoints(sample_df)
    heads = np.sort(as_byte_strings(heads[~np.isin(_hashes(heads, MAX_ID), hot_heads)]))
    splitters = (
        np.unique(heads[np.arange(1, n_ranges) * len(heads) // n_ranges])
        if len(heads)
        else heads
    )
    return _SuffixPartitioner(
        windows, splitters, round(n_buckets / (len(splitters) + 1)), hot_heads
    )


def _split_into_runs(
    suffixes: Suffixes, spans: np.ndarray, stride: int
) -> pa.RecordBatch:
    """Encode one run per group of ``stride`` buckets and route it to one of that group's ``stride`` tasks.

    Spans that have already been found are passed through with the runs.
    """
    groups = iter_group_indices(suffixes.places["bucket"] // stride)
    runs = {
        group_id * stride: encode_run(suffixes.take(rows)) for group_id, rows in groups
    }
    runs = runs or {zlib.crc32(spans.tobytes()) >> 2: b""}
    return pa.record_batch(
        {
            "task": pa.array(
                [
                    first_task + zlib.crc32(run) % stride
                    for first_task, run in runs.items()
                ],
                pa.int32(),
            ),
            "run": list(runs.values()),
            "spans": [chunk.tobytes() for chunk in np.array_split(spans, len(runs))],
        }
    )


def _build_initial_runs(
    layout: Broadcast, stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for unsorted in layout.value.windows.anchored_suffixes(_iter_documents(batches)):
        for suffixes, spans in layout.value.sort(unsorted):
            release_unused_memory()
            yield _split_into_runs(suffixes, spans, stride)


def _merge_level(
    runs: DataFrame, windows: WindowRules, n_buckets: int, next_stride: int
) -> DataFrame:
    """Merge each task's runs, then repartition them for the next level or, at the last level, extract the spans."""

    def merge_task_runs(table: pa.Table) -> pa.Table:
        release_unused_memory()
        encoded_runs = sorted(filter(None, table["run"].to_pylist()))
        spans = np.sort(unpack_binary(table["spans"], SPAN_DTYPE)[0])
        if encoded_runs:
            suffixes, lcps = merge_runs(encoded_runs, windows.width, windows.reach)
            if next_stride:
                return pa.table(_split_into_runs(suffixes, spans, next_stride))
            spans = np.concatenate([spans, windows.repeats(suffixes, lcps)])
        return (
            table
            if next_stride
            else pa.table({name: spans[name] for name in SPAN_DTYPE.names})
        )

    return group_by_partition(runs, "task", n_buckets).applyInArrow(
        merge_task_runs, RUN_SCHEMA if next_stride else SPAN_SCHEMA
    )


def _merge_and_collect_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping spans and collect them into a sorted array."""
    doc_window = Window.partitionBy("doc", "variant").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered_df = flagged_df.withColumn(
        "number",
        count_if("opens").over(doc_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    merged_df = numbered_df.groupBy("doc", "variant", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy("doc", "variant").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def repeated_spans(
    documents: DataFrame,
    *,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = 6 * MEGABYTE,
    fan_out: int = 512,
) -> DataFrame:
    """Add ``repeated_spans``: the maximal ``(start, end)`` UTF-8 byte ranges that duplicate earlier text.

    A byte is a duplicate if it lies in a substring of ``min_bytes`` bytes that also occurs in a document
    with a smaller id, or starts earlier in the same document. Matches may overlap but never cross
    document boundaries. Each task sorts the suffixes of about ``bucket_bytes`` of text at a time.

    All rows and columns are preserved. Null, empty and short texts have no spans, and long texts are
    searched in full. Duplicate rows are treated as one document and get the same spans. Null ids
    sort last, and different texts with the same id are ordered by their CRC-32.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2.")
    spark = documents.sparkSession
    windows = WindowRules(min_bytes)
    text = col(text_col).cast("binary")
    join_keys = {
        "doc": coalesce(col(id_col).cast("long"), lit(MAX_ID)),
        "variant": crc32(text),
    }
    texts = (
        documents.select(*join_keys.values(), text)
        .toDF(*join_keys, "text")
        .filter(length("text") >= min_bytes)
    )
    with low_memory_settings(spark):
        partitioner = _plan(texts, windows, bucket_bytes)
        n_levels = max(1, math.ceil(math.log(partitioner.n_buckets, fan_out)))
        branching_factor = max(2, math.ceil(partitioner.n_buckets ** (1 / n_levels)))
        stride = branching_factor ** (n_levels - 1)
        level_df = texts.sortWithinPartitions(*join_keys).mapInArrow(
            partial(
                _build_initial_runs, broadcast_by_value(spark, partitioner), stride
            ),
            RUN_SCHEMA,
        )
        while stride:
            stride //= branching_factor
            level_df = _merge_level(level_df, windows, partitioner.n_buckets, stride)
        spans_df = pin(_merge_and_collect_spans(level_df))
    joined_df = set_aside(documents, **join_keys).join(
        spans_df, list(join_keys), "left"
    )
    return restore_columns(joined_df, repeated_spans=coalesce("spans", array()))


def _iter_remaining_segments(
    texts: pa.Array, span_lists: pa.Array
) -> Iterator[list[bytes]]:
    for value, spans in zip(texts, span_lists.to_pylist()):
        text = value.as_py() or b""
        bounds = [
            0,
            *(bound for span in spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def remove_spans_as_bytes(
    text: Column, spans: Column, *, whole_characters: bool = False
) -> Column:
    """Return the UTF-8 bytes of ``text`` with ``spans`` removed, or null if ``text`` is null.

    A span may start or end inside a multi-byte character. With ``whole_characters``, that character is removed entirely.
    """

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = _iter_remaining_segments(texts, span_lists)
        if whole_characters:
            rows = (
                [segment.decode(errors="ignore").encode() for segment in segments]
                for segments in rows
            )
        return pa.array(map(b"".join, rows), pa.binary(), size=len(texts))

    # Only texts with spans to remove are sent to the Python worker.
    text_bytes = text.cast("binary")
    has_spans = size(spans) > 0
    return when(
        has_spans,
        arrow_udf(remove_from_batch, "binary")(when(has_spans, text_bytes), spans),
    ).otherwise(text_bytes)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove every character of ``text`` that overlaps ``spans``. Return null if ``text`` is null."""
    return remove_spans_as_bytes(text, spans, whole_characters=True).cast("string")
