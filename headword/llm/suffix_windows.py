"""Select the suffixes needed to find every repeated window, and extract repeated spans once they are sorted.

A *window* is a substring of ``width`` bytes. Its *anchor* (minimizer) is the position whose k-gram,
called the *head*, has the smallest hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Equal
windows have their anchors at the same offset, so sorting only the suffixes at anchors groups them
together without missing any. With 100-byte windows, about 39 consecutive windows share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from headword.llm.arrays import (
    as_byte_strings,
    run_start_mask,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from headword.llm.suffix_runs import (
    LOCATION_DTYPE,
    Suffixes,
    common_prefix_lengths,
    prefix_mask,
)

SPAN_DTYPE = np.dtype(
    [("doc", "<i8"), ("variant", "<i8"), ("start", "<i8"), ("end", "<i8")]
)
# Limits on the text and suffixes a task holds in memory at once, however long or repetitive a document is.
CHUNK_BYTES = 2 << 20
CHUNK_SUFFIXES = 70_000
# Anchors are computed for this many windows at a time so that the data fits in the CPU cache.
CACHE_WINDOWS = 1 << 14
POSITION_MASK = np.uint64(0xFFFF)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

Document = tuple[int, int, bytes]


def _merge_spans(
    locations: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge adjacent or overlapping spans within each document in ``locations``."""
    order = np.lexsort((starts, locations["variant"], locations["doc"]))
    docs = locations["doc"][order]
    variants = locations["variant"][order]
    starts = starts[order]
    ends = ends[order]
    doc_offsets = np.cumsum(run_start_mask(docs) | run_start_mask(variants)) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + ends)
    first_rows = np.flatnonzero(
        doc_offsets + starts > np.append(0, running_max_end)[:-1]
    )
    columns = (
        docs[first_rows],
        variants[first_rows],
        starts[first_rows],
        np.maximum.reduceat(ends, first_rows),
    )
    return np.asarray(np.rec.fromarrays(columns, dtype=SPAN_DTYPE))


def _corpus_ranks(locations: np.ndarray) -> np.ndarray:
    """Return each location's dense rank in corpus order. Locations from duplicate rows get equal ranks."""
    columns = locations["start"], locations["variant"], locations["doc"]
    order = np.lexsort(columns)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(
        np.any([run_start_mask(column[order]) for column in columns], axis=0)
    )
    return ranks


def _duplicate_mask(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose rank exceeds their group's minimum. Group ids must be numbered from 0."""
    min_ranks = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


@dataclass(frozen=True)
class WindowRules:
    """Anchor selection and repeat detection for a fixed window width."""

    width: int

    def __post_init__(self) -> None:
        if not 16 <= self.width <= 1024:
            raise ValueError(
                "The shortest repeat to remove must have 16 to 1,024 bytes."
            )

    @property
    def head(self) -> int:
        """The length in bytes of the k-gram hashed to select anchors."""
        return 8 * max(1, self.width // 32)

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.width - self.head

    @property
    def density(self) -> float:
        """The expected number of anchors per byte."""
        return 2 / (self.reach + 2)

    def _portions(
        self, documents: Iterable[Document]
    ) -> Iterator[list[tuple[int, int, int, bytes]]]:
        """Yield batches of ``(doc, variant, offset, bytes)`` segments. A long text's segments overlap so no window is lost."""
        batch, batch_bytes, step = [], 0, CHUNK_BYTES // 8
        for doc, variant, text in documents:
            for offset in range(0, len(text) - self.width + 1, step):
                segment = text[offset : offset + step + self.width - 1]
                batch.append((doc, variant, offset, segment))
                batch_bytes += len(segment)
                if batch_bytes >= CHUNK_BYTES:
                    yield batch
                    batch, batch_bytes = [], 0
        if batch:
            yield batch

    def _anchors(self, data: bytes) -> np.ndarray:
        """Return the anchor of the window starting at each position. Hash ties resolve to the leftmost position."""
        anchors = np.empty(len(data), np.int32)
        words = sliding_uint64(data)
        n_windows = len(data) - self.width + 1
        n_candidates = self.reach + 1
        for start in range(0, n_windows, CACHE_WINDOWS):
            n_hashes = min(CACHE_WINDOWS, n_windows - start) + self.reach
            block_words = words[start : start + n_hashes + self.head].copy()
            hashes = np.zeros(n_hashes, np.uint64)
            for offset in range(0, self.head, 8):
                hashes = (
                    (hashes >> np.uint64(23)) ^ block_words[offset : offset + n_hashes]
                ) * GOLDEN_RATIO
            sliding_min = hashes & ~POSITION_MASK | np.arange(n_hashes, dtype=np.uint64)
            n_covered = 1
            while n_covered < n_candidates:
                step = min(n_covered, n_candidates - n_covered)
                sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
                n_covered = n_covered + step
            anchors[start : start + len(sliding_min)] = (
                sliding_min & POSITION_MASK
            ).astype(np.int32) + start
        return anchors

    def anchored_suffixes(self, documents: Iterable[Document]) -> Iterator[Suffixes]:
        """Yield the suffix at each anchor, keeping only the bytes on either side that its windows cover."""
        for batch in self._portions(documents):
            *columns, segments = zip(*batch)
            docs, variants, offsets = map(np.array, columns)
            data = b"".join(segments)
            bounds = lengths_to_offsets([len(segment) for segment in segments])
            window_anchors = self._anchors(data)
            window_anchors[
                concat_ranges(
                    bounds[1:] - self.width + 1, np.full(len(segments), self.width - 1)
                )
            ] = -1
            group_offsets = run_offsets(window_anchors)
            valid_groups = np.flatnonzero(window_anchors[group_offsets[:-1]] >= 0)
            forward_view = sliding_window_view(
                np.frombuffer(data + bytes(self.width), np.uint8), self.width
            )
            backward_view = sliding_window_view(
                np.frombuffer(data[::-1] + bytes(self.reach), np.uint8), self.reach
            )
            for rows in np.split(
                valid_groups, range(CHUNK_SUFFIXES, len(valid_groups), CHUNK_SUFFIXES)
            ):
                first_window = group_offsets[rows]
                last_window = group_offsets[rows + 1] - 1
                anchors = window_anchors[first_window]
                segment_ids = np.searchsorted(bounds, first_window, "right") - 1
                locations = np.zeros(len(rows), LOCATION_DTYPE)
                locations["doc"], locations["variant"] = (
                    docs[segment_ids],
                    variants[segment_ids],
                )
                locations["start"] = (
                    anchors - bounds[segment_ids] + offsets[segment_ids]
                )
                locations["n_key"], locations["n_before"] = (
                    last_window + self.width - anchors,
                    anchors - first_window,
                )
                keys = forward_view[anchors] * prefix_mask(
                    locations["n_key"], self.width
                )
                yield Suffixes(
                    keys,
                    backward_view[len(data) - anchors]
                    * prefix_mask(locations["n_before"], self.reach),
                    locations,
                )

    def every_window(self, suffixes: Suffixes) -> Suffixes:
        """Expand each anchored suffix into one suffix per window, beginning at the window's start."""
        keys, before, locations = suffixes
        counts = locations["n_before"] + locations["n_key"] - self.width + 1
        rows = np.repeat(np.arange(len(locations)), counts)
        anchor_offsets = concat_ranges(self.width - locations["n_key"], counts)
        windows = sliding_window_view(
            np.hstack([before[:, ::-1], keys]), self.width, axis=1
        )[rows, self.reach - anchor_offsets]
        locations = locations[rows]
        locations["start"], locations["n_key"], locations["n_before"] = (
            locations["start"] - anchor_offsets,
            self.width,
            0,
        )
        return Suffixes(windows, np.zeros((len(rows), self.reach), np.uint8), locations)

    @staticmethod
    def sort_and_thin(suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
        """Sort and locally deduplicate suffixes.

        A suffix whose key and preceding bytes both match an earlier one is returned as a span, so it skips the shuffle.
        """
        keys, before, locations = suffixes
        lengths = np.column_stack([locations["n_key"], locations["n_before"]]).view(
            np.uint8
        )
        sort_keys = as_byte_strings(np.hstack([keys, before, lengths]))
        order = np.argsort(sort_keys)
        is_duplicate = _duplicate_mask(
            np.cumsum(run_start_mask(sort_keys[order])) - 1,
            _corpus_ranks(locations)[order],
        )
        duplicates = locations[order[is_duplicate]]
        spans = _merge_spans(
            duplicates,
            duplicates["start"] - duplicates["n_before"],
            duplicates["start"] + duplicates["n_key"],
        )
        return suffixes.take(order[~is_duplicate]), spans

    def repeats(self, suffixes: Suffixes, lcps: np.ndarray) -> np.ndarray:
        """Return the spans of windows that also occur earlier, given sorted suffixes and their LCP array.

        Two windows that start ``offset`` bytes before their anchors are equal if the suffixes share a
        prefix of ``width - offset`` bytes and the reversed preceding bytes share a prefix of ``offset`` bytes.
        """
        matches_previous = lcps >= self.head
        is_candidate = matches_previous | np.append(matches_previous[1:], False)
        before = suffixes.before[is_candidate]
        locations = suffixes.places[is_candidate]
        lcps = lcps[is_candidate]
        before_order = np.argsort(as_byte_strings(before))
        before_lcps = common_prefix_lengths(before[before_order])
        inverse_order = np.argsort(before_order)
        ranks = _corpus_ranks(locations)
        min_offsets = self.width - locations["n_key"]
        max_offsets = locations["n_before"].copy()
        min_match_offsets = np.full(len(locations), self.width)
        max_match_offsets = np.full(len(locations), -1)
        for offset in range(self.reach + 1):
            rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
            right_groups = np.cumsum(lcps < self.width - offset)[rows]
            left_groups = np.cumsum(before_lcps < offset)[inverse_order[rows]]
            rows = rows[
                _duplicate_mask(
                    pd.factorize(right_groups * (len(locations) + 1) + left_groups)[0],
                    ranks[rows],
                )
            ]
            min_match_offsets[rows], max_match_offsets[rows] = (
                np.minimum(min_match_offsets[rows], offset),
                offset,
            )
        has_match = max_match_offsets >= 0
        anchors = locations["start"][has_match]
        return _merge_spans(
            locations[has_match],
            anchors - max_match_offsets[has_match],
            anchors - min_match_offsets[has_match] + self.width,
        )
