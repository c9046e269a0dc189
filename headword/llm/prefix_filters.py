"""Set similarity join within one tile of documents: prefix indexing, candidate filtering and verification.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headword.llm.arrays import iter_group_indices, concat_ranges, unpack_binary

# Number of suffix filter partitions, equivalent to three levels of binary splitting.
SUFFIX_PARTS = 8


def suffix_overlap_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted arrays: split at the same pivots and sum the shorter lengths."""
    left_splits = np.arange(SUFFIX_PARTS + 1) * len(left) // SUFFIX_PARTS
    right_splits = np.append(right.searchsorted(left[left_splits[:-1]]), len(right))
    return np.minimum(
        left_splits[1:] - left_splits[:-1], right_splits[1:] - right_splits[:-1]
    ).sum()


def count_overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Return the intersection size of two sorted arrays."""
    return (
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        if len(right)
        else 0
    )


def _generate_candidates(
    tile: pa.Table, tokens: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each row, the earlier rows sharing an indexed prefix token, and the first such token's position in both."""
    position_lists = tile["places"].combine_chunks()
    row_indices = pc.list_parent_indices(position_lists).to_numpy()
    positions = position_lists.flatten().to_numpy()
    prefix_tokens = tokens[offsets[row_indices] + positions]
    index = np.argsort(prefix_tokens, kind="stable")
    list_starts = prefix_tokens[index].searchsorted(prefix_tokens)
    n_earlier = np.argsort(index) - list_starts
    for row, postings in iter_group_indices(row_indices):
        hits = index[concat_ranges(list_starts[postings], n_earlier[postings])]
        if len(hits):
            first_hits = np.full(row, len(hits))
            np.minimum.at(first_hits, row_indices[hits], np.arange(len(hits)))
            candidates = np.flatnonzero(first_hits < len(hits))
            row_positions = np.repeat(positions[postings], n_earlier[postings])
            yield row, candidates, row_positions[first_hits[candidates]], positions[
                hits[first_hits[candidates]]
            ]


def join_tile(
    tile: pa.Table, threshold: Fraction, skip_connected: bool
) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Return a tile's similarity edges ``(row, other row, overlap)`` and each row's connected component label.

    ``tile`` has columns ``(size, tokens, places, met, side, label)``. ``places`` lists, in ascending
    order, the positions of the prefix tokens assigned to this tile. A pair is handled here only if its
    first shared token is one of those and the rows differ in both ``met`` and ``side``, so no pair is
    verified twice. With ``skip_connected``, pairs already in the same component are not verified.
    """
    tokens, offsets = unpack_binary(tile["tokens"], np.int64)
    sizes, compared_groups, sides, labels = (
        tile[name].to_numpy().copy() for name in ("size", "met", "side", "label")
    )
    token_sets = np.split(tokens, offsets[1:-1])
    lengths = np.diff(offsets)
    edges = []
    numerator = threshold.numerator
    denominator = threshold.denominator
    for row, candidates, row_positions, candidate_positions in _generate_candidates(
        tile, tokens, offsets
    ):
        size = sizes[row]
        candidate_sizes = sizes[candidates]
        min_overlaps = -(
            -numerator * (size + candidate_sizes) // (numerator + denominator)
        )
        is_new = (compared_groups[candidates] != compared_groups[row]) & (
            sides[candidates] != sides[row]
        )
        length_ok = denominator * np.minimum(
            size, candidate_sizes
        ) >= numerator * np.maximum(size, candidate_sizes)
        position_ok = (
            np.minimum(
                lengths[row] - row_positions, lengths[candidates] - candidate_positions
            )
            >= min_overlaps
        )
        filtered = np.column_stack(
            [candidates, row_positions, candidate_positions, min_overlaps]
        )[is_new & length_ok & position_ok]
        for (
            candidate,
            row_position,
            candidate_position,
            min_overlap,
        ) in filtered.tolist():
            if skip_connected and labels[candidate] == labels[row]:
                continue
            row_tokens = token_sets[row]
            candidate_tokens = token_sets[candidate]
            if count_overlap(
                row_tokens[:row_position], candidate_tokens[:candidate_position]
            ):
                continue
            suffixes = row_tokens[row_position:], candidate_tokens[candidate_position:]
            if (
                suffix_overlap_bound(*suffixes) >= min_overlap
                and (overlap := count_overlap(*suffixes)) >= min_overlap
            ):
                edges.append((row, candidate, overlap))
                labels[labels == labels[row]] = labels[candidate]
    return edges, labels
