"""Front coding of sorted suffix runs, and k-way merging with a longest-common-prefix (LCP) loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-efficient string sorting", 2020.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from headword.llm.arrays import lengths_to_offsets

# A suffix's start position, the lengths of its key and preceding context, and the bucket that sorts it.
LOCATION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<u4"),
        ("start", "<i4"),
        ("n_key", "<i2"),
        ("n_before", "<i2"),
        ("bucket", "<i4"),
    ]
)
HEADER_BYTES = 16

Run = Iterator[tuple[int, bytes]]


class Suffixes(NamedTuple):
    """One row per suffix: its leading bytes, its preceding bytes in reverse, and its :data:`LOCATION_DTYPE` record.

    Both byte matrices are zero-padded.
    """

    keys: np.ndarray
    before: np.ndarray
    places: np.ndarray

    def take(self, rows: np.ndarray) -> Suffixes:
        return Suffixes(*(array[rows] for array in self))


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask selecting the first ``lengths[row]`` elements of each row."""
    return np.arange(width, dtype=np.int16) < lengths.astype(np.int16)[:, None]


def common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row with the previous row."""
    is_mismatch = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = matrix[1:] != matrix[:-1]
    return is_mismatch.argmax(axis=1).astype("<i2")


def encode_run(suffixes: Suffixes) -> bytes:
    """Front-code and compress sorted suffixes, omitting the prefix each key shares with the previous key."""
    keys, before, locations = suffixes
    lcps = common_prefix_lengths(keys)
    tails = keys[
        prefix_mask(locations["n_key"], keys.shape[1])
        & ~prefix_mask(lcps, keys.shape[1])
    ]
    # Transposing into byte planes groups the integers' high bytes into long runs that compress very well.
    byte_planes = locations.view(np.uint8).reshape(len(locations), -1).T
    sections = (
        byte_planes,
        lcps,
        before[prefix_mask(locations["n_before"], before.shape[1])],
        tails,
    )
    body = b"".join(section.tobytes() for section in sections)
    return np.array([len(locations), len(body)], "<i8").tobytes() + pa.compress(
        body, "zstd", asbytes=True
    )


def _decode_front_coded_keys(
    lcps: np.ndarray, lengths: np.ndarray, tails: bytes, width: int
) -> Run:
    key = b""
    offsets = lengths_to_offsets(np.maximum(lengths - lcps, 0)).tolist()
    for lcp, start, end in zip(lcps.tolist(), offsets, offsets[1:]):
        key = (key[:lcp] + tails[start:end]).ljust(width, b"\0")
        yield lcp, key


def _decode_run(
    run: bytes, width: int, context_width: int
) -> tuple[Run, np.ndarray, np.ndarray]:
    n_suffixes, body_size = np.frombuffer(run, "<i8", 2).tolist()
    body = np.frombuffer(
        pa.decompress(run[HEADER_BYTES:], body_size, "zstd", asbytes=True), np.uint8
    )
    byte_planes, lcp_bytes, payload = np.split(
        body,
        [
            n_suffixes * LOCATION_DTYPE.itemsize,
            n_suffixes * (LOCATION_DTYPE.itemsize + 2),
        ],
    )
    locations = (
        byte_planes.reshape(-1, n_suffixes).T.copy().view(LOCATION_DTYPE).ravel()
    )
    context_bytes, tails = np.split(payload, [locations["n_before"].sum()])
    before = np.zeros((n_suffixes, context_width), np.uint8)
    before[prefix_mask(locations["n_before"], context_width)] = context_bytes
    return (
        _decode_front_coded_keys(
            lcp_bytes.view("<i2").copy(), locations["n_key"], tails.tobytes(), width
        ),
        before,
        locations,
    )


def tournament_merge(
    runs: Sequence[Run], width: int
) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of ``(LCP with the run's previous key, key)``, where every key has ``width`` bytes.

    Yields ``(run index, LCP with the previous output, key)``. Each tree node stores the loser of its
    last comparison and that key's LCP with the winner. Along a new key's path to the root, all LCPs
    are relative to the previous output, so the longer LCP wins without comparing keys. Keys are only
    compared when their LCPs are equal, starting from the end of the known common prefix.
    """
    n_runs = len(runs)
    empty_node_lcp = width + 1
    end_of_run = (-1, b"")
    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())]
        for leaf in range(n_runs, 2 * n_runs)
    ]
    current_keys = [b""] * n_runs
    losers = [0] * n_runs
    loser_lcps = [empty_node_lcp] * n_runs
    winner, *pending_runs = range(n_runs)
    while True:
        lcp, current_keys[winner] = next(runs[winner], end_of_run)
        for node in paths[winner]:
            node_lcp = loser_lcps[node]
            if node_lcp < lcp:
                continue
            if node_lcp > lcp:
                losers[node], winner = winner, losers[node]
                loser_lcps[node], lcp = lcp, node_lcp
            elif 0 <= lcp < width:
                winner_key = current_keys[winner]
                node_key = current_keys[losers[node]]
                pos = lcp
                while pos < width and winner_key[pos] == node_key[pos]:
                    pos += 1
                loser_lcps[node] = pos
                if pos < width and node_key[pos] < winner_key[pos]:
                    losers[node], winner = winner, losers[node]
        if pending_runs:
            winner = pending_runs.pop()
        elif lcp < 0:
            return
        else:
            yield winner, lcp, current_keys[winner]


def merge_runs(
    encoded_runs: Sequence[bytes], width: int, context_width: int
) -> tuple[Suffixes, np.ndarray]:
    """Merge runs from :func:`encode_run` into a suffix array and its LCP array."""
    runs, before, locations = zip(
        *(_decode_run(run, width, context_width) for run in encoded_runs)
    )
    run_indices, lcps, keys = [], [], bytearray()
    for run_index, lcp, key in tournament_merge(runs, width):
        run_indices.append(run_index)
        lcps.append(lcp)
        keys += key
    rows = np.empty(len(run_indices), np.int64)
    rows[np.argsort(run_indices, kind="stable")] = np.arange(len(run_indices))
    key_matrix = np.frombuffer(keys, np.uint8).reshape(-1, width)
    return Suffixes(
        key_matrix, np.concatenate(before)[rows], np.concatenate(locations)[rows]
    ), np.array(lcps, np.int16)
