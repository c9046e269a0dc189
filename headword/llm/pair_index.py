"""Apply byte-pair encoding (BPE) merges to a batch of words using an inverted index of pair positions.

The words are concatenated into one linked list of symbols. The index maps the rank of each mergeable
pair to all of its positions. Ranks are processed in ascending order: all occurrences of a rank are
merged in one vectorized step, and only the adjacent pairs are reindexed.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np

from headword.llm.arrays import run_start_mask, iter_group_indices, lengths_to_offsets

NO_SYMBOL = -1
NO_RANK = -1


class MergeRules:
    """BPE merge rules as ``(left, right, merged)`` token ids, ordered by rank."""

    def __init__(self, rules: np.ndarray):
        self._rules = rules.astype(np.int64).reshape(-1, 3)
        left, right, merged = self._rules.T
        creation_rank = np.full(self._rules.max(initial=0) + 1, NO_RANK)
        np.maximum.at(creation_rank, merged, np.arange(len(merged)))
        if np.any(
            np.maximum(creation_rank[left], creation_rank[right])
            >= np.arange(len(merged))
        ):
            raise ValueError(
                "A merge uses a token that a later merge makes, so ranks cannot be applied in order."
            )
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_RANK)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each non-empty word ``symbols[offsets[i]:offsets[i + 1]]``; return tokens and offsets."""
        sentinel = len(symbols)
        symbols = np.append(symbols, NO_SYMBOL).astype(np.int32)
        next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
        prev_pos = np.arange(-1, sentinel, dtype=np.int32)
        next_pos[offsets - 1] = prev_pos[offsets] = sentinel
        rank_at = np.full(sentinel + 1, NO_RANK, np.int32)
        occurrences: dict[int, list[np.ndarray]] = defaultdict(list)
        rank_heap: list[int] = []

        def index_pairs(positions: np.ndarray) -> None:
            ranks = rank_at[positions] = self._rank_of(
                symbols[positions], symbols[next_pos[positions]]
            )
            mergeable = ranks != NO_RANK
            positions = positions[mergeable]
            for rank, indices in iter_group_indices(ranks[mergeable]):
                if rank not in occurrences:
                    heapq.heappush(rank_heap, rank)
                occurrences[rank].append(positions[indices])

        index_pairs(np.arange(sentinel, dtype=np.int32))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            positions = np.concatenate(occurrences.pop(rank))
            positions = positions[rank_at[positions] == rank]
            if not len(positions):
                continue
            left, right, merged = self._rules[rank].tolist()
            if left == right:
                positions = _drop_overlapping_occurrences(np.sort(positions), next_pos)
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions], rank_at[right_positions] = (
                merged,
                NO_SYMBOL,
                NO_RANK,
            )
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            affected = np.sort(np.concatenate([prev_pos[positions], positions]))
            index_pairs(affected[run_start_mask(affected)])
        keep_mask = symbols != NO_SYMBOL
        return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _drop_overlapping_occurrences(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Keep every other occurrence in a run of overlapping pairs, as in ``aaaaa``, starting with the first."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
