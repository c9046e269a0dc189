"""Batching of variable-size rows to bound memory usage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose ``sizes`` sum to at most ``limit``; an oversized row gets its own slice."""
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    start = 0
    while start < len(sizes):
        end = max(
            start + 1, int(offsets.searchsorted(offsets[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end
