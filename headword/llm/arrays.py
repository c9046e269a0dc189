"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def release_unused_memory() -> None:
    """Return freed memory to the OS. Arrow and NumPy each retain theirs, so a worker's peak usage would add up."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the 8-byte window at each offset of ``data`` as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width byte strings, which NumPy sorts and compares bytewise."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` with the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor; the first is always True."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def iter_group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label in ascending order, with the sorted indices at which it occurs."""
    order = np.argsort(labels, kind="stable")
    bounds = run_offsets(labels[order]).tolist()
    for label, start, end in zip(
        labels[order[bounds[:-1]]].tolist(), bounds, bounds[1:]
    ):
        yield label, order[start:end]


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column as a flat value array and row offsets. Nulls are treated as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`unpack_binary`. Spark copies binary values in bulk, but arrays element by element."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose ``sizes`` sum to at most ``limit`` plus the size of one row."""
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])
