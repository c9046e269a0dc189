"""A helper for Arrow functions that map token lists to token lists."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc


def replace_list_values(lists: pa.Array, values: pa.Array) -> pa.Array:
    """Build a list array with the lengths and null mask of ``lists``, using ``values`` in place of ``lists.flatten()``."""
    return pa.ListArray.from_arrays(
        pc.subtract(lists.offsets, lists.offsets[0]), values, mask=lists.is_null()
    )
