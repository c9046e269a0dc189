"""Encode string pairs as single strings, for sketches and array functions that are only fast on plain strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    left,
    length,
    lit,
    substr,
    substring_index,
)


def pack_pair(first: Column, second: Column) -> Column:
    """Concatenate two strings, prefixed with the length of the first so that both may contain any character."""
    return concat(length(first).cast("string"), lit(":"), first, second)


def unpack_pair(packed: Column) -> tuple[Column, Column]:
    """Split a value encoded by :func:`pack_pair` into its two strings."""
    first_length = substring_index(packed, ":", 1).cast("int")
    payload = substr(packed, instr(packed, ":") + 1)
    return left(payload, first_length), substr(payload, first_length + 1)
