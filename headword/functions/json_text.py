"""Serialize JSON objects with an explicit member order.

The output is compact. Only quotes, backslashes and control characters are escaped; all other
characters are written as is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_join, btrim, concat, create_map, lit, to_json


def json_member(name: Column, value: Column) -> Column:
    """Serialize a string or number as ``"name":value``. A null value is written as ``null``."""
    object_json = to_json(create_map(name.cast("string"), value))
    # The member starts with a quote and ends with a quote, digit or letter, so only the outer braces are trimmed.
    return btrim(object_json, lit("{}"))


def json_object(members: Column) -> Column:
    """Join an array of :func:`json_member` strings into one JSON object, skipping nulls."""
    return concat(lit("{"), array_join(members, ","), lit("}"))
