"""Expressions over token arrays, and aggregates that build them.

Accessing a token's neighbours within the array, before it is exploded, avoids a window
function and the shuffle of every token that it would require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
    struct,
    when,
)


def array_lead(items: Column | str, offset: int) -> Column:
    """Shift the array left, so that zipping it with the original gives the element ``offset`` positions later."""
    return F.slice(items, offset + 1, size(items))


def array_lag(items: Column | str, offset: int) -> Column:
    """Shift the array right, so that zipping it with the original gives the element ``offset`` positions earlier."""
    return F.slice(concat(array_repeat(lit(None), offset), items), 1, size(items))


def zip_named(**arrays: Column | str) -> Column:
    """Zip arrays into structs with the keywords as field names; shorter arrays are padded with null."""
    columns = {
        name: col(items) if isinstance(items, str) else items
        for name, items in arrays.items()
    }
    return arrays_zip(*[items.alias(name) for name, items in columns.items()])


def collect_ordered(value: Column, sort_key: Column) -> Column:
    """Collect values into an array sorted by ``sort_key``, skipping rows whose sort key is null.

    Use it only for groups of bounded size, such as the tokens of one text.
    """
    entry = when(
        sort_key.isNotNull(), struct(sort_key.alias("order"), value.alias("value"))
    )
    return sort_array(collect_list(entry))["value"]


def best_by(value: str, score: str) -> Column:
    """Aggregate to the value with the highest score, breaking ties by the smallest value."""
    return F.min(struct((-col(score)).alias("order"), col(value).alias("value")))[
        "value"
    ]
