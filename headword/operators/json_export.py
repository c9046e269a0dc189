"""Export each batch as a single JSON object.

By default each batch produces one row with the complete ``body``, which must fit in one task's memory.
With ``bytes_per_part`` it produces ``(offset, body)`` rows that are built in parallel. Concatenating them
in ``offset`` order gives the full object, and no part exceeds the size limit by more than one member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    floor,
    lit,
    octet_length,
    when,
)

from headword.functions.arrays import collect_ordered
from headword.functions.json_text import json_member, json_object
from headword.functions.text import utf16_sort_key
from headword.plans.lineage import pin
from headword.plans.ranking import add_group_offsets

# Maximum size of a Spark string.
MAX_BODY_BYTES = 2**31 - 16


def _render_whole_objects(members: DataFrame, group: Sequence[str]) -> DataFrame:
    members = pin(members)
    sizes = members.groupBy(*group).agg(
        (F.sum(octet_length("member") + 1) + 1).alias("n_bytes")
    )
    if oversized := sizes.filter(col("n_bytes") > MAX_BODY_BYTES).first():
        raise ValueError(
            f"The object {oversized.asDict()} is too long for one string; export with bytes_per_part."
        )
    return members.groupBy(*group).agg(
        json_object(collect_ordered(col("member"), col("order"))).alias("body")
    )


def _render_object_parts(
    members: DataFrame, group: Sequence[str], bytes_per_part: int
) -> DataFrame:
    fragment_bytes = octet_length("member") + 1
    with_offsets = add_group_offsets(members, group, "order", "offset", fragment_bytes)
    fragment = concat(when(col("offset") == 0, "{").otherwise(","), "member")
    closing_braces = with_offsets.groupBy(*group).agg(
        F.max(col("offset") + fragment_bytes), lit("}")
    )
    fragments = with_offsets.select(*group, "offset", fragment.alias("piece")).union(
        closing_braces
    )
    body = array_join(collect_ordered(col("piece"), col("offset")), "")
    parts = fragments.groupBy(
        *group, floor(col("offset") / bytes_per_part).alias("part")
    )
    return parts.agg(F.min("offset").alias("offset"), body.alias("body")).drop("part")


def _render_objects(
    members: DataFrame, group: Sequence[str], bytes_per_part: int | None
) -> DataFrame:
    """Render JSON objects from rows with the group columns, a serialized ``member`` and its ``order`` sort key."""
    return (
        _render_whole_objects(members, group)
        if bytes_per_part is None
        else _render_object_parts(members, group, bytes_per_part)
    )


def lines_to_json(lines: DataFrame, bytes_per_part: int | None = None) -> DataFrame:
    """Render the result of ``lemmatize_lines`` as one object per batch, in line order."""
    member = json_member(col("line_no"), col("lemmatized")).alias("member")
    return _render_objects(
        lines.select("batch_id", member, col("line_no").alias("order")),
        ["batch_id"],
        bytes_per_part,
    )


def term_counts_to_json(
    counts: DataFrame, bytes_per_part: int | None = None
) -> DataFrame:
    """Render the result of ``lemmatize_term_counts`` as one object per batch and language, in UTF-16 order."""
    group = ["batch_id", "lang"]
    member = json_member(col("lemma"), col("freq")).alias("member")
    return _render_objects(
        counts.select(*group, member, utf16_sort_key("lemma").alias("order")),
        group,
        bytes_per_part,
    )
