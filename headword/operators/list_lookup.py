"""Strategies for looking up an array of tokens without exploding it.

Spark has no built-in for this. Map lookups are linear scans, and exploding the arrays for a join
shuffles every token to reassemble each text. Instead, the dictionary entries are sent to the rows,
and each batch of arrays is processed by a few Arrow kernels, so no Python code runs per token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headword.functions.arrow_lists import replace_list_values
from headword.functions.slices import bounded_slices
from headword.plans.joins import lookup_join
from headword.plans.lineage import pin
from headword.plans.sharing import broadcast_by_value

ResultMode = Literal["lemmas", "matches", "joined"]

# A block must fit in one task's memory. Each row adds a fixed overhead, in tokens, for its other columns.
TOKENS_PER_BLOCK = 1_000_000
TOKENS_PER_ROW = 16
# A lookup uses many times the memory of its input tokens, so batches of long texts are processed in slices.
TOKENS_PER_SLICE = 200_000


def _keys(langs: pa.Array, forms: pa.Array) -> pa.Array:
    """Build composite keys from language and form, separated by a byte that never occurs in UTF-8."""
    return pc.binary_join_element_wise(
        langs.cast(pa.binary()), forms.cast(pa.binary()), b"\xff"
    )


def _results(lists: pa.Array, matches: pa.Array, result: ResultMode) -> pa.Array:
    """Reshape the flat ``matches`` (one lemma or null per token) like ``lists``, in the given ``result`` mode."""
    lemma_lists = replace_list_values(
        lists, matches if result == "matches" else pc.coalesce(matches, lists.flatten())
    )
    return (
        pc.binary_join(lemma_lists, pa.scalar(" ", matches.type))
        if result == "joined"
        else lemma_lists
    )


def _result_type(result: ResultMode) -> str:
    return "string" if result == "joined" else "array<string>"


def _hashes(keys: pa.Array) -> np.ndarray:
    """Hash the keys. The hashes are stable only within the current process."""
    slices = (
        keys[start : start + TOKENS_PER_SLICE]
        for start in range(0, len(keys), TOKENS_PER_SLICE)
    )
    values = chain.from_iterable(
        chunk.to_numpy(zero_copy_only=False) for chunk in slices
    )
    return np.fromiter(map(hash, values), np.int64, len(keys))


class _LookupTable:
    """A lookup table of ``(lang, form, lemma)`` rows. For duplicate keys, the last row takes precedence.

    Entries are serialized as Arrow arrays. Each worker lazily builds a sorted hash index, with no per-entry objects.
    """

    def __init__(self, pairs: pa.Table):
        self._keys = _keys(pairs["lang"], pairs["form"]).combine_chunks()
        self._lemmas = pairs["lemma"].combine_chunks()

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = _hashes(self._keys)
        row_ids = np.argsort(hashes, kind="stable")
        return hashes[row_ids], row_ids

    def _lemmas_of(self, keys: pa.Array) -> pa.Array:
        """Return each key's lemma or null, resolving hash collisions by probing entries from last to first."""
        (hashes, row_ids), key_hashes, matched_rows = (
            self._index,
            _hashes(keys),
            np.full(len(keys), -1),
        )
        pending = np.argsort(key_hashes)
        positions = hashes.searchsorted(key_hashes[pending], "right")
        while len(pending):
            pending = pending[positions > 0]
            positions = positions[positions > 0] - 1
            same_hash = hashes[positions] == key_hashes[pending]
            pending = pending[same_hash]
            positions = positions[same_hash]
            same_key = pc.equal(
                self._keys.take(row_ids[positions]), keys.take(pending)
            ).to_numpy(zero_copy_only=False)
            matched_rows[pending[same_key]] = row_ids[positions[same_key]]
            pending = pending[~same_key]
            positions = positions[~same_key]
        return self._lemmas.take(pa.array(matched_rows, mask=matched_rows < 0))

    def _search_slice(
        self, langs: pa.Array, lists: pa.Array, result: ResultMode
    ) -> pa.Array:
        encoded_keys = _keys(
            langs.take(pc.list_parent_indices(lists)), lists.flatten()
        ).dictionary_encode()
        return _results(
            lists,
            self._lemmas_of(encoded_keys.dictionary).take(encoded_keys.indices),
            result,
        )

    def search(self, langs: pa.Array, lists: pa.Array, result: ResultMode) -> pa.Array:
        slices = list(
            bounded_slices(
                pc.list_value_length(lists).fill_null(0).to_numpy(), TOKENS_PER_SLICE
            )
        )
        return pa.concat_arrays(
            [
                self._search_slice(langs[rows], lists[rows], result)
                for rows in slices or [slice(0)]
            ]
        )


def broadcast_entries(usable_df: DataFrame) -> Broadcast:
    """Broadcast ``(lang, form, lemma)`` rows as a lookup table. The caller must check that they are small enough."""
    return broadcast_by_value(
        usable_df.sparkSession,
        _LookupTable(usable_df.toArrow().sort_by([("lemma", "descending")])),
    )


def look_up_in_broadcast(
    entries: Broadcast, lang: Column, tokens: Column, result: ResultMode
) -> Column:
    """Look up tokens in a small dictionary from :func:`broadcast_entries`, without a shuffle."""

    def look_up(langs: pa.Array, lists: pa.Array) -> pa.Array:
        return entries.value.search(langs, lists, result)

    return arrow_udf(look_up, _result_type(result))(lang, tokens)


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Split each partition round-robin into bounded blocks. Materializing keeps ``_block`` stable across reads."""
    weight = coalesce(array_size("_tokens"), lit(0)) + TOKENS_PER_ROW
    temp_cols = {
        "_part": spark_partition_id(),
        "_row": monotonically_increasing_id(),
        "_weight": weight,
    }
    rows = pin(rows.withColumns(temp_cols))
    [(max_partition_weight,)] = (
        rows.groupBy("_part")
        .agg(F.sum("_weight").alias("weight"))
        .agg(F.max("weight"))
        .collect()
    )
    blocks_per_partition = math.ceil((max_partition_weight or 1) / TOKENS_PER_BLOCK)
    return rows.withColumn(
        "_block",
        col("_part").cast("long") * blocks_per_partition
        + col("_row") % blocks_per_partition,
    ).drop(*temp_cols)


def _build_result_schemas(
    rows: DataFrame, result: ResultMode
) -> tuple[StructType, pa.Schema]:
    """Return the Spark and Arrow output schemas. Timestamps arrive in the session time zone but must return as UTC."""
    schema = rows.select(
        "_given", lit(None).cast(_result_type(result)).alias("_result")
    ).schema
    return schema, to_arrow_schema(schema)


def _flatten_results(results_df: DataFrame, output_col: str) -> DataFrame:
    return (
        results_df.select("_given.*", "_result")
        .withColumn(output_col, col("_result"))
        .drop("_result")
    )


def look_up_by_block(
    entries: DataFrame,
    df: DataFrame,
    lang: Column,
    tokens: Column,
    output_col: str,
    result: ResultMode,
) -> DataFrame:
    """Look up tokens in a dictionary of any size by cogrouping each block of rows with the entries it needs.

    Only each block's distinct forms are joined, so frequent words do not skew the join.
    Block assignment is independent of row content, so duplicate texts are distributed like any other rows.
    """
    rows = _assign_blocks(
        df.select(struct("*"), lang, tokens).toDF("_given", "_lang", "_tokens")
    )
    forms = (
        rows.select("_block", "_lang", explode("_tokens"))
        .toDF("block", "lang", "form")
        .dropna()
        .distinct()
    )
    block_entries = forms.join(
        entries.select("lang", "form", "lemma"), ["form", "lang"]
    )
    schema, arrow_schema = _build_result_schemas(rows, result)

    def look_up(block: pa.Table, pairs: pa.Table) -> pa.Table:
        lemmas = _LookupTable(pairs).search(
            block["_lang"].combine_chunks(), block["_tokens"].combine_chunks(), result
        )
        return pa.table({"_given": block["_given"], "_result": lemmas}).cast(
            arrow_schema
        )

    return _flatten_results(
        rows.groupBy("_block")
        .cogroup(block_entries.groupBy("block"))
        .applyInArrow(look_up, schema),
        output_col,
    )


def look_up_on_stream(
    entries: DataFrame,
    df: DataFrame,
    lang: Column,
    tokens: Column,
    output_col: str,
    result: ResultMode,
) -> DataFrame:
    """Look up a stream's tokens in a dictionary of any size by exploding, joining and reassembling the arrays.

    Streams do not support cogroup. This is stateless, but each task buffers its partition of a micro-batch,
    so limit the micro-batch size or, for better performance, use :func:`look_up_by_block` in ``foreachBatch``.
    """
    rows = df.select(struct("*"), lang, tokens, expr("uuid()")).toDF(
        "_given", "lang", "_tokens", "row"
    )
    schema, arrow_schema = _build_result_schemas(rows, result)
    forms = rows.withColumn("length", array_size("_tokens")).select(
        "_given",
        "lang",
        "row",
        "length",
        posexplode_outer("_tokens").alias("pos", "form"),
    )
    forms = forms.fillna({"pos": 0}).withColumn(
        "_given", when(col("pos") == 0, array("_given"))
    )
    joined = lookup_join(
        forms,
        entries.select("lang", "form", "lemma"),
        ["form", "lang"],
        "left",
        small=False,
    )

    def reassemble_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        ordered = pa.concat_batches(buffered).sort_by(
            [("row", "ascending"), ("pos", "ascending")]
        )
        first_rows = ordered.filter(pc.equal(ordered["pos"], 0))
        token_rows = ordered.filter(pc.greater(ordered["length"], 0))
        offsets = np.cumsum(
            [0, *first_rows["length"].fill_null(0).to_pylist()], dtype=np.int32
        )
        lists = pa.ListArray.from_arrays(
            offsets, token_rows["form"], mask=first_rows["length"].is_null()
        )
        lemmas = _results(lists, token_rows["lemma"], result)
        yield pa.record_batch(
            {"_given": first_rows["_given"].flatten(), "_result": lemmas}
        ).cast(arrow_schema)

    return _flatten_results(
        joined.repartition("row").mapInArrow(reassemble_rows, schema), output_col
    )
