"""Search for lemma sequences by co-locating them with the texts of the same batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    explode,
    get,
    inline,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from headword.corpus.batch_blocks import (
    BATCH_KEY_COLS,
    BatchBlockLayout,
    batch_hash,
    get_batch_indices,
)
from headword.corpus.words import resolve_text_languages
from headword.functions.arrays import array_lead, zip_named
from headword.functions.packed_lists import pack_list, unpack_lists
from headword.functions.text import tokenize
from headword.operators.lexicon import Lexicon
from headword.plans.blocks import dealt
from headword.plans.joins import fits_broadcast

# Each part of a split batch receives only the phrases whose prefix of this many lemmas occurs in its texts.
PHRASE_PREFIX_LENGTH = 3
PHRASE_KEY_COLS = [*BATCH_KEY_COLS, "packed"]


def _find_matches(block: pa.Table) -> Iterator[np.ndarray]:
    """Yield arrays of the phrase and text row indices of every match.

    This is a vectorized trie traversal: all phrases and text positions advance one lemma at a time.
    Those with the same prefix share a state, and a text position is dropped once no phrase shares its state.
    """
    lemmas, row_indices = unpack_lists(block["packed"])
    codes = lemmas.dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    is_phrase = block["is_phrase"].to_numpy()
    batch_indices = get_batch_indices(block)
    phrase_pos = row_indices.searchsorted(np.flatnonzero(is_phrase))
    text_pos = np.flatnonzero(~is_phrase[row_indices])
    phrase_states = batch_indices[row_indices[phrase_pos]]
    text_states = batch_indices[row_indices[text_pos]]
    while len(phrase_pos) and len(text_pos):
        transitions, phrase_states = np.unique(
            phrase_states * len(codes) + codes[phrase_pos], return_inverse=True
        )
        next_states = (
            pc.index_in(
                text_states * len(codes) + codes[text_pos], pa.array(transitions)
            )
            .fill_null(-1)
            .to_numpy()
        )
        text_pos = text_pos[next_states >= 0] + 1
        text_states = next_states[next_states >= 0].astype(np.int64)
        is_complete = codes[phrase_pos + 1] == 0
        phrase_by_state = np.full(len(transitions), -1)
        phrase_by_state[phrase_states[is_complete]] = row_indices[
            phrase_pos[is_complete]
        ]
        matched_phrases = phrase_by_state[text_states]
        yield np.stack([matched_phrases, row_indices[text_pos]])[
            :, matched_phrases >= 0
        ]
        phrase_pos = phrase_pos[~is_complete] + 1
        phrase_states = phrase_states[~is_complete]


def _count_matches(block: pa.Table) -> pa.Table:
    phrase_rows, text_rows = np.hstack(
        [np.empty((2, 0), np.int64), *_find_matches(block)]
    )
    matches = pa.table(
        {"phrase": phrase_rows, "text": block["text_id"].take(text_rows)}
    ).group_by("phrase", use_threads=False)
    counts = matches.aggregate(
        [([], "count_all"), ("text", "count_distinct"), ("text", "min")]
    )
    agg_cols = {
        "n_matches": counts["count_all"],
        "n_texts": counts["text_count_distinct"],
        "text_id": counts["text_min"],
    }
    return pa.table(
        {name: block[name].take(counts["phrase"]) for name in PHRASE_KEY_COLS}
        | agg_cols
    )


def _assign_phrases_to_blocks(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair each phrase with every ``block`` whose ``texts`` contain the phrase's prefix."""
    window_cols = {
        f"lemma{offset}": array_lead("lemmas", offset)
        for offset in range(PHRASE_PREFIX_LENGTH)
    }
    prefix_hashes = [
        xxhash64("batch_hash", *list(window_cols)[: length + 1])
        for length in range(PHRASE_PREFIX_LENGTH)
    ]
    windows = texts.withColumn("batch_hash", batch_hash()).select(
        "block", "batch_hash", inline(zip_named(**window_cols))
    )
    block_prefixes = windows.select(
        "block", explode(array(*prefix_hashes)).alias("opening")
    ).distinct()
    # xxhash64 ignores nulls, so a phrase shorter than the prefix length is its own prefix.
    phrase_prefix_hash = xxhash64(
        batch_hash(), *[get("run", offset) for offset in range(PHRASE_PREFIX_LENGTH)]
    )
    return (
        phrases.select(*PHRASE_KEY_COLS, phrase_prefix_hash.alias("opening"))
        .distinct()
        .join(block_prefixes, "opening")
        .drop("opening")
    )


def count_phrase_matches(
    phrases: DataFrame, texts: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Count the matches of each phrase in the texts of its batch.

    ``phrases`` must be materialized with ``pin`` and have ``(batch_id, lang, run, packed)``, where ``run``
    is the lemma sequence and ``packed`` is its serialized form.

    Returns ``(batch_id, lang, packed, n_matches, n_texts, first_text_id)`` for phrases with at least one match.
    Each text is shuffled once, regardless of the number and length of the phrases in its batch.
    """
    texts = resolve_text_languages(texts).select(*BATCH_KEY_COLS, "text_id", "text")
    query_batches = phrases.select(*BATCH_KEY_COLS).distinct()
    if fits_broadcast(query_batches):
        texts = texts.join(broadcast(query_batches), BATCH_KEY_COLS, "left_semi")
    layout = BatchBlockLayout.for_texts(
        texts.select(*BATCH_KEY_COLS, "text").union(
            phrases.select(*BATCH_KEY_COLS, array_join("run", " "))
        )
    )
    # Salting by text id keeps rows with the same id in one block, so per-block distinct text counts can be summed.
    texts = layout.place(texts, xxhash64("text_id"))
    phrases = layout.place(phrases, lit(0))
    block_phrases = (
        phrases.where(~col("is_split")).select(*PHRASE_KEY_COLS, "block").distinct()
    )
    if layout.n_split:
        split_texts = lexicon.lookup_lists(texts.where("is_split"), tokenize("text"))
        block_phrases = block_phrases.unionByName(
            _assign_phrases_to_blocks(phrases.where("is_split"), split_texts)
        )

    packed_texts = lexicon.lookup_lists(texts, tokenize("text")).withColumn(
        "packed", pack_list("lemmas")
    )
    rows = packed_texts.select(
        *PHRASE_KEY_COLS, "block", "text_id", lit(False).alias("is_phrase")
    )
    rows = rows.unionByName(
        block_phrases.withColumn("is_phrase", lit(True)), allowMissingColumns=True
    )
    count_cols = [lit(0).cast("long").alias(name) for name in ("n_matches", "n_texts")]
    schema = rows.select(*PHRASE_KEY_COLS, *count_cols, "text_id").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def search_block(block: pa.Table) -> pa.Table:
        return _count_matches(block).cast(arrow_schema)

    partial_counts = (
        dealt(rows, layout.n_blocks).groupBy("block").applyInArrow(search_block, schema)
    )
    return partial_counts.groupBy(*PHRASE_KEY_COLS).agg(
        F.sum("n_matches").alias("n_matches"),
        F.sum("n_texts").alias("n_texts"),
        F.min("text_id").alias("first_text_id"),
    )
