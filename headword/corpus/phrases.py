"""Lemma n-grams: collocations, recurring phrases and phrase search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    log2,
    size,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from headword.corpus.batch_blocks import (
    BATCH_KEY_COLS,
    BatchBlockLayout,
    get_batch_indices,
)
from headword.corpus.phrase_search import count_phrase_matches
from headword.corpus.words import resolve_text_languages, lemmatize_words
from headword.functions.arrays import array_lead, best_by, zip_named
from headword.functions.language import resolve_language
from headword.functions.packed_lists import pack_list, unpack_lists
from headword.functions.text import tokenize
from headword.operators.lexicon import Lexicon
from headword.plans.blocks import dealt
from headword.plans.joins import fits_broadcast, lookup_join
from headword.plans.lineage import pin


def extract_lemma_bigrams(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one ``(lang, first_lemma, second_lemma)`` row for each pair of adjacent words."""
    bigrams = zip_named(first_lemma="lemmas", second_lemma=array_lead("lemmas", 1))
    return lemmatize_words(texts, lexicon).select("lang", inline(bigrams)).dropna()


def find_collocations(
    texts: DataFrame, lexicon: Lexicon, min_freq: int = 5
) -> DataFrame:
    """Return lemma bigrams seen at least ``min_freq`` times as ``(lang, first_lemma, second_lemma, freq, pmi)``.

    ``pmi`` is the pointwise mutual information in bits; a positive value means the bigram occurs more
    often than expected by chance. It is computed over all bigrams, including those below ``min_freq``.
    """
    bigram_cols = ["lang", "first_lemma", "second_lemma"]
    counts = (
        extract_lemma_bigrams(texts, lexicon)
        .groupBy(*bigram_cols)
        .agg(count("*").alias("freq"))
    )
    has_first = col("first_lemma").isNotNull()
    has_second = col("second_lemma").isNotNull()
    is_bigram = has_first & has_second
    is_frequent = col("freq") >= min_freq

    # Each bigram also contributes to three marginal totals, where null is a wildcard for any lemma.
    any_lemma = lit(None).cast("string")
    expanded = counts.withColumn(
        "first_lemma", explode(array("first_lemma", any_lemma))
    )
    expanded = expanded.withColumn(
        "second_lemma", explode(array("second_lemma", any_lemma))
    )
    # Bigram counts are already final, so drop the many rare bigrams before the shuffle that sums the marginals.
    totals = (
        expanded.where(is_frequent | ~is_bigram)
        .groupBy(*bigram_cols)
        .agg(F.sum("freq").alias("freq"))
    )
    # The marginals of a frequent bigram also meet min_freq, so only frequent rows need to be materialized.
    frequent = pin(totals.where(is_frequent))

    bigrams = frequent.where(is_bigram)
    marginals = frequent.where(~is_bigram)
    can_broadcast = fits_broadcast(marginals)
    for name, join_keys, condition in [
        ("as_first", ["lang", "first_lemma"], has_first),
        ("as_second", ["lang", "second_lemma"], has_second),
        ("n_pairs", ["lang"], ~has_first & ~has_second),
    ]:
        bigrams = lookup_join(
            bigrams,
            marginals.where(condition).select(*join_keys, col("freq").alias(name)),
            join_keys,
            small=can_broadcast,
        )
    observed = col("freq").cast("double") * col("n_pairs")
    expected = col("as_first").cast("double") * col("as_second")
    return bigrams.select(*bigram_cols, "freq", log2(observed / expected).alias("pmi"))


def _join_ngrams(tokens: pa.Array, starts: np.ndarray, n: int) -> pa.Array:
    """Return the space-separated n-gram of ``n`` tokens beginning at each index in ``starts``."""
    return pc.binary_join_element_wise(
        *[tokens.take(starts + offset) for offset in range(n)], b" "
    )


def _spellings(block: pa.Table, max_n: int, min_freq: int) -> pa.Table:
    """Count the surface forms of each n-gram in a block. Rare n-grams are pruned only for unsplit batches."""
    (words, row_indices), (lemmas, _) = unpack_lists(block["words"]), unpack_lists(
        block["lemmas"]
    )
    batch_indices = get_batch_indices(block)[row_indices]
    is_split = block["is_split"].to_numpy()[row_indices]
    is_word = words.is_valid().to_numpy(zero_copy_only=False)
    starts, counts = np.flatnonzero(is_word), []
    for n in range(2, max_n + 1):
        starts = starts[is_word[starts + n - 1]]
        lemma_ngrams = _join_ngrams(lemmas, starts, n)
        ngram_keys = (
            batch_indices[starts] * len(words)
            + lemma_ngrams.dictionary_encode().indices.to_numpy()
        )
        ngram_ids = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
        keep_indices = np.flatnonzero(
            is_split[starts] | (np.bincount(ngram_ids)[ngram_ids] >= min_freq)
        )
        columns = {
            name: block[name].take(row_indices[starts[keep_indices]])
            for name in BATCH_KEY_COLS
        } | {
            "n": np.full(len(keep_indices), n),
            "lemmatized_form": lemma_ngrams.take(keep_indices).cast(pa.string()),
            "written": _join_ngrams(words, starts[keep_indices], n).cast(pa.string()),
        }
        counts.append(
            pa.table(columns)
            .group_by(list(columns), use_threads=False)
            .aggregate([([], "count_all")])
        )
    return pa.concat_tables(counts).rename_columns({"count_all": "written_freq"})


def recurring_ngrams(
    texts: DataFrame, lexicon: Lexicon, max_n: int = 4, min_freq: int = 2
) -> DataFrame:
    """Find each batch's recurring n-grams of 2 to ``max_n`` words, counting all inflections together.

    Returns ``(batch_id, lang, n, lemmatized_form, original_form, freq)``, where ``original_form``
    is the most frequent surface form. N-grams never span a non-word token.

    Texts are shuffled to their batch's block, where the many infrequent n-grams are pruned locally.
    Only batches split across blocks shuffle all of their n-grams for the final aggregation.
    """

    def count_block_ngrams(block: pa.Table) -> pa.Table:
        return _spellings(block, max_n, min_freq).cast(arrow_schema)

    layout = BatchBlockLayout.for_texts(resolve_text_languages(texts))
    salted = texts.select(
        *BATCH_KEY_COLS, "text", xxhash64(to_json(struct("*"))).alias("spread")
    )
    assigned = layout.place(lemmatize_words(salted, lexicon), col("spread"))
    rows = assigned.select(
        *BATCH_KEY_COLS,
        "block",
        "is_split",
        *[pack_list(name).alias(name) for name in ("words", "lemmas")],
    )
    col_types = {
        "n": "long",
        "lemmatized_form": "string",
        "written": "string",
        "written_freq": "long",
    }
    schema = rows.select(
        *BATCH_KEY_COLS,
        *[lit(None).cast(dtype).alias(name) for name, dtype in col_types.items()],
    ).schema
    arrow_schema = to_arrow_schema(schema)
    form_counts = (
        dealt(rows, layout.n_blocks)
        .groupBy("block")
        .applyInArrow(count_block_ngrams, schema)
    )

    # N-grams often share a prefix, so a leading hash key sorts much faster. One shuffle on it serves both aggregations.
    group_cols = ["key_hash", *BATCH_KEY_COLS, "n", "lemmatized_form"]
    return (
        dealt(
            form_counts.withColumn("key_hash", F.hash(*group_cols[1:])),
            layout.n_blocks,
            "key_hash",
        )
        .groupBy(*group_cols, "written")
        .agg(F.sum("written_freq").alias("written_freq"))
        .groupBy(*group_cols)
        .agg(
            best_by("written", "written_freq").alias("original_form"),
            F.sum("written_freq").alias("freq"),
        )
        .where(col("freq") >= min_freq)
        .drop("key_hash")
    )


def find_ngram_occurrences(
    ngrams: DataFrame, texts: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Search each batch's texts for its n-grams ``(batch_id, lang, original_form)`` in any inflection.

    A match is a token sequence, of any length, with the same lemmas as the n-gram's tokens. Returns
    ``n_matches`` (including overlapping matches), ``n_texts`` and ``first_text_id`` for each distinct n-gram.
    Matches are counted once per lemma sequence, so extra surface forms of a phrase add no search cost.
    """
    query_ngrams = (
        ngrams.select("batch_id", col("lang").alias("code"), "original_form")
        .dropna()
        .distinct()
    )
    query_ngrams = query_ngrams.where(size(tokenize("original_form")) > 0).withColumn(
        "lang", resolve_language(col("code"))
    )
    phrases = pin(
        lexicon.lookup_lists(query_ngrams, tokenize("original_form"), "run")
    ).withColumn("packed", pack_list("run"))
    return (
        phrases.join(
            count_phrase_matches(phrases, texts, lexicon),
            ["batch_id", "lang", "packed"],
            "left",
        )
        .fillna(0, ["n_matches", "n_texts"])
        .select(
            "batch_id",
            col("code").alias("lang"),
            "original_form",
            "n_matches",
            "n_texts",
            "first_text_id",
        )
    )
