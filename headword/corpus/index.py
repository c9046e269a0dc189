"""Positional inverted index of lemmas, and TF-IDF keyword extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    ln,
    pmod,
    posexplode,
    rint,
    row_number,
    size,
    xxhash64,
)

from headword.corpus.words import lemma_bags, collect_lemma_positions
from headword.functions.language import resolve_code
from headword.operators.lexicon import Lexicon
from headword.plans.joins import fits_broadcast, lookup_join
from headword.plans.lineage import pin
from headword.plans.settings import get_shuffle_partitions

# The index has 2^bits buckets, about two per shuffle partition, so the bucket count scales with the cluster.
BUCKET_BITS = range(4, 15)


def _bucket_id(lang: Column, lemma: Column, bits: int) -> Column:
    """Return a lemma's hash bucket. Ids start at 2^bits so readers don't need to know the bucket count."""
    return pmod(xxhash64(lang, lemma), lit(2**bits)) + 2**bits


def build_index(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build postings ``(lang, lemma, text_id, freq, positions, bucket)``, to be written partitioned by ``bucket``.

    ``positions`` is a comma-separated list of token positions. Rebalancing splits buckets skewed by very
    frequent lemmas across tasks, and sorting enables Parquet data skipping by lemma within a file.
    """
    bits = min(
        max(get_shuffle_partitions(texts.sparkSession).bit_length(), BUCKET_BITS[0]),
        BUCKET_BITS[-1],
    )
    # Use inline_outer: with inline, Spark would evaluate the array a second time just to check that it is non-empty.
    terms = collect_lemma_positions(texts, lexicon).select(
        "text_id", "lang", inline_outer("terms")
    )
    postings = terms.filter(col("lemma").isNotNull()).select(
        "lang",
        "lemma",
        "text_id",
        size("positions").cast("long").alias("freq"),
        array_join(col("positions").cast("array<string>"), ",").alias("positions"),
        _bucket_id(col("lang"), col("lemma"), bits).alias("bucket"),
    )
    return postings.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "lang", "lemma", "text_id"
    )


def find_postings(index: DataFrame, lang_code: str, lemma: str) -> DataFrame:
    """Look up a lemma's postings in a persisted index. Partition pruning limits the scan to its bucket."""
    lang = lit(resolve_code(lang_code))
    target_lemma = lit(lemma)
    bucket_postings = index.filter(
        col("bucket").isin(
            [_bucket_id(lang, target_lemma, bits) for bits in BUCKET_BITS]
        )
    )
    return bucket_postings.filter(
        (col("lang") == lang) & (col("lemma") == target_lemma)
    ).drop("bucket")


def extract_keywords(texts: DataFrame, lexicon: Lexicon, limit: int = 5) -> DataFrame:
    """Return each text's top lemmas by TF-IDF as ``(text_id, lemma, lang, place, score)``.

    The score is ``tf * ln(N / df)``, where N is the number of texts in the language with at least one word
    and df is the number containing the lemma. Scores are compared to nine decimals; ties are ordered by lemma.
    """
    bags = pin(lemma_bags(texts, lexicon))
    terms = bags.select(
        "text_id", "lang", posexplode("terms").alias("rank", "term")
    ).select("*", "term.*")
    # Every text with a word has exactly one term of rank 0, so counting those terms gives the number of texts.
    doc_freqs = terms.groupBy("lang", "lemma").agg(
        count("*").alias("df"), count_if(col("rank") == 0).alias("leads")
    )
    doc_freqs = pin(doc_freqs)
    can_broadcast = fits_broadcast(doc_freqs)
    text_counts = doc_freqs.groupBy("lang").agg(F.sum("leads").alias("n_texts"))
    idf = ln(col("n_texts") / col("df")).alias("idf")
    idf_by_lemma = lookup_join(
        doc_freqs, text_counts, ["lang"], small=can_broadcast
    ).select("lang", "lemma", idf)

    scored = lookup_join(
        terms, idf_by_lemma, ["lang", "lemma"], small=can_broadcast
    ).withColumn("score", col("tf") * col("idf"))
    score_window = Window.partitionBy("text_id").orderBy(
        rint(col("score") * 1e9).desc(), "lemma"
    )
    keywords = scored.withColumn("place", row_number().over(score_window)).filter(
        col("place") <= limit
    )
    return keywords.select(
        "text_id", "lemma", "lang", col("place").cast("long"), "score"
    )
