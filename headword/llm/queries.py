"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

The data directory contains ``documents``, ``labels`` and ``embeddings``, each as ``<name>.parquet``.
The queries return counts and digests instead of large outputs, so that runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from headword.llm.bpe import BytePairCodec
from headword.llm.embedding_dedup import find_near_duplicate_embeddings
from headword.llm.jaccard_join import JaccardJoin
from headword.llm.mixing import assign_round_robin_weights, plan_mixes
from headword.llm.nearest import VectorIndex
from headword.llm.sharding import shuffle_into_shards, write_shards
from headword.llm.suffix_dedup import remove_spans_as_bytes, repeated_spans
from headword.llm.toxicity import ToxicityLexicon
from headword.llm.toxicity_training import learn_lexicon
from headword.plans.lineage import create_scratch_folder

MIN_REPEAT_BYTES = 100
N_SHARDS = 40
TOXICITY_THRESHOLD = 0.7
WEIGHT_CYCLE = (5, 2, 1)
MAX_PASSES = 3
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_toxicity_lexicon(documents: DataFrame, data_dir: str) -> ToxicityLexicon:
    """Train a toxicity lexicon on the labels outside the holdout set."""
    return learn_lexicon(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def load_bpe_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return BytePairCodec(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated spans of 100 or more bytes, and a digest of the deduplicated text."""
    spans_df = repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_bytes=MIN_REPEAT_BYTES,
    )
    text = coalesce("text", lit(""))
    spans = col("repeated_spans")
    return spans_df.select(
        "doc_id",
        octet_length(text).cast("long").alias("n_bytes"),
        aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_spans_as_bytes(text, spans), 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 40 shuffled shards whose row counts differ by at most one, and return each document's shard and slot."""
    sharded_df = shuffle_into_shards(read_table(spark, data_dir, "documents"), N_SHARDS)
    written_df = write_shards(sharded_df, f"{create_scratch_folder(spark)}/shards")
    text = coalesce("text", lit(""))
    return written_df.select(
        "doc_id",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).components(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    score = train_toxicity_lexicon(documents, data_dir).score("text")
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, with the measured search recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = VectorIndex(embeddings)
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    n_leaves, recall = index.calibrate(queries, k=20, recall=0.95)
    return index.search(queries, k=20, n_leaves=n_leaves).withColumn(
        "measured_recall", lit(recall)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    tokenized_df = documents.select(
        "doc_id", load_bpe_codec(spark).round_trip("text").alias("coded")
    )
    return tokenized_df.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with round-robin source weights 5, 2, 1."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    plan = plan_mixes(
        documents,
        assign_round_robin_weights(documents, WEIGHT_CYCLE),
        budgets=[1.0],
        max_passes=MAX_PASSES,
    )
    sampled_words = col("size") * col("copies")[0]
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        col("targets")[0].alias("target"),
        sampled_words.alias("taken"),
    )
