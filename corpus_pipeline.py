"""Build a filtered, deduplicated, balanced and tokenized training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet``
and ``labels.parquet``. All stages except the last preserve the input columns. See each operator's docstring
for how it handles null, empty and duplicate rows. An empty input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from headword.llm import queries
from headword.llm.frames import restore_columns, set_aside
from headword.llm.jaccard_join import JaccardJoin
from headword.llm.mixing import assign_round_robin_weights, mix
from headword.llm.suffix_dedup import remove_spans, repeated_spans
from headword.plans.lineage import checkpoint_result, release_checkpoints
from headword.sources.table import Table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels."""
    return queries.train_toxicity_lexicon(docs, sf_dir).keep_clean(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each long passage and recompute ``n_chars``. No rows are dropped."""
    rows = set_aside(docs)
    with_spans = repeated_spans(
        rows,
        min_bytes=queries.MIN_REPEAT_BYTES,
        id_col="given.doc_id",
        text_col="given.text",
    )
    deduped = with_spans.withColumn(
        "text", remove_spans(col("given.text"), col("repeated_spans"))
    )
    return restore_columns(
        deduped, text=col("text"), n_chars=length("text").cast("long")
    ).to(docs.schema.toNullable())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ids."""
    return mix(
        docs,
        assign_round_robin_weights(docs, queries.WEIGHT_CYCLE),
        max_passes=queries.MAX_PASSES,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode the text, returning ``(doc_id, source, ids, n_tokens)`` for each input row."""
    encoded = docs.select(
        "doc_id", "source", queries.load_bpe_codec(spark).encode("text").alias("ids")
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = checkpoint_result(stage, spark, docs, sf_dir)
        release_checkpoints(previous)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the output directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of documents.parquet and labels.parquet",
    )
    parser.add_argument("--output", required=True, help="the table to write")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    print(*Table(spark, args.output).replace(run(spark, args.data)).current_folders())


if __name__ == "__main__":
    main()
