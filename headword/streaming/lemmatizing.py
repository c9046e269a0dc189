"""Streaming lemmatization of texts, keyed texts and term counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headword.operators import keyed
from headword.operators.counts import compute_lemma_totals
from headword.operators.texts import lemmatize
from headword.sources import schemas
from headword.sources.readers import read_lexicon, read_stream, repartition_small_scan
from headword.sources.table import Table
from headword.streaming.runner import run_stream


def stream_texts(
    spark: SparkSession,
    *,
    texts: str,
    lexicon: str,
    output: str,
    checkpoint: str,
    follow: bool = False,
    files_per_portion: int | None = None,
) -> Table:
    """Lemmatize texts as they arrive and append ``(text_id, batch_id, lang, lemmatized)`` to a table.

    Rows are processed independently, so late and undated texts need no special handling.
    """
    dictionaries = read_lexicon(spark, lexicon)
    table = Table(spark, output)

    def append_batch(batch_df: DataFrame, epoch_id: int) -> None:
        table.append(
            lemmatize(repartition_small_scan(batch_df), dictionaries).drop("text"),
            portion=epoch_id,
        )

    stream_df = read_stream(spark, texts, schemas.TEXTS, files_per_portion)
    return run_stream(
        stream_df.select("text_id", "batch_id", "lang", "text"),
        append_batch,
        table,
        checkpoint,
        follow,
    )


def stream_keyed_texts(
    spark: SparkSession,
    *,
    keyed_texts: str,
    lexicon: str,
    output: str,
    checkpoint: str,
    follow: bool = False,
    files_per_portion: int | None = None,
) -> Table:
    """Upsert the latest lemmatized text for each key, handling repeated keys and out-of-order updates.

    Rows retain ``sent_at`` and ``entry_id``, so an older entry never overwrites a newer one,
    however late it arrives. Micro-batches are written without reading the table.
    """
    dictionaries = read_lexicon(spark, lexicon)
    table = Table(spark, output)

    def upsert_batch(batch_df: DataFrame, epoch_id: int) -> None:
        table.upsert(
            keyed.lemmatize_keyed(batch_df, dictionaries),
            keyed.KEY,
            newest_by=keyed.VERSION,
            portion=epoch_id,
        )

    stream_df = read_stream(spark, keyed_texts, schemas.KEYED_TEXTS, files_per_portion)
    return run_stream(stream_df, upsert_batch, table, checkpoint, follow)


def stream_lemma_totals(
    spark: SparkSession,
    *,
    term_counts: str,
    lexicon: str,
    output: str,
    checkpoint: str,
    follow: bool = False,
    files_per_portion: int | None = None,
) -> Table:
    """Maintain running totals ``(lang, lemma, freq, n_rows)`` across all batches as term counts arrive."""
    dictionaries = read_lexicon(spark, lexicon)
    table = Table(spark, output)

    def update_totals(batch_df: DataFrame, epoch_id: int) -> None:
        table.increment(
            compute_lemma_totals(batch_df, dictionaries),
            ["lang", "lemma"],
            portion=epoch_id,
        )

    stream_df = read_stream(spark, term_counts, schemas.TERM_COUNTS, files_per_portion)
    return run_stream(
        stream_df.select("lang", "term", "freq"),
        update_totals,
        table,
        checkpoint,
        follow,
    )
