"""Vocabulary monitoring for text streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    current_timestamp,
    explode,
    struct,
    unix_micros,
    when,
)

from headword.corpus.frequencies import daily_lemma_counts
from headword.corpus.words import resolve_text_languages
from headword.dictionary.usage import filter_unknown_words
from headword.functions.text import tokenize
from headword.functions.utc import SECONDS_PER_HOUR, utc_date
from headword.operators.lexicon import Lexicon
from headword.sources import schemas
from headword.sources.readers import read_lexicon, read_stream, repartition_small_scan
from headword.sources.table import Table
from headword.streaming.runner import run_stream


def timeliness_error(max_delay_hours: int) -> Column:
    """Return a text's timeliness error (``undated``, ``future`` or ``late``), or null if it is on time."""
    delay_micros = unix_micros("arrived_at") - unix_micros("written_at")
    max_micros = max_delay_hours * SECONDS_PER_HOUR * 1_000_000
    return (
        when(delay_micros.isNull(), "undated")
        .when(delay_micros < 0, "future")
        .when(delay_micros > max_micros, "late")
    )


def stream_daily_counts(
    spark: SparkSession,
    *,
    texts: str,
    lexicon: str,
    output: str,
    set_aside: str,
    checkpoint: str,
    max_delay_hours: int = 24,
    follow: bool = False,
    files_per_portion: int | None = None,
) -> Table:
    """Count lemmas by UTC date of ``written_at``, and quarantine texts that are not on time in ``set_aside``.

    Timeliness depends only on a text's own two timestamps. No watermark is used, so neither client
    clock skew nor a late-arriving file can cause other texts to be dropped. The job is stateless:
    each micro-batch's counts are added to the table.
    """
    dictionaries = read_lexicon(spark, lexicon)
    counts_table = Table(spark, output)
    quarantine_table = Table(spark, set_aside)

    def update_counts(batch_df: DataFrame, epoch_id: int) -> None:
        is_on_time = col("fault").isNull()
        quarantine_table.append(batch_df.filter(~is_on_time), portion=epoch_id)
        counts_df = daily_lemma_counts(
            repartition_small_scan(batch_df.filter(is_on_time)), dictionaries
        )
        counts_table.increment(counts_df, ["day", "lang", "lemma"], portion=epoch_id)

    stream_df = read_stream(spark, texts, schemas.TEXTS, files_per_portion)
    return run_stream(
        stream_df.withColumn("fault", timeliness_error(max_delay_hours)),
        update_counts,
        counts_table,
        checkpoint,
        follow,
    )


def track_first_occurrences(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return an update-mode stream of unknown words as ``(lang, form, first_text_id, first_day)``.

    The state holds each word's earliest occurrence and the timestamp of its micro-batch. Only
    occurrences from the current micro-batch pass the filter, so a word is emitted when first seen,
    and again only if an earlier text arrives out of order.
    """
    timestamped_df = resolve_text_languages(texts).withColumn(
        "portion_time", current_timestamp()
    )
    forms_df = timestamped_df.withColumn(
        "form", explode(array_distinct(tokenize("text")))
    )
    occurrence = struct("arrived_at", "text_id", "portion_time")
    earliest_df = (
        filter_unknown_words(forms_df, lexicon)
        .groupBy("form", "lang")
        .agg(F.min(occurrence).alias("first"))
    )
    return earliest_df.filter(col("first.portion_time") == current_timestamp()).select(
        "lang",
        "form",
        col("first.text_id").alias("first_text_id"),
        utc_date("first.arrived_at").alias("first_day"),
    )


def stream_unknown_forms(
    spark: SparkSession,
    *,
    texts: str,
    lexicon: str,
    output: str,
    checkpoint: str,
    follow: bool = False,
    files_per_portion: int | None = None,
) -> Table:
    """Maintain a table of out-of-vocabulary words and the text in which each first occurred."""
    table = Table(spark, output)

    def upsert_batch(batch_df: DataFrame, epoch_id: int) -> None:
        table.upsert(batch_df, ["lang", "form"], portion=epoch_id)

    stream_df = track_first_occurrences(
        read_stream(spark, texts, schemas.TEXTS, files_per_portion),
        read_lexicon(spark, lexicon),
    )
    return run_stream(stream_df, upsert_batch, table, checkpoint, follow, "update")
