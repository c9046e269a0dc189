"""Queries that run a streaming job until all available input is processed, then return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headword.queries.workspace import Workspace
from headword.streaming import lemmatizing, requests, vocabulary


def lemmatize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each text as it arrives."""
    data = Workspace(spark, data_dir)
    paths = data.tables("texts", "lexicon") | data.scratches("output", "checkpoint")
    return lemmatizing.stream_texts(spark, **paths).read()


def upsert_keyed_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all entries and return the latest lemmatized text for each key."""
    data = Workspace(spark, data_dir)
    paths = data.tables("keyed_texts", "lexicon") | data.scratches(
        "output", "checkpoint"
    )
    return lemmatizing.stream_keyed_texts(spark, **paths).read().drop("sent_at")


def stream_lemma_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals per lemma after all term counts are processed."""
    data = Workspace(spark, data_dir)
    paths = data.tables("term_counts", "lexicon") | data.scratches(
        "output", "checkpoint"
    )
    return lemmatizing.stream_lemma_totals(spark, **paths).read()


def stream_daily_lemma_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lemmas per event date (``written_at``) for texts that arrived within 24 hours."""
    data = Workspace(spark, data_dir)
    paths = data.tables("texts", "lexicon") | data.scratches(
        "output", "set_aside", "checkpoint"
    )
    return vocabulary.stream_daily_counts(spark, **paths).read()


def stream_unknown_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each out-of-vocabulary word with the text in which it first appeared."""
    data = Workspace(spark, data_dir)
    paths = data.tables("texts", "lexicon") | data.scratches("output", "checkpoint")
    return vocabulary.stream_unknown_forms(spark, **paths).read()


def answer_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one response for each streamed request."""
    data = Workspace(spark, data_dir)
    paths = (
        data.tables("requests")
        | data.stocked_store()
        | data.scratches("output", "quarantine", "checkpoint")
    )
    return requests.serve_requests(spark, **paths).read()


def stream_request_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request counts and body bytes by hour, route and outcome."""
    data = Workspace(spark, data_dir)
    paths = data.tables("requests") | data.scratches("output", "checkpoint")
    return requests.stream_request_health(spark, **paths).read()
