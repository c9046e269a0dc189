"""Streaming jobs that serve requests and monitor request load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from headword.functions.utc import utc_date, utc_hour
from headword.jobs.requests import RequestHandler
from headword.operators.requests import decode_requests
from headword.plans.copies import deduplicate_by_id
from headword.sources import schemas
from headword.sources.lexicon_store import LexiconStore
from headword.sources.readers import read_lexicon, read_stream
from headword.sources.table import Table
from headword.streaming.runner import run_stream

HEALTH_KEY = ("day", "hour", "route", "outcome")


def serve_requests(
    spark: SparkSession,
    *,
    requests: str,
    store: str,
    catalog: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    forget_after: str | None = None,
    follow: bool = False,
    files_per_portion: int | None = None,
) -> Table:
    """Respond to each request exactly once, fetching languages into the store on first use.

    A request may be redelivered at any time, so its ID is kept in the deduplication state indefinitely.
    If the redelivery window is known, set ``forget_after`` (for example "30 days") to bound the state.
    """
    handler = RequestHandler(LexiconStore(spark, store), read_lexicon(spark, catalog))
    response_table = Table(spark, output)
    quarantine_table = Table(spark, quarantine)

    def serve_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with handler.responding(batch_df) as (responses_df, rejected_df):
            response_table.append(responses_df, portion=epoch_id)
            quarantine_table.append(rejected_df, portion=epoch_id)

    stream_df = read_stream(spark, requests, schemas.REQUESTS, files_per_portion)
    return run_stream(
        deduplicate_by_id(stream_df, "request_id", forget_after),
        serve_batch,
        response_table,
        checkpoint,
        follow,
    )


def compute_hourly_health(
    requests: DataFrame, forget_after: str | None = None
) -> DataFrame:
    """Count distinct requests and sum their body sizes by UTC hour of ``sent_at``, route and outcome."""
    # Validate request bodies before deduplicating, so that only a few small columns are shuffled.
    outcomes_df = decode_requests(requests).select(
        "request_id",
        utc_date("sent_at").alias("day"),
        utc_hour("sent_at").alias("hour"),
        "route",
        coalesce("error", lit("accepted")).alias("outcome"),
        coalesce(octet_length("body"), lit(0)).alias("body_bytes"),
    )
    hourly_groups = deduplicate_by_id(outcomes_df, "request_id", forget_after).groupBy(
        *HEALTH_KEY
    )
    return hourly_groups.agg(
        count("*").alias("n_requests"), F.sum("body_bytes").alias("body_bytes")
    )


def stream_request_health(
    spark: SparkSession,
    *,
    requests: str,
    output: str,
    checkpoint: str,
    forget_after: str | None = None,
    follow: bool = False,
    files_per_portion: int | None = None,
) -> Table:
    """Maintain hourly load and rejection metrics. Windows are never finalized, so late requests still count.

    See ``serve_requests`` for ``forget_after``.
    """
    table = Table(spark, output)

    def upsert_batch(batch_df: DataFrame, epoch_id: int) -> None:
        table.upsert(batch_df, HEALTH_KEY, portion=epoch_id)

    stream_df = read_stream(spark, requests, schemas.REQUESTS, files_per_portion)
    return run_stream(
        compute_hourly_health(stream_df, forget_after),
        upsert_batch,
        table,
        checkpoint,
        follow,
        "update",
    )
