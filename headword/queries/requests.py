"""Queries that parse and serialize JSON request and response bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headword.functions.request_body import COUNTS_ROUTE, LINES_ROUTE
from headword.jobs import requests as jobs
from headword.operators.requests import parse_lines, parse_term_counts
from headword.queries.workspace import Workspace
from headword.sources.table import Table


def reject_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its rejection reason, or null if it is valid."""
    data = Workspace(spark, data_dir)
    valid_df = jobs.screen_requests(
        spark, **data.tables("requests"), **data.scratches("output", "quarantine")
    ).read()
    rejected_df = Table(spark, data.scratch("quarantine")).read()
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "request_id", "route", "error"
    )


def json_lines_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bodies of valid ``lines`` requests into numbered lines."""
    return parse_lines(Workspace(spark, data_dir).requests)


def json_term_counts_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bodies of valid ``counts`` requests into terms and counts."""
    return parse_term_counts(Workspace(spark, data_dir).requests)


def json_lines_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each batch's lemmatized lines as one JSON object."""
    data = Workspace(spark, data_dir)
    output_table = jobs.export_lines(
        spark, **data.tables("keyed_texts", "lexicon"), output=data.scratch("output")
    )
    return output_table.read()


def json_term_counts_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each batch's lemma counts as one JSON object per language."""
    data = Workspace(spark, data_dir)
    output_table = jobs.export_term_counts(
        spark, **data.tables("term_counts", "lexicon"), output=data.scratch("output")
    )
    return output_table.read()


def _get_responses(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    data = Workspace(spark, data_dir)
    paths = (
        data.tables("requests")
        | data.stocked_store()
        | data.scratches("output", "quarantine")
    )
    return jobs.answer_requests(spark, route=route, **paths).read().drop("route")


def answer_line_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON response of numbered, lemmatized lines, or an error, for each ``lines`` request."""
    return _get_responses(spark, data_dir, LINES_ROUTE)


def answer_count_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON response of lemma counts, or an error, for each ``counts`` request."""
    return _get_responses(spark, data_dir, COUNTS_ROUTE)
