"""Maintenance jobs for output tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from headword.sources.table import Table


def compact(spark: SparkSession, *, table: str) -> list[str]:
    """Compact a table's changes into a single snapshot and return the superseded directories.

    Do not run this while a stream is writing to the table.
    """
    return Table(spark, table).compact().superseded_folders()
