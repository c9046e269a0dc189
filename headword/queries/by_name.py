"""Run a predefined query by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from headword.queries import (
    corpus,
    dictionaries,
    learning,
    lemmatizing,
    requests,
    streams,
)
from headword.sources.table import Table


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries, keyed by name."""
    return {
        name: function
        for module in (lemmatizing, requests, dictionaries, learning, corpus, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(spark: SparkSession, *, name: str, data: str, output: str) -> Table:
    """Run a predefined query over a data directory and write its result."""
    queries = get_named_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    return Table(spark, output).replace(queries[name](spark, data))
