"""Broadcast the library's own objects to executors that do not have the library installed."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that unpickles to its content, class included, since Spark broadcasts pickle classes by reference."""

    def __init__(self, content: object):
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._content),)


def broadcast_by_value(spark: SparkSession, content: object) -> Broadcast:
    """Broadcast an object of bounded size. Tasks access it as ``value``, which each worker deserializes once."""
    return spark.sparkContext.broadcast(_PickleByValue(content))
