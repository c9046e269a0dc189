"""Checkpoint and cache intermediate results in ways that tolerate executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from headword.folder import TemporaryHadoopDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope_folders: ContextVar[list[TemporaryHadoopDirectory]] = ContextVar(
    "scratch_scope"
)
_checkpoint_folders: WeakKeyDictionary[DataFrame, TemporaryHadoopDirectory] = (
    WeakKeyDictionary()
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="headword-"))
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession) -> TemporaryHadoopDirectory:
    folder = TemporaryHadoopDirectory(spark, _get_checkpoint_root(spark))
    _scratch_scope_folders.get([]).append(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the cluster's checkpoint directory and return its path.

    It is deleted when the enclosing :func:`scratch_scope` exits or, without one, when the application ends.
    """
    return _create_temp_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they do not accumulate in a long-running application."""
    folders: list[TemporaryHadoopDirectory] = []
    token = _scratch_scope_folders.set(folders)
    try:
        yield
    finally:
        _scratch_scope_folders.reset(token)
        for folder in folders:
            folder.remove()


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage of iterative jobs, keeps generated row numbers stable, and lets several
    consumers share one pass over the corpus. Unlike a cache, it survives executor loss.
    """
    folder = _create_temp_folder(df.sparkSession)
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    checkpointed_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _checkpoint_folders[checkpointed_df] = folder
    return checkpointed_df


def checkpoint_result(func: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Checkpoint the result of ``func(*args)`` and delete the intermediate scratch folders it created."""
    outer_folders = _scratch_scope_folders.get([])
    with scratch_scope():
        result_df = pin(func(*args))
        outer_folders.append(_scratch_scope_folders.get().pop())
    return result_df


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files of :func:`pin` results that will not be read again; other DataFrames are ignored."""
    for df in dfs:
        if folder := _checkpoint_folders.pop(df, None):
            folder.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the writes inside the ``with`` block; lost partitions are recomputed from the lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
