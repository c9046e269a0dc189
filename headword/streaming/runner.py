"""Runner for streaming queries that write micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from headword.folder import HadoopDirectory
from headword.plans.lineage import scratch_scope
from headword.plans.settings import preferring
from headword.sources.table import Table

STATE_SETTINGS = {
    # State grows with the vocabulary or the number of requests, so it is kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job buffers rows until a watermark passes, so a no-data micro-batch would have nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _validate_checkpoint_history(table: Table, checkpoint: str) -> None:
    """Raise if only one of the table and the checkpoint has micro-batch history.

    A new checkpoint restarts micro-batch IDs at 0, which an existing table would skip as replays.
    """
    checkpoint_dir = HadoopDirectory(table.spark, checkpoint)
    if table.portions() and not (checkpoint_dir / "offsets").names("[0-9]*"):
        raise ValueError(
            f"{table.path} was fed from another checkpoint than {checkpoint}."
        )
    if not table.portions() and (checkpoint_dir / "commits").names("[0-9]*"):
        raise ValueError(
            f"{checkpoint} has already fed another table than {table.path}."
        )


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: Table,
    checkpoint: str,
    follow: bool,
    output_mode: str = "append",
) -> Table:
    """Write all available data to ``table`` with ``write_batch``, or run until stopped if ``follow`` is set.

    ``write_batch`` receives each micro-batch and its ID. The last one may be replayed after a restart.
    """
    _validate_checkpoint_history(table, checkpoint)

    def write_batch_with_cleanup(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, epoch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_batch_with_cleanup
    )
    if not follow:
        writer = writer.trigger(availableNow=True)
    with preferring(stream_df.sparkSession, STATE_SETTINGS):
        query = writer.start(checkpointLocation=str(checkpoint))
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table
