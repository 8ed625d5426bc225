"""Exactly-once streaming sink for a warehouse."""

import contextlib
import threading
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shortlens import storage
from shortlens.scratch import materialize, scratch_scope
from shortlens.sources.warehouse import Load, Warehouse

# Streaming state has one entry per record or key and never expires, so keep it on disk in RocksDB, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    output: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Load], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch of new or updated rows, as one load of ``output``.

    The batch ID is committed with the tables, so a batch replayed after a restart is not written twice. The stream
    keeps its checkpoint in ``output`` and must be its only writer. ``every`` sets the trigger interval, such as
    '1 minute'; by default the query processes all available data and stops.
    """
    checkpoint_path = f"{output.root}/_streams/{name}"
    if name in output.snapshot().stream_batches:
        # Without the checkpoint, batch IDs would restart from zero and new batches would be mistaken for replays.
        storage.require_exists(output.spark, checkpoint_path)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = output.begin()
        if batch_id <= load.draft.stream_batches.get(name, -1):
            # Already committed, but the batch must still be evaluated for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(output.spark):
            # Materialize the batch so it can be reread in a session with AQE, which the streaming session disables.
            process_batch(materialize(batch_df, "batch", output.spark), load)
        load.draft.stream_batches[name] = batch_id
        load.commit()

    with _state_store_defaults(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(commit_batch)
            .start()
        )


@contextlib.contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a starting query copies the session config."""
    with _settings_lock:
        unset_keys = _STATE_SETTINGS.keys() - spark.conf.getAll.keys()
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
