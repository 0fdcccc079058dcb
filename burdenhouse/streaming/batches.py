"""Write streaming micro-batches to a table store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from burdenhouse.errors import StoreError
from burdenhouse.sinks.store import Draft, TableStore

# State grows with the data, so use RocksDB to keep it on executor disks instead of the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def publish_batches(
    stream_df: DataFrame,
    store: TableStore,
    write_batch: Callable[[DataFrame, Draft], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Publish one store version per micro-batch, using `write_batch` to populate the draft.

    Batch n becomes version n + 1, and the checkpoint is kept inside the store. A batch replayed
    after a restart is therefore detected, and skipped if it was already published.
    `every` is a processing-time trigger interval, such as "1 minute". Without it, the query
    processes all available data and stops.
    """
    checkpoint = store.root / "checkpoint"
    if store.current().number and not checkpoint.exists():
        raise StoreError(f"{store} has tables but no checkpoint to resume from")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = store.current().number
        if batch_id == version:
            with store.publishing() as draft:
                write_batch(batch_df, draft)
        elif batch_id == version - 1:
            # Force evaluation: Spark commits a batch's state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise StoreError(
                f"{store} is at version {version}, its stream at batch {batch_id}"
            )

    with _state_store_defaults(stream_df.sparkSession):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(publish_batch)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a query starts."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
