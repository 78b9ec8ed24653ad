"""Running a streaming job to completion and writing micro-batches exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


# Keyed state and seen ids live in RocksDB on the executors' disks, so memory does not grow with them.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; with ``available_now`` wait until the input is drained."""
    for name, value in STATE_STORE.items():  # a stream that already has a checkpoint keeps the store it began with
        SparkSession.active().conf.set(name, value)
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
        return q
    return w.trigger(processingTime=processing_time or "1 minute").start()


def write_epoch(batch: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")
