"""Helpers for starting streaming queries."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywood.storage import join_path

# State grows with the number of records, so keep it on disk and upload only each batch's changelog.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_START_LOCK = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every `interval`, or with `availableNow` if none is given.

    `STATE_STORE_SETTINGS` supplies defaults for any settings not configured on the session.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", join_path(folder, "progress")).trigger(
        **trigger
    )
    with _START_LOCK:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_SETTINGS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its 1-based number.

    The last batch may be replayed after a restart.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
    )
    return start(stream.sparkSession, writer, folder, interval)
