"""Running streaming queries as bounded jobs."""

import time

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

# State kept on local disk in RocksDB, with only changes uploaded at each
# checkpoint: state sized like a whole table (every event id seen) stays off
# the executors' heap and checkpoints stay small.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting rows would look up every key once more before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_disk_state(spark: SparkSession) -> None:
    """Keep the state of stateful queries started from now on in RocksDB.

    A checkpoint remembers its provider, so set this before a query's first
    run and keep it for its restarts.
    """
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)


def await_batches(query: StreamingQuery, batches: int | None = None, poll_seconds: float = 0.2):
    """Wait for a query to finish, or stop it once ``batches`` micro-batches committed.

    With ``trigger(availableNow=True)`` a query ends by itself when it has
    consumed what was available; stopping after some batches leaves the rest
    for the next run from the same checkpoint.
    """
    if batches is None:
        query.awaitTermination()
        return query
    while query.isActive:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] >= batches - 1:
            query.stop()
            break
        time.sleep(poll_seconds)
    query.awaitTermination()
    return query
