"""Start streaming queries with a disk-backed state store."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_DEFAULTS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # With fallocate, every partition's state store preallocates megabytes even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Unload state on commit so that availableNow queries release memory for later jobs.
CATCH_UP_DEFAULTS = {
    **STATE_DEFAULTS,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

_start_lock = Lock()


def start_query(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    output_mode: str = "append",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``apply_batch``.

    Uses a processing-time trigger if ``trigger_interval`` is set, and ``availableNow`` otherwise.

    State grows with the number of keys and must not be limited by the heap, so the state store
    defaults to RocksDB unless the session overrides it. A query copies the session config on
    startup, so the original config is restored afterwards.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    conf = stream.sparkSession.conf
    defaults = STATE_DEFAULTS if trigger_interval else CATCH_UP_DEFAULTS
    with _start_lock:
        unset_keys = [key for key in defaults if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, defaults[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)
