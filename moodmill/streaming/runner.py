"""Helpers for running streaming queries that write their micro-batches to tables."""

import logging
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodmill.sources.table import Batch

logger = logging.getLogger(__name__)

DEFAULT_INTERVAL = "5 seconds"
POLL_SECONDS = 1

# Spark sets this property on the thread that runs a query's micro-batches.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"

_STATE_STORE = "spark.sql.streaming.stateStore"
_OFF_HEAP_STATE = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
# Start queries one at a time, since each temporarily modifies the shared session config.
_STARTING = threading.Lock()


@contextmanager
def _state_defaults(
    spark: SparkSession, output_mode: str, large_state: bool
) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs while a starting query copies the session config."""
    defaults = dict(_OFF_HEAP_STATE) if large_state else {}
    if output_mode == "update":
        # Update mode emits without waiting for the watermark, so state eviction can wait for the next input.
        defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    if spark.sparkContext.master.startswith("local"):
        # Each partition commits its state on every trigger, so the default 200 only add overhead in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StreamRun:
    """Streaming query settings: checkpoint location, trigger interval and an optional per-batch validity check."""

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL
    is_valid: Callable[[], bool] | None = None

    @classmethod
    def catch_up(cls, checkpoint: str) -> "StreamRun":
        """Create an ``availableNow`` run, which processes all available data and then stops."""
        return cls(checkpoint, interval=None)

    def start(
        self,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, Batch], object],
        output_mode: str = "append",
        *,
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` on each micro-batch. A failure may replay the last batch.

        Set ``large_state`` to use the RocksDB state store when the state can outgrow the executor heap.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            if stream_id is None:
                raise RuntimeError(
                    "streams need PySpark's pinned thread mode, which is its default"
                )
            if self.is_valid and not self.is_valid():
                raise RuntimeError("the stream's source was rewritten")
            batch_handler(batch_df, Batch(stream_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _STARTING, _state_defaults(df.sparkSession, output_mode, large_state):
            return writer.option("checkpointLocation", self.checkpoint).start()


def await_and_count_late_rows(query: StreamingQuery) -> int:
    """Await query termination, log warnings for rows dropped by the watermark, and return their count."""
    n_late, last_batch_id, terminated = 0, -1, False
    while not terminated:
        terminated = query.awaitTermination(POLL_SECONDS)
        for progress in query.recentProgress:
            n_dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if n_dropped and progress.batchId > last_batch_id:
                logger.warning(
                    "Batch %d: dropped %d lines that came too late",
                    progress.batchId,
                    n_dropped,
                )
                n_late = n_late + n_dropped
                last_batch_id = progress.batchId
    return n_late
