"""Shared configuration and lifecycle (start, stop, resume) for streaming jobs."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketry.session import is_local_mode
from basketry.sources.scratch import scratch_scope
from basketry.sources.warehouse import Table

# How far a row may lag the latest event time. Spark's watermark bound is exclusive, hence the extra second.
ALLOWED_LATENESS = timedelta(days=7)
WATERMARK_DELAY = f"{ALLOWED_LATENESS.total_seconds() + 1:.0f} seconds"

# Applied unless the session overrides them. RocksDB keeps a week of state on disk instead of on the heap.
# No-data micro-batches are disabled because no result here waits for the watermark to advance.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

BatchWriter = Callable[[DataFrame, int], None]

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults while a starting query copies the session configuration."""
    defaults = dict(STREAM_DEFAULTS)
    if is_local_mode(spark):
        # State partitions are never coalesced, and Spark's default of 200 adds too much overhead in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with the functions that write its micro-batches and read the result.

    On restart, Spark replays the unfinished micro-batch with the same batch ID, and warehouse tables
    commit each ID only once, which gives exactly-once writes. The checkpoint is stored in the folder of
    the job's `table` so that the two are always reset together.
    """

    rows: DataFrame
    table: Table
    store_batch: BatchWriter
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job, with a trigger such as `processingTime="1 minute"`."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.folder}/checkpoint")
            .foreachBatch(self._store_and_tidy)
            .trigger(**trigger)
        )
        with _apply_stream_defaults(self.rows.sparkSession):
            return writer.start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.store_batch(batch_df, batch_id)
