"""Collect task input, shuffle and output metrics from the Spark session's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    most_rows_received: int = 0
    bytes_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield aggregate metrics for all tasks that finish inside the block. Values are populated when the block exits."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    metrics = WorkloadMetrics()
    with log_path.open("rb") as event_log:
        event_log.seek(log_path.stat().st_size)
        yield metrics
        listener_bus.waitUntilEmpty()
        for line in event_log:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"') and (
                task_metrics := json.loads(line).get("Task Metrics")
            ):
                shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.rows_written += task_metrics["Output Metrics"][
                    "Records Written"
                ]
                metrics.most_rows_received = max(
                    metrics.most_rows_received, shuffle_records_read
                )
