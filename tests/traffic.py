"""Collect I/O and shuffle metrics from the Spark event log for jobs run in a block of code."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class IOMetrics:
    read: int = 0
    written: int = 0
    bytes_shuffled: int = 0
    shuffled: int = 0
    most_in_a_task: int = 0


@contextmanager
def row_traffic(spark: SparkSession) -> Iterator[IOMetrics]:
    """Collect file I/O row counts and shuffle metrics. Values are populated when the context exits."""
    io_metrics = IOMetrics()
    with TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, Path(log_dir)):
            yield io_metrics
        events = map(json.loads, (Path(log_dir) / "events").read_bytes().splitlines())
    for task_metrics in filter(None, (event.get("Task Metrics") for event in events)):
        io_metrics.read += task_metrics["Input Metrics"]["Records Read"]
        io_metrics.written += task_metrics["Output Metrics"]["Records Written"]
        io_metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        io_metrics.shuffled += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        shuffle_records_read = task_metrics["Shuffle Read Metrics"][
            "Total Records Read"
        ]
        io_metrics.most_in_a_task = max(io_metrics.most_in_a_task, shuffle_records_read)


@contextmanager
def _capture_event_log(spark: SparkSession, log_dir: Path) -> Iterator[None]:
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
