"""Measure the Spark work done by a block of code, using an event log scoped to that block."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Job count, total rows across tasks, and per-task maximum shuffle rows written and read."""

    jobs: int = 0
    read: int = 0
    shuffled: int = 0
    written: int = 0
    most_sent: int = 0
    most_received: int = 0


@contextmanager
def cost_of(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Yield metrics that are populated on exit. The event log is written to ``folder``."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()

    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        metrics.jobs += event["Event"] == "SparkListenerJobStart"
        if task_metrics := event.get("Task Metrics"):
            metrics.read += task_metrics["Input Metrics"]["Records Read"]
            sent = task_metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            metrics.shuffled, metrics.most_sent = metrics.shuffled + sent, max(
                metrics.most_sent, sent
            )
            metrics.written += task_metrics["Output Metrics"]["Records Written"]
            received = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            metrics.most_received = max(metrics.most_received, received)
