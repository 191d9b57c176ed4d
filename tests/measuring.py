"""Measure an action's input rows, shuffle rows and result size using a dedicated Spark event log."""

from __future__ import annotations

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import mkdtemp
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    """Input rows read, shuffle rows written, and task result bytes sent to the driver."""

    read: int
    shuffled: int
    fetched: int


def measure_task_metrics(
    spark: SparkSession, scratch_dir: Path, action: Callable[[], object]
) -> TaskMetrics:
    """Run `action` and sum its task metrics. No other Spark jobs may run concurrently."""
    log_dir = Path(mkdtemp(dir=scratch_dir))
    jvm = spark._jvm
    context = spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return TaskMetrics(
        read=sum(task["Input Metrics"]["Records Read"] for task in tasks),
        shuffled=sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
        ),
        fetched=sum(task["Result Size"] for task in tasks),
    )
