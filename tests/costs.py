"""Helpers for collecting task metrics from the Spark event log during a test."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Log Spark events to `folder` and yield a list that is filled with task metrics on exit."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    log_uri = jvm.java.net.URI(folder.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf, hadoop_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    tasks = []
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    tasks.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def max_shuffle_records_read(tasks: list[dict]) -> int:
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


def total_shuffle_records_read(tasks: list[dict]) -> int:
    return sum(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


def total_shuffle_bytes_written(tasks: list[dict]) -> int:
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
