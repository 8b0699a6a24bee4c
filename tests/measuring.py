"""Collect task input, memory and shuffle metrics from Spark's event log."""

import json
import tempfile
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TaskMetrics:
    """Total shuffle records written, and the maximum per-task memory and input size in bytes."""

    shuffled_rows: int
    task_memory: int
    task_input: int


def measure_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> TaskMetrics:
    """Run ``action`` with a dedicated event log and return its aggregated task metrics."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "work").read_bytes().splitlines())
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return TaskMetrics(
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
        max(task["Peak Execution Memory"] for task in tasks),
        max(task["Input Metrics"]["Bytes Read"] for task in tasks),
    )


def measure_dataframe_metrics(df: DataFrame) -> TaskMetrics:
    """Evaluate every column of ``df`` with a no-op write and return the task metrics."""
    return measure_task_metrics(
        df.sparkSession, df.write.format("noop").mode("overwrite").save
    )
