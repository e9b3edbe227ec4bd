"""Measure Spark job and shuffle metrics using a dedicated event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionCost:
    jobs: int = 0
    rows_shuffled: int = 0
    most_rows_to_a_task: int = 0


@contextmanager
def measure_cost(spark: SparkSession) -> Iterator[ExecutionCost]:
    """Yield an ``ExecutionCost`` that is populated when the ``with`` block exits."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    cost = ExecutionCost()
    conf = sc.getConf()
    for name in "compress", "rolling.enabled":
        conf.set(f"spark.eventLog.{name}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", sc.applicationAttemptId(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.addSparkListener(listener)
        try:
            yield cost
        finally:
            sc.listenerBus().waitUntilEmpty(120_000)
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "work").read_text().splitlines()):
            cost.jobs += event["Event"] == "SparkListenerJobStart"
            if task_metrics := event.get("Task Metrics"):
                records_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                cost.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                cost.most_rows_to_a_task = max(cost.most_rows_to_a_task, records_read)
