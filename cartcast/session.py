"""Helpers for creating a Spark session and running actions on it concurrently."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Parquet pushes down IN lists value by value up to this length, and longer ones only as a range.
PUSHED_IDS_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
PUSHED_IDS = 250

# These settings affect performance and streaming state size, but not results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    PUSHED_IDS_SETTING: str(PUSHED_IDS),
    # Streaming state never expires, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs generate more classes than the default codegen cache holds, and streams reuse them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site for every column slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which ``settings`` may override."""
    builder = SparkSession.builder.appName("cartcast")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(
    spark: SparkSession,
    actions: Sequence[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    On failure, actions that have not started yet are cancelled.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
