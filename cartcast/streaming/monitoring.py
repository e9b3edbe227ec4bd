"""Serving metrics over five-minute windows, updated from the streaming request log.

There is no watermark, so late rows are never dropped and deduplication keeps one key per call.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.operators.monitoring import (
    LATENCY_QUANTILES,
    WINDOW_SECONDS,
    call_rows,
    call_aggregates,
    with_rates,
)
from cartcast.operators.serving import DEFAULT_THRESHOLD
from cartcast.sources.store import TableChange, Store, Upsert
from cartcast.streaming.runner import start

# The latency sketch's relative rank error is at most 1 / accuracy.
LATENCY_SKETCH_ACCURACY = 2_000


def start_serving_metrics(
    request_log: DataFrame,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert per-window traffic, error and score metrics into the ``windows`` table."""
    totals = _aggregate_by_window(
        _deduplicate_calls(call_rows(request_log, threshold)), *call_aggregates()
    )
    return start(
        with_rates(totals, WINDOW_SECONDS),
        output,
        _upsert_windows,
        interval,
        mode="update",
    )


def start_latency_percentiles(
    request_log: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert per-window approximate latency percentiles into the ``windows`` table."""
    timed_calls = _deduplicate_calls(
        call_rows(request_log.filter("latency_sec IS NOT NULL"))
    )
    quantiles = list(LATENCY_QUANTILES.values())
    latency_stats = _aggregate_by_window(
        timed_calls,
        F.count("*").alias("timed_requests"),
        F.percentile_approx("latency_sec", quantiles, LATENCY_SKETCH_ACCURACY).alias(
            "estimates"
        ),
    )
    percentile_exprs = (
        f"estimates[{i}] AS {name}" for i, name in enumerate(LATENCY_QUANTILES)
    )
    windows = latency_stats.selectExpr(
        "window_start", "timed_requests", *percentile_exprs
    )
    return start(windows, output, _upsert_windows, interval, mode="update")


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls by ``request_id``.

    Streaming deduplication has no map-side step, so a burst of duplicates would all go to one task.
    Duplicates within the same Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["request_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return calls.mapInArrow(deduplicate_within_batches, calls.schema).dropDuplicates(
        ["request_id"]
    )


def _aggregate_by_window(calls: DataFrame, *aggregates: Column) -> DataFrame:
    totals = calls.groupBy(F.window("ts", f"{WINDOW_SECONDS} seconds")).agg(*aggregates)
    return totals.selectExpr("window.start AS window_start", "*").drop("window")


def _upsert_windows(changed: DataFrame, store: Store) -> list[TableChange]:
    return [Upsert("windows", changed, ["window_start"])]
