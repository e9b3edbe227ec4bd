"""Job that computes the metrics for the service dashboard."""

from pyspark.sql import DataFrame

from cartcast.operators.monitoring import (
    WINDOW_SECONDS,
    inference_calls,
    trailing_metrics,
)
from cartcast.operators.serving import DEFAULT_THRESHOLD
from cartcast.sources.store import Replace, Store

PANELS = (
    "requests_per_sec",
    "errors_per_sec",
    "error_pct",
    "latency_p95",
    "positive_pct",
    "mean_proba",
    "last_proba",
)


def publish_dashboard(
    request_log: DataFrame,
    output: str,
    window_seconds: int = WINDOW_SECONDS,
    step_seconds: int = 15,
    threshold: float = DEFAULT_THRESHOLD,
) -> Store:
    """Overwrite the ``series`` table with each panel's metric over a trailing window per step."""
    metrics = trailing_metrics(
        inference_calls(request_log, threshold), window_seconds, step_seconds
    )
    series = metrics.select("window_end", *PANELS).sortWithinPartitions("window_end")
    return Store.open(request_log.sparkSession, output).commit(
        Replace("series", series)
    )
