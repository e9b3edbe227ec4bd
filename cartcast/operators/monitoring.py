"""Traffic, error, latency and score metrics from the service's request log.

Log rows that share a ``request_id`` are duplicates and are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.times import period_index
from cartcast.operators.quantiles import window_quantiles
from cartcast.operators.serving import DEFAULT_THRESHOLD
from cartcast.scratch import materialize

PREDICT_PATH = "/predict_proba"
RECOMMEND_PATH = "/recommend"

# Requests with this status failed validation and were never scored.
VALIDATION_ERROR_STATUS = 422

WINDOW_SECONDS = 300
LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Histogram bucket upper bounds for scores and latency (seconds). They also serve as bucket labels.
SCORE_BOUNDS = tuple(str(tenth / 10) for tenth in range(11))
LATENCY_BOUNDS = tuple(
    "0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf".split()
)


def is_inference_call() -> Column:
    """Match timestamped prediction and recommendation requests that passed validation."""
    return F.expr(
        f"""ts IS NOT NULL AND http_method = 'POST' AND http_status != {VALIDATION_ERROR_STATUS}
            AND url_path IN ('{PREDICT_PATH}', '{RECOMMEND_PATH}')"""
    )


def inference_calls(
    request_log: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``call_rows`` deduplicated by ``request_id``."""
    return call_rows(request_log, threshold).dropDuplicates(["request_id"])


def call_rows(
    request_log: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter to inference calls and reduce their scores to summary statistics before any shuffle."""
    return (
        request_log.filter(is_inference_call())
        .withColumn("probas", F.array_compact(F.coalesce("probas", F.array())))
        .selectExpr(
            "request_id",
            "ts",
            "http_status >= 500 AS failed",
            "latency_sec",
            "size(probas) AS scores",
            f"size(filter(probas, p -> p >= {float(threshold)!r}D)) AS positives",
            "aggregate(probas, 0D, (total, p) -> total + p) AS score_sum",
            "try_element_at(probas, -1) AS last_proba",
        )
    )


def call_aggregates() -> list[Column]:
    """Return the aggregates over ``inference_calls`` that ``with_rates`` derives its metrics from."""
    return [
        F.count("*").alias("requests"),
        F.count_if("failed").alias("errors"),
        *(F.sum(name).alias(name) for name in ("scores", "positives", "score_sum")),
        F.expr(
            "max(if(scores > 0, struct(ts, request_id, last_proba), NULL)) AS last_scored"
        ),
    ]


def with_rates(totals: DataFrame, window_seconds: int) -> DataFrame:
    """Add rates, percentages and score metrics to per-window ``call_aggregates``.

    ``positive_pct`` divides positive scores by calls, so it can exceed 100 when calls score
    multiple candidates.
    """
    return totals.selectExpr(
        "*",
        f"requests / {window_seconds} AS requests_per_sec",
        f"errors / {window_seconds} AS errors_per_sec",
        "100 * errors / requests AS error_pct",
        "100 * positives / requests AS positive_pct",
        "try_divide(100 * positives, scores) AS positive_score_pct",
        "try_divide(score_sum, scores) AS mean_proba",
        "last_scored.last_proba",
    ).drop("score_sum", "last_scored")


def window_metrics(calls: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compute traffic, error and score metrics per tumbling window, keyed by ``window_start``."""
    return with_rates(
        calls.groupBy(_window_start(window_seconds)).agg(*call_aggregates()),
        window_seconds,
    )


def latency_percentiles(
    calls: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute exact p50, p95 and p99 latency per ``window_start``."""
    latencies = materialize(
        _latencies(calls.withColumn("tick", period_index("ts", window_seconds)))
    )
    return window_quantiles(latencies, LATENCY_QUANTILES).selectExpr(
        f"timestamp_seconds(last_tick * {window_seconds}) AS window_start",
        "total AS timed_requests",
        *LATENCY_QUANTILES,
    )


def trailing_metrics(
    calls: DataFrame, window_seconds: int = WINDOW_SECONDS, step_seconds: int = 15
) -> DataFrame:
    """Compute ``window_metrics`` and ``latency_p95`` per sliding window, keyed by ``window_end``.

    Calls are pre-aggregated per step, so only those totals are replicated across overlapping windows.
    """
    steps_per_window, remainder = divmod(window_seconds, step_seconds)
    if remainder or not steps_per_window:
        raise ValueError("The window must be a whole number of steps")
    calls_with_tick = materialize(
        calls.withColumn("tick", period_index("ts", step_seconds))
    )
    tick_totals = calls_with_tick.groupBy("tick").agg(*call_aggregates())
    additive_columns = [
        name for name in tick_totals.columns if name not in ("tick", "last_scored")
    ]
    window_totals = (
        tick_totals.selectExpr(
            "*", f"explode(sequence(tick, tick + {steps_per_window - 1})) AS last_tick"
        )
        .groupBy("last_tick")
        .agg(
            *(F.sum(n).alias(n) for n in additive_columns),
            F.max("last_scored").alias("last_scored"),
        )
    )
    latency_p95 = window_quantiles(
        _latencies(calls_with_tick), {"latency_p95": 0.95}, steps_per_window
    )
    return (
        with_rates(window_totals, window_seconds)
        .join(latency_p95.drop("total"), "last_tick", "left")
        .selectExpr(
            f"timestamp_seconds((last_tick + 1) * {step_seconds}) AS window_end", "*"
        )
        .drop("last_tick")
    )


def score_histogram(
    request_log: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build a cumulative histogram of served scores per ``window_start``, with upper bound ``le``."""
    scores = (
        request_log.filter(is_inference_call())
        .select("request_id", "ts", "probas")
        .distinct()
        .select(_window_start(window_seconds), F.explode("probas").alias("value"))
        .dropna()
    )
    histogram = _cumulative_counts(scores, ["window_start"], SCORE_BOUNDS, "scores")
    return histogram.selectExpr("*", f"scores / {window_seconds} AS scores_per_sec")


def endpoint_traffic(request_log: DataFrame) -> DataFrame:
    """Count requests and sum their latency by path, method and status, including health probes."""
    keys = ["url_path", "http_method", "http_status"]
    return (
        request_log.dropna(subset=keys)
        .select("request_id", *keys, "latency_sec")
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count("*").alias("requests"),
            F.expr("nvl(sum(latency_sec), 0) AS latency_sum_sec"),
        )
    )


def endpoint_latency_histogram(request_log: DataFrame) -> DataFrame:
    """Build a cumulative latency histogram per path and method, with upper bound ``le`` in seconds."""
    keys = ["url_path", "http_method"]
    latencies = (
        request_log.selectExpr("request_id", *keys, "latency_sec AS value")
        .dropna()
        .distinct()
    )
    return _cumulative_counts(latencies, keys, LATENCY_BOUNDS, "requests")


def _window_start(window_seconds: int) -> Column:
    return F.timestamp_seconds(
        period_index("ts", window_seconds) * window_seconds
    ).alias("window_start")


def _latencies(calls_with_tick: DataFrame) -> DataFrame:
    return calls_with_tick.selectExpr(
        "request_id", "tick", "latency_sec AS value"
    ).dropna()


def _cumulative_counts(
    values: DataFrame, keys: list[str], bounds: Sequence[str], count_column: str
) -> DataFrame:
    buckets_sql = ", ".join(
        f"struct('{bound}' AS le, count_if(value <= double('{bound}')) AS {count_column})"
        for bound in bounds
    )
    grouped = values.groupBy(*keys).agg(F.expr(f"array({buckets_sql}) AS buckets"))
    return grouped.select(*keys, F.inline("buckets"))
