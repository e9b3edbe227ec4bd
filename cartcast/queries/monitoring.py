"""Queries for monitoring the service and the model in production."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.columns import union_all
from cartcast.operators import drift, monitoring
from cartcast.operators.entities import split_state_by_kind, live_state, snapshots
from cartcast.operators.features import FeatureSources
from cartcast.operators.serving import resolve_features
from cartcast.plans.monitoring import publish_dashboard
from cartcast.queries import inputs
from cartcast.scratch import materialize, create_scratch_folder
from cartcast.sources.dataset import read_table


def serving_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish traffic, error, latency and score metrics in five-minute windows sliding by 15 s."""
    request_log = read_table(spark, data_dir, "request_log")
    return publish_dashboard(
        request_log, create_scratch_folder(spark, "dashboard")
    ).read("series")


def request_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inference request and error counts and rates per five-minute window."""
    return monitoring.window_metrics(_read_inference_calls(spark, data_dir)).select(
        "window_start",
        "requests",
        "errors",
        "requests_per_sec",
        "errors_per_sec",
        "error_pct",
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact p50, p95 and p99 latency per five-minute window."""
    return monitoring.latency_percentiles(_read_inference_calls(spark, data_dir))


def positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often served scores reach the threshold, per request and per score."""
    return monitoring.window_metrics(_read_inference_calls(spark, data_dir)).select(
        "window_start",
        "requests",
        "scores",
        "positives",
        "positive_pct",
        "positive_score_pct",
    )


def score_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and latest served score for each five-minute window that has scores."""
    scored = monitoring.window_metrics(_read_inference_calls(spark, data_dir)).filter(
        "scores > 0"
    )
    return scored.select("window_start", "scores", "mean_proba", "last_proba")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative distribution of served scores per five-minute window."""
    return monitoring.score_histogram(read_table(spark, data_dir, "request_log"))


def endpoint_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all HTTP requests by path, method and status, with their total latency."""
    return monitoring.endpoint_traffic(read_table(spark, data_dir, "request_log"))


def endpoint_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative latency distribution of each HTTP path and method."""
    return monitoring.endpoint_latency_histogram(
        read_table(spark, data_dir, "request_log")
    )


def prediction_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare served probabilities with purchases in the next 24 hours, by score bucket."""
    request_log = read_table(spark, data_dir, "request_log")
    return drift.prediction_feedback(request_log, inputs.events(spark, data_dir))


def served_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's served predictions against subsequent purchases, per week."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return drift.weekly_model_quality(prediction_log, inputs.events(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training period and the last two weeks."""
    return drift.feature_drift(inputs.examples(spark, data_dir))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between served features and the point-in-time features used in training."""
    events = inputs.events(spark, data_dir)
    live_events = materialize(inputs.live_events(spark, data_dir).drop("session_id"))
    sources = FeatureSources(
        split_state_by_kind(live_state(live_events)), snapshots(events)
    )
    resolved = resolve_features(
        read_table(spark, data_dir, "predict_requests"), sources
    )
    return drift.training_serving_skew(resolved, union_all([events, live_events]))


def _read_inference_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.inference_calls(read_table(spark, data_dir, "request_log"))
