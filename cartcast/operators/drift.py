"""Model monitoring: feature drift, prediction quality and training-serving skew."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    seconds_between,
    utc_week_start,
)
from cartcast.operators.classification import classifier_metrics
from cartcast.operators.events import latest_time
from cartcast.operators.examples import SPLITS
from cartcast.operators.history import with_history_as_of, with_purchase_after
from cartcast.operators.monitoring import PREDICT_PATH, SCORE_BOUNDS
from cartcast.operators.scoring import TreeModel, score_with_models
from cartcast.operators.serving import DEFAULT_THRESHOLD
from cartcast.operators.skew import RunningAggregate, with_running_aggregates
from cartcast.schemas import (
    COUNT_FEATURES,
    FEATURES,
    HISTORY_FEATURES,
    NO_HISTORY_SENTINEL,
    PAIR_KEYS,
    RECENCY_FEATURES,
)
from cartcast.scratch import materialize

# Tolerance for comparing served and point-in-time feature values: half a millisecond of recency.
SKEW_TOLERANCE = 0.0005


def feature_drift(examples: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compare each feature's mean and distribution in the holdout splits with the train split.

    ``max_cdf_gap`` is the exact Kolmogorov-Smirnov distance between the two empirical CDFs.
    """
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    counts = materialize(
        examples.selectExpr(
            "split", f"stack({len(features)}, {stack_args}) AS (feature, value)"
        )
        .groupBy("feature", "value")
        .agg(*(F.expr(f"count_if(split = '{split}') AS {split}") for split in SPLITS))
    )
    rows_per_feature = counts.groupBy("feature").agg(
        *(F.sum(s).alias(f"{s}_rows") for s in SPLITS)
    )
    running_counts = [
        RunningAggregate(f"{split}_below", ("feature",), "sum", split)
        for split in SPLITS
    ]

    def cdf_sql(split: str) -> str:
        return f"try_divide({split}_below + {split}, {split}_rows)"

    def mean_sql(split: str) -> str:
        return f"try_divide(sum(value * {split}), sum({split}))"

    comparisons = ", ".join(
        f"""struct('{split}' AS split, {mean_sql("train")} AS train_mean, {mean_sql(split)} AS split_mean,
                   max(abs({cdf_sql("train")} - {cdf_sql(split)})) AS max_cdf_gap)"""
        for split in SPLITS[1:]
    )
    # rows_per_feature is safe to broadcast: it has one row per feature.
    return (
        with_running_aggregates(counts, ["value"], running_counts)
        .join(F.broadcast(rows_per_feature), "feature")
        .groupBy("feature")
        .agg(F.expr(f"array({comparisons}) AS comparisons"))
        .select("feature", F.inline("comparisons"))
        .filter("max_cdf_gap IS NOT NULL")
        .select("split", "feature", "train_mean", "split_mean", "max_cdf_gap")
    )


def with_outcome(
    predictions: DataFrame, events: DataFrame, time_col: str, horizon_hours: float = 24
) -> DataFrame:
    """Add ``label``: whether the user purchased the item within the horizon after ``time_col``.
    The label is null if the horizon extends past the end of the event log."""
    log_end = latest_time(events)
    is_settled = F.col(time_col) <= timestamp_literal(
        log_end and log_end - timedelta(hours=horizon_hours)
    )
    is_converted = (
        seconds_between(time_col, "next_purchase_ts")
        <= horizon_hours * SECONDS_PER_HOUR
    )
    label = F.when(is_settled, F.when(is_converted, 1).otherwise(0))
    with_purchases = with_purchase_after(materialize(predictions), events, time_col)
    return with_purchases.select(*predictions.columns, label.alias("label"))


def labeled_predictions(
    request_log: DataFrame, events: DataFrame, horizon_hours: float = 24
) -> DataFrame:
    """Return the logged single-prediction requests with a known outcome, adding their ``label``."""
    predictions = (
        request_log.filter(f"url_path = '{PREDICT_PATH}' AND http_method = 'POST'")
        .filter("http_status = 200")
        .selectExpr("request_id", "ts", *PAIR_KEYS, "get(probas, 0) AS proba")
    )
    return with_outcome(
        predictions.dropna().distinct(), events, "ts", horizon_hours
    ).dropna()


def prediction_feedback(
    request_log: DataFrame, events: DataFrame, horizon_hours: float = 24
) -> DataFrame:
    """Compare served probabilities with observed purchase rates in ten equal-width score buckets.

    Predictions whose horizon extends past the end of the event log are excluded.
    """
    bucket = " + ".join(f"int(proba > {bound}D)" for bound in SCORE_BOUNDS)
    return (
        labeled_predictions(request_log, events, horizon_hours)
        .groupBy(F.expr(bucket).alias("bucket"))
        .agg(
            F.count("*").alias("predictions"),
            F.sum("label").alias("purchases"),
            F.avg("proba").alias("mean_proba"),
        )
        .withColumn("purchase_rate", F.expr("purchases / predictions"))
    )


def weekly_model_quality(
    prediction_log: DataFrame, events: DataFrame, horizon_hours: float = 24
) -> DataFrame:
    """Evaluate served predictions against observed purchases, per model and UTC week.

    ``pending`` counts the predictions whose outcome is not yet known; all other metrics cover the
    ``settled`` ones. A prediction is ``flagged`` if it is at or above its logged threshold.
    """
    predictions = prediction_log.dropna(
        subset=["served_ts", "model_name", *PAIR_KEYS, "proba"]
    ).distinct()
    is_flagged = F.col("proba") >= F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    keys = ["model_name", "week_start"]
    labeled = materialize(
        with_outcome(predictions, events, "served_ts", horizon_hours)
        .withColumns(
            {"week_start": utc_week_start("served_ts"), "is_flagged": is_flagged}
        )
        .select(*keys, "proba", "is_flagged", "label")
    )
    counts = labeled.groupBy(*keys).agg(
        F.expr("count_if(label IS NULL) AS pending"),
        F.expr("count(label) AS settled"),
        F.expr("count_if(label = 1) AS purchases"),
        F.expr("count_if(is_flagged AND label IS NOT NULL) AS flagged"),
        F.expr("count_if(is_flagged AND label = 1) AS flagged_purchases"),
        F.expr("avg(proba) FILTER (WHERE label IS NOT NULL) AS mean_proba"),
    )
    metrics = classifier_metrics(labeled.filter("label IS NOT NULL"), keys)
    return counts.join(metrics.drop("examples", "positives"), keys, "left")


def training_serving_skew(resolved_requests: DataFrame, events: DataFrame) -> DataFrame:
    """Compare served feature values with point-in-time values, per feature source and feature."""
    served = materialize(
        resolved_requests.filter("feature_source IN ('realtime', 'snapshot')").select(
            "request_id",
            "as_of",
            *PAIR_KEYS,
            "feature_source",
            F.struct(*HISTORY_FEATURES).alias("served"),
        )
    )
    stack_args = ", ".join(
        f"'{name}', abs(served.{name} - {name})" for name in HISTORY_FEATURES
    )
    return (
        with_history_as_of(served, events)
        .selectExpr(
            "feature_source",
            f"stack({len(HISTORY_FEATURES)}, {stack_args}) AS (feature, gap)",
        )
        .groupBy("feature_source", "feature")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("gap") > SKEW_TOLERANCE).alias("mismatches"),
            F.avg("gap").alias("mean_abs_diff"),
        )
    )


def missing_history_impact(
    examples: DataFrame, models: Iterable[TreeModel]
) -> DataFrame:
    """Compute each model's metrics with user history, item history or both ``missing``.

    This simulates serving when live state has only the user or only the item, or when no store
    has either. User-item history is masked in all three cases; ``none`` is the control.
    """
    missing = F.col("missing")
    mask_conditions = {
        "user": missing.isin("user", "both"),
        "item": missing.isin("item", "both"),
        "user_item": missing != "none",
    }
    masked_features = {
        names[kind]: F.when(is_masked, default).otherwise(F.col(names[kind]))
        for kind, is_masked in mask_conditions.items()
        for names, default in (
            (COUNT_FEATURES, 0),
            (RECENCY_FEATURES, NO_HISTORY_SENTINEL),
        )
    }
    scenarios = examples.withColumn(
        "missing", F.explode(F.lit(["none", "user", "item", "both"]))
    )
    scored = score_with_models(scenarios.withColumns(masked_features), models)
    return classifier_metrics(scored, ["model_name", "missing"])
