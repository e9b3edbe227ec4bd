"""Detect model decay without raising false alarms on stationary traffic.

The latest week is compared with a reference week, which is the model's test week. Only metrics
that are stable under stationary traffic are used. Event counts are excluded because they are
cumulative. Raw scores are not compared directly with purchase rates because class weights
intentionally inflate them.
"""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.functions.columns import union_all
from cartcast.functions.times import timestamp_literal
from cartcast.operators.classification import classifier_metrics
from cartcast.operators.drift import feature_drift, labeled_predictions
from cartcast.operators.events import earliest_time
from cartcast.operators.examples import (
    ExampleSettings,
    labeled_examples,
    latest_example,
)
from cartcast.operators.scoring import TreeModel, with_proba
from cartcast.schemas import RECENCY_FEATURES
from cartcast.scratch import materialize
from cartcast.session import run_in_parallel

STATIONARY_FEATURES = ("is_addtocart", *RECENCY_FEATURES.values())

# Critical values at roughly the 5% significance level: a z-score in standard errors, and the
# coefficient for the Kolmogorov-Smirnov (KS) distance.
_NOISE_Z_SCORE = 2
_KS_CRITICAL_VALUE = 1.36


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds that a signal must exceed, beyond sampling noise, to indicate model decay.

    ``max_cdf_gap``            KS distance of a feature between the reference and latest weeks
    ``max_auc_drop``           drop in ROC AUC between the two weeks
    ``max_calibration_shift``  absolute change in the natural log of purchases per unit of score
    ``max_served_misranking``  one minus the ROC AUC of the scores served in production
    """

    max_cdf_gap: float = 0.2
    max_auc_drop: float = 0.05
    max_calibration_shift: float = 0.4
    max_served_misranking: float = 0.4


class DriftSignal(NamedTuple):
    """A drift metric with its threshold and margin of error. ``value`` is None if undefined."""

    signal: str
    max_allowed: float
    value: float | None = None
    noise: float | None = None

    @property
    def triggered(self) -> bool:
        """Whether the value exceeds its threshold by more than the margin of error."""
        return self.value is not None and self.value > self.max_allowed + self.noise


def compute_decay_signals(
    events: DataFrame,
    request_log: DataFrame,
    model: TreeModel,
    tested_until: datetime | None = None,
    thresholds: DriftThresholds = DriftThresholds(),
    settings: ExampleSettings = ExampleSettings(),
) -> list[DriftSignal]:
    """Compute the ``DriftThresholds`` signals for a model whose test week ends at ``tested_until``.

    If ``tested_until`` is None, the second-to-last week is used as the reference and all served
    scores are attributed to this model.
    """
    end = latest_example(events)
    window = timedelta(days=settings.test_days)
    if end is None:
        raise InputError("There is no view or cart add to judge the model by")
    reference_end = tested_until or end - window
    examples = _weekly_examples(
        labeled_examples(events, settings, end), window, train=reference_end, test=end
    )
    scored_df = materialize(with_proba(examples, model))

    served_df = (
        request_log.filter(F.col("ts") > timestamp_literal(tested_until))
        if tested_until
        else request_log
    )
    feedback_df = labeled_predictions(served_df, events, settings.horizon_hours)
    is_label_mature = F.col("event_ts") <= timestamp_literal(
        end - timedelta(hours=settings.horizon_hours)
    )
    outcomes_df = union_all(
        [
            scored_df.filter(is_label_mature),
            feedback_df.withColumn("split", F.lit("served")),
        ]
    )
    max_recency = min(window, reference_end - window - earliest_time(events))
    ks_distances, split_sizes, metrics_by_split, score_sums = run_in_parallel(
        events.sparkSession,
        [
            lambda: _ks_distances(scored_df, max_recency),
            lambda: dict(scored_df.groupBy("split").count().collect()),
            lambda: {
                row.split: row
                for row in classifier_metrics(outcomes_df, ["split"]).collect()
            },
            lambda: dict(
                scored_df.filter(is_label_mature)
                .groupBy("split")
                .sum("proba")
                .collect()
            ),
        ],
    )

    ks_noise = _KS_CRITICAL_VALUE * math.sqrt(
        sum(1 / size for size in split_sizes.values())
    )
    reference, current, online = map(metrics_by_split.get, ("train", "test", "served"))
    return [
        *(
            DriftSignal(
                f"drift:{x}", thresholds.max_cdf_gap, ks_distances.get(x), ks_noise
            )
            for x in STATIONARY_FEATURES
        ),
        DriftSignal(
            "auc_drop", thresholds.max_auc_drop, *_auc_drop(reference, current)
        ),
        DriftSignal(
            "calibration_shift",
            thresholds.max_calibration_shift,
            *_shift(reference, current, score_sums),
        ),
        DriftSignal(
            "served_misranking",
            thresholds.max_served_misranking,
            *_auc_error_with_noise(online),
        ),
    ]


def _weekly_examples(
    examples: DataFrame, window: timedelta, **split_ends: datetime
) -> DataFrame:
    """Select the examples in the window before each end time, using its keyword as ``split``."""
    event_ts = F.col("event_ts")
    split_labels = (
        F.when(
            event_ts.between(timestamp_literal(end - window), timestamp_literal(end)),
            split,
        )
        for split, end in split_ends.items()
    )
    return examples.withColumn(
        "split", F.explode(F.array_compact(F.array(*split_labels)))
    )


def _ks_distances(examples: DataFrame, max_recency: timedelta) -> dict[str, float]:
    """Compute the KS distance of each stationary feature between the two weeks.

    A longer event log has larger recencies and fewer first-time events, so recencies that are
    missing or above ``max_recency`` are set to that cap to keep the weeks comparable.
    """
    max_seconds = max(max_recency.total_seconds(), 0.0)
    capped_cols = {
        name: F.when(F.col(name).between(0, max_seconds), F.col(name)).otherwise(
            max_seconds
        )
        for name in RECENCY_FEATURES.values()
    }
    drift_df = feature_drift(examples.withColumns(capped_cols), STATIONARY_FEATURES)
    return dict(drift_df.select("feature", "max_cdf_gap").collect())


def _auc_error_with_noise(metrics: Row | None) -> tuple[float, ...]:
    if not metrics or metrics.roc_auc is None:
        return ()
    variance = (1 / metrics.positives + 1 / (metrics.examples - metrics.positives)) / 12
    return 1 - metrics.roc_auc, _NOISE_Z_SCORE * math.sqrt(variance)


def _auc_drop(reference: Row | None, current: Row | None) -> tuple[float, ...]:
    if not (reference_error := _auc_error_with_noise(reference)) or not (
        current_error := _auc_error_with_noise(current)
    ):
        return ()
    return current_error[0] - reference_error[0], math.hypot(
        reference_error[1], current_error[1]
    )


def _shift(
    reference: Row | None, current: Row | None, score_sums: dict[str, float]
) -> tuple[float, ...]:
    """Return the calibration shift and its margin of error, or an empty tuple if undefined.

    A pseudocount of 0.5 is added to each week's purchases to avoid taking the log of zero.
    """
    if not reference or not current or not all(score_sums.values()):
        return ()
    reference_count = reference.positives + 0.5
    current_count = current.positives + 0.5
    log_ratio = math.log(current_count / score_sums[current.split]) - math.log(
        reference_count / score_sums[reference.split]
    )
    return abs(log_ratio), _NOISE_Z_SCORE * math.sqrt(
        1 / reference_count + 1 / current_count
    )
