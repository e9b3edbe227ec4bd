"""Tests for classification, ranking and drift metrics."""

import numpy as np
import pytest
from pytest import approx

from cartcast import schemas
from cartcast.errors import InputError
from cartcast.operators import backtest
from cartcast.operators.calibration import calibrate
from cartcast.operators.drift import (
    feature_drift,
    missing_history_impact,
    weekly_model_quality,
)
from cartcast.operators.messages import validate_messages
from cartcast.operators.profiling import message_lateness
from cartcast.queries.model_quality import calibrate_scores
from cartcast.schemas import FEATURES
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    collect_by_key,
    event_log,
    make_df,
    payload,
    collect_rows,
    make_stump,
    make_tree_model,
)

EXAMPLES_SCHEMA = "split string, label int, " + ", ".join(
    f"{name} double" for name in FEATURES
)


def test_ranking_metrics_for_short_list(spark):
    rows = [(1, rank, hit, 4) for rank, hit in [(3, True), (1, True), (2, False)]]
    ranked_df = make_df(
        spark, rows, "user_id bigint, item_rank int, hit boolean, truth_size bigint"
    )
    metric_cols = ("precision_at_k", "recall_at_k", "hit_rate_at_k", "ap_at_k")
    assert collect_by_key(
        backtest.per_list_metrics(ranked_df, ["user_id"], [5, 2, 5]), "k", *metric_cols
    ) == {
        2: (0.5, 0.25, 1, 0.5),
        5: approx((0.4, 0.5, 1, 5 / 12)),
    }


@pytest.mark.parametrize(
    "events, complaint",
    [
        ([(1, 1, "transaction", 0)], "no view or cart add"),
        ([(1, 1, "view", 0), (1, 1, "transaction", 0)], "no event before"),
        (
            [(1, 1, "transaction", 0), (1, 1, "view", 9), (1, 1, "transaction", 10)],
            "no purchase",
        ),
    ],
)
def test_backtest_requires_examples_history_and_purchases(spark, events, complaint):
    events_df = event_log(spark, events)
    with pytest.raises(InputError, match=complaint):
        backtest.check_period(events_df, backtest.last_period(events_df))


def test_rolling_backtest_skips_weeks_without_history_or_purchases(spark):
    purchases = [
        (1, 5, "transaction", 3 * SECONDS_PER_DAY),
        (2, 5, "transaction", 23 * SECONDS_PER_DAY),
    ]
    events_df = event_log(
        spark,
        [
            *purchases,
            (3, 5, "view", 30 * SECONDS_PER_DAY),
            (3, 6, "transaction", 30 * SECONDS_PER_DAY),
        ],
    )
    rolling_backtest = backtest.Backtest.prepare(
        events_df, backtest.rolling_periods(events_df), top_k=5
    )
    rankings_df = rolling_backtest.rankings(
        make_tree_model([[{"leaf_value": 0.0}]]), top_k=5
    )
    assert collect_rows(
        rankings_df, "as_of", "user_id", "is_cold", "item_id", "hit"
    ) == [(at(23 * SECONDS_PER_DAY), 2, True, 5, True)]


def test_calibration_is_null_for_separable_labels(spark):
    examples_df = make_df(
        spark,
        [("val", 0, 0), ("val", 0, 1), ("val", 1, 1), ("test", 1, 0)],
        EXAMPLES_SCHEMA,
    )
    result_df = calibrate(
        examples_df, [make_tree_model([make_stump("is_addtocart", 1.0, 0.0, 1.0)])]
    )
    assert collect_rows(result_df) == [
        ("baseline", None, None, None, approx(np.log(2)), None)
    ]


def test_feature_drift_groups_ties_and_skips_empty_split(spark):
    values_by_split = {"train": [-1, 1, 1, 3], "val": [1, 1, 3, 3, 3, 3, 3, 3]}
    rows = [
        (split, 0, 0, *[value] * 6)
        for split, values in values_by_split.items()
        for value in values
    ]
    drift_df = feature_drift(make_df(spark, rows, EXAMPLES_SCHEMA))
    actual = collect_by_key(
        drift_df, "feature", "split", "train_mean", "split_mean", "max_cdf_gap"
    )
    assert actual.pop("is_addtocart") == ("val", 0, 0, 0)
    assert list(actual.values()) == [("val", 1, 2.5, 0.5)] * 6


def test_missing_history_lowers_auc_only_for_features_the_model_uses(spark):
    rows = [("test", label, 0, 5 * label, 9, 0, 1, 1, 1) for label in (0, 1)]
    user_history_model = make_tree_model(
        [make_stump("user_event_count_prev", 1.0, 0, 1)]
    )
    impact_df = missing_history_impact(
        make_df(spark, rows, EXAMPLES_SCHEMA), [user_history_model]
    )
    assert collect_by_key(impact_df, "missing", "roc_auc") == {
        "none": 1,
        "item": 1,
        "user": 0.5,
        "both": 0.5,
    }


def test_lateness_counts_offset_gaps_rejected_and_late_messages(spark):
    payloads_by_offset = {
        3: payload(seconds=0),
        4: payload(seconds=5),
        7: b"{",
        8: payload(seconds=-9 * SECONDS_PER_DAY),
    }
    rows = [
        (offset, 0, at(0), None, value) for offset, value in payloads_by_offset.items()
    ]
    messages_df = make_df(spark, rows, schemas.MESSAGES_SCHEMA)
    ((_, *counts, max_delay),) = collect_rows(
        message_lateness(validate_messages(messages_df))
    )
    assert (counts[:4], set(counts[4:]), max_delay) == (
        [4, 2, 1, 1],
        {1},
        9 * SECONDS_PER_DAY,
    )


def test_predictions_are_evaluated_by_model_and_week_after_label_window_closes(spark):
    purchases = [
        (1, 1, "transaction", SECONDS_PER_DAY),
        (2, 1, "transaction", 0),
        (3, 1, "transaction", SECONDS_PER_DAY + 1),
    ]
    predictions = [
        *[(1, at(0), "m", 1, 1, 0.5, None)] * 2,
        (2, at(0), "m", 2, 1, 0.5, 0.6),
        (3, at(0), "m", 3, 1, 0.2, 0.2),
        (4, at(0), "m", None, 1, 0.9, None),
        (5, at(-1), "M", 2, 1, 0.5, None),
        (6, at(7 * SECONDS_PER_DAY), "m", 1, 1, 0.5, None),
        (7, at(7 * SECONDS_PER_DAY + 1), "m", 1, 1, 0.5, None),
        (8, at(14 * SECONDS_PER_DAY), "m", 1, 1, 0.5, None),
    ]
    events_df = event_log(spark, [*purchases, (9, 9, "view", 8 * SECONDS_PER_DAY)])
    weekly_rows = collect_rows(
        weekly_model_quality(
            make_df(spark, predictions, schemas.PREDICTION_LOG_SCHEMA), events_df
        )
    )
    assert {
        (model_name, (week_start - at(0).date()).days): metrics
        for model_name, week_start, *metrics in weekly_rows
    } == {
        ("m", 0): approx([0, 3, 1, 2, 1, 0.4, 0.75, 0.5, -np.log(0.5 * 0.5 * 0.8) / 3]),
        ("M", -7): approx([0, 1, 1, 1, 1, 0.5, None, 1, np.log(2)]),
        ("m", 7): approx([1, 1, 0, 1, 0, 0.5, None, None, np.log(2)]),
        ("m", 14): [1, 0, 0, 0, 0, None, None, None, None],
    }
