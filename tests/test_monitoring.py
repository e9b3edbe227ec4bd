"""Tests for service metrics computed from the request log."""

import random

import numpy as np
import pytest
from pytest import approx

from cartcast import schemas
from cartcast.operators import monitoring
from cartcast.operators.drift import prediction_feedback
from cartcast.operators.quantiles import window_quantiles
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    collect_by_key,
    event_log,
    make_df,
    collect_rows,
)


def make_request_log_row(
    request_id, seconds, status=200, latency=None, probas=None, path="/predict_proba"
):
    return (
        request_id,
        at(seconds),
        path,
        "POST",
        status,
        latency,
        request_id,
        1,
        probas,
    )


@pytest.fixture
def log(spark):
    scored_row = make_request_log_row(
        1, 0, 200, 0.1, [0.1, 0.5, 0.9, 0.7, None], "/recommend"
    )
    ignored_rows = [
        make_request_log_row(3, 5, 422, 9.0),
        make_request_log_row(4, None),
        make_request_log_row(5, 5, None),
        make_request_log_row(6, 5, path="/healthz"),
    ]
    return make_df(
        spark,
        [
            scored_row,
            scored_row,
            make_request_log_row(2, 299.9, 503, 0.3),
            *ignored_rows,
        ],
        schemas.REQUEST_LOG_SCHEMA,
    )


def test_window_metrics_for_one_successful_and_one_failed_request(log):
    (metrics,) = (
        monitoring.window_metrics(monitoring.inference_calls(log)).toArrow().to_pylist()
    )
    assert metrics.pop("window_start") == at(0)
    assert metrics == approx(
        {
            "requests": 2,
            "errors": 1,
            "scores": 4,
            "positives": 3,
            "requests_per_sec": 2 / 300,
            "errors_per_sec": 1 / 300,
            "error_pct": 50,
            "positive_pct": 150,
            "positive_score_pct": 75,
            "mean_proba": 0.55,
            "last_proba": 0.7,
        }
    )


def test_score_histogram_upper_bounds_are_inclusive(log):
    counts = collect_by_key(monitoring.score_histogram(log), "le", "scores")
    assert [counts[bound] for bound in monitoring.SCORE_BOUNDS] == [
        0,
        1,
        1,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    ]


def test_trailing_window_includes_start_and_excludes_end(log):
    trailing_df = monitoring.trailing_metrics(monitoring.inference_calls(log))
    series = collect_by_key(
        trailing_df, "window_end", "requests", "latency_p95", "last_proba"
    )
    assert (min(series), max(series)) == (at(15), at(585))
    assert series[at(300)] == (2, approx(0.29), 0.7)
    assert series[at(315)] == (1, 0.3, None)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_sliding_quantiles_match_numpy(spark):
    rng = random.Random(5)
    rows = [
        (
            n,
            rng.choice([-2, 0, 0, 0, 1, 5]),
            rng.choice([0.0, 0.25, rng.lognormvariate(0, 3)]),
        )
        for n in range(400)
    ] + [(400, 20, 1.5)]
    quantiles = {"low": 0.0, "median": 0.5, "tail": 0.99, "high": 1.0}
    df = make_df(spark, rows, "id int, tick bigint, value double")
    result_df = window_quantiles(df, quantiles, ticks_per_window=3)

    expected = {}
    for last_tick in range(-5, 25):
        if window := [
            value for _, tick, value in rows if last_tick - 3 < tick <= last_tick
        ]:
            expected[last_tick] = approx(
                (len(window), *np.quantile(window, [*quantiles.values()]))
            )
    assert collect_by_key(result_df, "last_tick", "total", *quantiles) == expected


def test_feedback_counts_purchases_strictly_after_request_and_within_one_day(spark):
    purchase_delays = [
        (1, 0),
        (2, 0),
        (2, 5),
        (2, 6),
        (3, SECONDS_PER_DAY),
        (4, SECONDS_PER_DAY + 1),
    ]
    events_df = event_log(
        spark, [(user, 1, "transaction", seconds) for user, seconds in purchase_delays]
    )
    scores = {1: 0.0, 2: 0.3, 3: 0.30001, 4: 1.0}
    request_rows = [
        make_request_log_row(user, 0, probas=[score]) for user, score in scores.items()
    ]
    pending_label_row = make_request_log_row(5, 2, probas=[0.9])
    feedback_df = prediction_feedback(
        make_df(spark, [*request_rows, pending_label_row], schemas.REQUEST_LOG_SCHEMA),
        events_df,
    )
    assert sorted(collect_rows(feedback_df, "bucket", "purchases")) == [
        (0, 0),
        (3, 1),
        (4, 1),
        (10, 0),
    ]
