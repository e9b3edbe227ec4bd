"""Tests that default thresholds trigger retraining only on model decay. Traffic is synthetic."""

import random

import pytest

from cartcast import schemas
from cartcast.operators.decay import compute_decay_signals
from cartcast.sources.models import save_model
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    event_log,
    make_df,
    make_stump,
    make_tree_model,
)

# As with a real model, the scores are much higher than the observed purchase rates.
ADD_TO_CART_MODEL = make_tree_model([make_stump("is_addtocart", 1.0, -0.5, 2.0)])


def generate_traffic(days, per_day=300, cart_share=0.2, view_rate=0.02, cart_rate=0.4):
    """Generate uniformly random events that convert a minute later at their event type's rate."""
    rng, events = random.Random(days.start), []
    for _ in range(len(days) * per_day):
        pair = (rng.randrange(400), rng.randrange(300))
        day = rng.uniform(days.start, days.stop)
        event_type, rate = (
            ("addtocart", cart_rate)
            if rng.random() < cart_share
            else ("view", view_rate)
        )
        events.append((*pair, event_type, day * SECONDS_PER_DAY))
        if rng.random() < rate:
            events.append((*pair, "transaction", day * SECONDS_PER_DAY + 60))
    return events


def make_event_and_request_logs(spark, served_cart_score=0.9, **last_week_overrides):
    """Build a 60-day event log and a request log for the ten days before its last week."""
    baseline_events = generate_traffic(range(53))
    requests = [
        (n, at(ts), "/predict_proba", "POST", 200, 0.1, user, item, [score])
        for n, (user, item, event_type, ts) in enumerate(baseline_events)
        if (score := {"view": 0.4, "addtocart": served_cart_score}.get(event_type))
        and ts > 43 * SECONDS_PER_DAY
    ]
    events_df = event_log(
        spark, baseline_events + generate_traffic(range(53, 60), **last_week_overrides)
    )
    return events_df, make_df(spark, requests, schemas.REQUEST_LOG_SCHEMA)


@pytest.mark.parametrize(
    "change, expected",
    [
        ({}, set()),
        ({"cart_share": 0.6}, {"drift:is_addtocart", "auc_drop"}),
        (
            {"per_day": 1_200},
            {f"drift:{schemas.RECENCY_FEATURES[x]}" for x in ("user", "item")},
        ),
        ({"view_rate": 0.1, "cart_rate": 0.08}, {"auc_drop"}),
        ({"view_rate": 0.002, "cart_rate": 0.1}, {"calibration_shift"}),
        ({"served_cart_score": 0.4}, {"served_misranking"}),
    ],
)
def test_triggers_only_expected_decay_signals(spark, change, expected):
    signals = compute_decay_signals(
        *make_event_and_request_logs(spark, **change),
        ADD_TO_CART_MODEL,
        tested_until=at(20 * SECONDS_PER_DAY),
    )
    assert all(signal.value is not None for signal in signals)
    assert {signal.signal for signal in signals if signal.triggered} == expected
