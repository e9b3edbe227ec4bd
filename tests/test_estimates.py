"""Tests that sketch-based estimates stay within their error bounds."""

import math

import pytest

from cartcast.operators import profiling
from cartcast.queries import event_log, examples, streams
from cartcast.schemas import ENTITY_KEYS
from tests import builders
from tests.builders import collect_rows
from tests.comparison import evaluate


@pytest.fixture(scope="module")
def events(medium_data):
    return evaluate("usable_events", medium_data).to_pandas()


def is_within_rank_error(estimate, values, quantile, error):
    values, count = sorted(values), len(values)
    low = math.floor((quantile - error) * count)
    high = math.ceil((quantile + error) * count) + 1
    return values[max(low, 1) - 1] <= estimate <= values[min(high, count) - 1]


def test_distinct_counts(spark, medium_data, events):
    days = events.event_ts.dt.date
    estimates = collect_rows(event_log.approx_entity_counts(spark, medium_data))
    assert len(estimates) == 3 * days.nunique()
    for day, kind, count, active, total in estimates:
        ids = events[list(ENTITY_KEYS[kind])]
        assert count == (days == day).sum()
        exact = [
            len(ids[mask].drop_duplicates()) for mask in (days == day, days <= day)
        ]
        assert [active, total] == pytest.approx(exact, rel=0.05, abs=2)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    num_events = 400_000
    user_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END AS user_id"
    events_df = spark.range(0, num_events, numPartitions=6).selectExpr(
        user_expr, "least(id, 300000) AS item_id"
    )
    estimates = {
        (kind, entity): count
        for kind, entity, count in collect_rows(profiling.find_hot_keys(events_df))
    }
    exact = {("user", -1): 2_000, ("item", 300_000): 100_000}
    assert estimates == pytest.approx(exact, abs=num_events / 1000)


def test_empty_input_has_no_hot_keys(spark):
    assert collect_rows(profiling.find_hot_keys(builders.event_log(spark, []))) == []


def test_feature_quantiles(spark, medium_data):
    exact = evaluate("labeled_examples", medium_data).to_pandas()
    estimates = collect_rows(examples.approx_feature_quantiles(spark, medium_data))
    assert len(estimates) == 3 * 6 * 7
    for split, feature, percentile, count, estimate in estimates:
        values = exact[exact.split == split][feature]
        assert count == len(values) and is_within_rank_error(
            estimate, values, percentile / 100, 0.002
        )


def test_streaming_latency_percentiles(spark, medium_data):
    calls = (
        evaluate("inference_calls", medium_data)
        .to_pandas()
        .dropna(subset="latency_sec")
    )
    windows = collect_rows(streams.stream_latency_percentiles(spark, medium_data))
    assert len(windows) == calls.window_start.nunique()
    for start, count, *estimates in windows:
        values = calls[calls.window_start == start.replace(tzinfo=None)].latency_sec
        assert count == len(values)
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert is_within_rank_error(estimate, values, quantile, 0.005)
