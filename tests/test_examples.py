"""Tests for history features, labels, splits, negative downsampling and backfills."""

import math
from collections import Counter

import pytest
from cartcast.operators.examples import (
    labeled_examples,
    split_summary,
    downsample_negatives,
)
from cartcast.operators.history import with_history, with_history_as_of
from cartcast.schemas import HISTORY_FEATURES
from tests.builders import (
    SECONDS_PER_DAY,
    SAMPLE_EVENTS,
    at,
    collect_by_key,
    event_log,
    make_df,
    random_events,
    collect_rows,
)


def reference_features(history, user, item, as_of):
    entity_times = [
        [t for u, _, _, t in history if u == user],
        [t for _, i, _, t in history if i == item],
        [t for u, i, _, t in history if (u, i) == (user, item)],
    ]
    return (
        *map(len, entity_times),
        *(as_of - max(times) if times else -1 for times in entity_times),
    )


def test_labels_and_features_for_sample_events(spark):
    examples_df = labeled_examples(event_log(spark, SAMPLE_EVENTS))
    assert collect_by_key(
        examples_df, "event_seq", "label", "is_addtocart", *HISTORY_FEATURES
    ) == {
        1: (1, 0, 0, 0, 0, -1, -1, -1),  # purchased exactly 24 hours later
        2: (1, 1, 1, 1, 1, 60.5, 60.5, 60.5),
        3: (0, 0, 0, 2, 0, -1, 59.5, -1),  # purchased one second after the label window
        7: (
            0,
            0,
            0,
            0,
            0,
            -1,
            -1,
            -1,
        ),  # a purchase with the same timestamp masks the next one
        10: (
            0,
            0,
            4,
            1,
            1,
            13_600,
            99_820,
            99_820,
        ),  # other event types count as history
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_history_matches_brute_force_with_skewed_keys_and_duplicates(spark):
    events = random_events(200, seed=2) + [(1, 1, "view", 9 * SECONDS_PER_DAY)] * 100
    ordered = sorted(enumerate(events, start=1), key=lambda pair: (pair[1][3], pair[0]))
    timeline = [event for _, event in ordered]
    expected = {}
    for position, (seq, (user, item, _, ts)) in enumerate(ordered):
        purchase_times = [
            t
            for *fields, t in timeline[position:]
            if fields == [user, item, "transaction"]
        ]
        features = reference_features(timeline[:position], user, item, ts)
        expected[seq] = (*features, at(min(purchase_times, default=None)))
    result_df = with_history(event_log(spark, events))
    assert (
        collect_by_key(result_df, "event_seq", *HISTORY_FEATURES, "next_purchase_ts")
        == expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_as_of_lookup_uses_only_strictly_earlier_events(spark):
    events = random_events(200, seed=3)
    requests = [(user, item, ts) for user, item, _, ts in events[:60]] + [
        (99, 99, SECONDS_PER_DAY)
    ]
    requests_df = make_df(
        spark,
        [(n, user, item, at(ts)) for n, (user, item, ts) in enumerate(requests)],
        "request_id bigint, user_id bigint, item_id bigint, as_of timestamp",
    )
    result_df = with_history_as_of(requests_df, event_log(spark, events))
    assert collect_by_key(result_df, "request_id", *HISTORY_FEATURES) == {
        n: reference_features(
            [event for event in events if event[3] < ts], user, item, ts
        )
        for n, (user, item, ts) in enumerate(requests)
    }


def test_split_boundaries_are_relative_to_latest_example(spark):
    times = [
        16 * SECONDS_PER_DAY - 1e-6,
        16 * SECONDS_PER_DAY,
        23 * SECONDS_PER_DAY - 1e-6,
        23 * SECONDS_PER_DAY,
        30 * SECONDS_PER_DAY,
    ]
    events = [(1, 1, "view", ts) for ts in times] + [
        (1, 1, "transaction", 99 * SECONDS_PER_DAY)
    ]
    splits = collect_by_key(
        labeled_examples(event_log(spark, events)), "event_seq", "split"
    )
    assert splits == {1: "train", 2: "val", 3: "val", 4: "test", 5: "test"}


def train_rows(spark, positives, negatives, num_partitions=2):
    return spark.range(
        0, positives + negatives, numPartitions=num_partitions
    ).selectExpr(
        "id AS event_seq", f"int(id < {positives}) AS label", "'train' AS split"
    )


@pytest.mark.parametrize(
    "positives, negatives, kept, weight",
    [(2, 50, 20, 10), (2, 5, 5, 2.5), (4, 1, 1, 1), (0, 50, 50, 50)],
)
def test_downsampling_keeps_exact_row_count(spark, positives, negatives, kept, weight):
    train_df = train_rows(spark, positives, negatives)
    label_counts = Counter(
        label for (label,) in collect_rows(downsample_negatives(train_df), "label")
    )
    assert (label_counts[1], label_counts[0]) == (positives, kept)
    summary = collect_rows(split_summary(train_df), "kept_rows", "class_weight")
    assert summary == [(positives + kept, weight)]


def test_downsampling_is_uniform_and_independent_of_partitioning(spark):
    def sample_negative_ids(num_partitions):
        sampled_df = downsample_negatives(
            train_rows(spark, 1_000, 50_000, num_partitions)
        )
        return {
            seq for (seq,) in collect_rows(sampled_df.filter("label = 0"), "event_seq")
        }

    sampled_ids = sample_negative_ids(1)
    assert len(sampled_ids) == 10_000 and sampled_ids == sample_negative_ids(5)
    for histogram in Counter(seq % 50 for seq in sampled_ids), Counter(
        seq // 1_000 for seq in sampled_ids
    ):
        assert all(
            abs(count - 200) < 2 * math.sqrt(1_000) for count in histogram.values()
        )
