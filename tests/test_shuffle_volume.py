"""Tests that large jobs limit shuffle volume and still return correct results, on synthetic data."""

from collections import Counter
from itertools import permutations
from random import Random

from pyspark.sql import functions as F
from pytest import approx

from cartcast.operators import similarity
from cartcast.operators.entities import merge_state, snapshots
from cartcast.operators.examples import apply_late_events, labeled_examples
from cartcast.operators.history import with_history
from cartcast.operators.retrieval import recent_items
from cartcast.operators.skew import MIN_SLICE_ROWS_SETTING, Lookup, with_lookups
from cartcast.operators.tastes import TasteModel, TasteSettings
from cartcast.schemas import COUNT_FEATURES
from cartcast.scratch import materialize
from cartcast.sources.producer import PRODUCED_MESSAGES_SCHEMA, filter_unsent_events
from tests.builders import (
    SECONDS_PER_DAY,
    at,
    collect_by_key,
    event_log,
    make_df,
    collect_rows,
)
from tests.costs import measure_cost

# User 0 is a crawler (a hot key) with 20% of the events. Every user-item pair is unique.
CRAWLER_EVENTS = [(n % 400 if n % 5 else 0, n, "view", n) for n in range(2_000)]


def test_skewed_user_does_not_add_full_shuffle(spark, configure):
    configure(MIN_SLICE_ROWS_SETTING, 100)
    events = materialize(event_log(spark, CRAWLER_EVENTS))
    with measure_cost(spark) as cost:
        counts = collect_by_key(
            with_history(events), "item_id", *COUNT_FEATURES.values()
        )
    assert counts == {n: (n // 400 if n % 5 else n // 5, 0, 0) for n in range(2_000)}
    assert 2.1 < cost.rows_shuffled / len(CRAWLER_EVENTS) < 2.3


def test_recent_items_shuffles_each_event_once(spark, configure):
    configure(MIN_SLICE_ROWS_SETTING, 100)
    events = materialize(event_log(spark, CRAWLER_EVENTS))
    with measure_cost(spark) as cost:
        items_by_user = collect_by_key(recent_items(events), "user_id", "recent_items")
    users = {user for user, *_ in CRAWLER_EVENTS}
    assert items_by_user == {
        user: [e[1] for e in CRAWLER_EVENTS[::-1] if e[0] == user][:50]
        for user in users
    }
    assert cost.rows_shuffled < 1.1 * len(CRAWLER_EVENTS)


def test_very_late_event_does_not_shuffle_all_examples(spark):
    log = event_log(spark, [(n, n, "view", n) for n in range(3_000)])
    examples = materialize(labeled_examples(log))
    recent_events = [(n, n, "view", 30 * SECONDS_PER_DAY + n) for n in range(300)]
    late_df = event_log(
        spark,
        [(7, 9, "view", -SECONDS_PER_DAY), (11, 11, "transaction", 60), *recent_events],
    )
    with measure_cost(spark) as cost:
        corrected_df = apply_late_events(examples, late_df, 24)
        actual = collect_by_key(
            corrected_df, "user_id", "label", *COUNT_FEATURES.values()
        )
    assert actual == {7: (0, 1, 0, 0), 9: (0, 0, 1, 0), 11: (1, 0, 0, 0)}
    assert cost.rows_shuffled < 1_000


def test_selective_lookup_filters_table_before_shuffle(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(MIN_SLICE_ROWS_SETTING, 100)
    lookup_df = spark.range(20_000).selectExpr("id AS user_id", "-id AS state")
    user_ids = [None, -5, 3, 3, *range(0, 20_000, 40)]
    requests = make_df(
        spark, list(enumerate(user_ids)), "request_id bigint, user_id int"
    )
    with measure_cost(spark) as cost:
        joined_df = with_lookups(
            requests, Lookup(lookup_df, ("user_id",)), selective=True
        )
        actual = collect_by_key(joined_df, "request_id", "state")
    assert actual == {n: -user if n > 1 else None for n, user in enumerate(user_ids)}
    assert cost.rows_shuffled < 2_000


def test_personalized_recommendations_are_exact_without_shuffling_output(spark):
    shares = {item: (40 - item // 2) / 1_000 for item in range(40)}
    interests = [(user, user % 40, user % 3 / 8 + 1 / 16, 1) for user in range(200)]
    model = TasteModel(
        make_df(
            spark,
            interests,
            "user_id bigint, item_id bigint, interest double, taste bigint",
        ),
        make_df(
            spark,
            [(1, *x) for x in shares.items()],
            "taste long, item_id long, share double",
        ),
        TasteSettings(),
    )
    with measure_cost(spark) as cost:
        actual = sorted(collect_rows(model.recommend()))
    expected = []
    for user, seen_item, interest, _ in interests:
        scores = {
            item: (item == seen_item) * interest + 10 * share
            for item, share in shares.items()
        }
        top_items = enumerate(
            sorted(scores, key=scores.get, reverse=True)[:20], start=1
        )
        expected += [
            (user, rank, item, approx(scores[item] / (interest + 10)))
            for rank, item in top_items
        ]
    assert actual == expected
    assert cost.rows_shuffled < len(actual) / 2


def test_filter_unsent_events_shuffles_only_new_events_once(spark, configure):
    def filter_and_measure(events, sent_df):
        candidates_df = events.selectExpr(
            "'log' AS producer", "id * 100 AS producer_seq", "msg_key"
        )
        with measure_cost(spark) as cost:
            unsent_df = materialize(filter_unsent_events(candidates_df, sent_df))
        return unsent_df, cost.rows_shuffled

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    events = spark.range(5_000).withColumn("msg_key", F.col("id").cast("string"))
    sent_df, rows_shuffled = filter_and_measure(
        events, make_df(spark, [], PRODUCED_MESSAGES_SCHEMA)
    )
    assert sent_df.count() == 5_000 and rows_shuffled < 5_100
    rerun_df, rows_shuffled = filter_and_measure(events, sent_df)
    assert rerun_df.isEmpty() and rows_shuffled < 100
    new_events = make_df(
        spark, [(7, "x"), (7, "x"), (5_000, "y"), (9_000, "z")], "id long, key string"
    )
    added_df, rows_shuffled = filter_and_measure(events.union(new_events), sent_df)
    assert (
        sorted(collect_rows(added_df, "msg_key")) == [("x",), ("y",), ("z",)]
        and rows_shuffled < 3_000
    )


def test_cooccurrence_counting_bounds_task_size(spark, configure, monkeypatch):
    configure(MIN_SLICE_ROWS_SETTING, 20)
    configure("spark.sql.shuffle.partitions", 6)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(similarity, "_COOCCURRENCES_PER_TASK", 5_000)
    # Item 2**40 is a hot key that appears in every list.
    item_lists = [
        [2**40, *Random(user).sample(range(-100, 100), 11)] for user in range(300)
    ]
    recent_df = make_df(
        spark,
        list(enumerate([*item_lists, [5]])),
        "user_id long, recent_items array<long>",
    )
    with measure_cost(spark) as cost:
        actual = sorted(collect_rows(similarity.cooccurring_items(recent_df, limit=3)))
    pair_counts = Counter(
        pair for items in item_lists for pair in permutations(items, 2)
    )
    ranks, expected = Counter(), []
    for item, neighbour in sorted(
        pair_counts, key=lambda pair: (pair[0], -pair_counts[pair], pair[1])
    ):
        ranks[item] += 1
        expected.append((item, ranks[item], neighbour, pair_counts[item, neighbour]))
    assert actual == [row for row in expected if row[1] <= 3]
    assert cost.rows_shuffled < 5_000 and cost.most_rows_to_a_task < 1_000


def test_merge_state_keeps_partition_size_bounded_as_state_grows(spark, monkeypatch):
    def measure_max_partition_size(num_events):
        columns = (
            "id AS user_id",
            "id AS item_id",
            "timestamp_seconds(id) AS event_ts",
        )
        merged_df = merge_state(
            snapshots(spark.range(num_events).selectExpr(*columns)), live_df
        )
        rows = collect_rows(merged_df.select(F.spark_partition_id(), "event_count"))
        assert Counter(event_count for _, event_count in rows) == {
            1: 3 * num_events - 1,
            3: 1,
        }
        return max(Counter(partition_id for partition_id, _ in rows).values())

    monkeypatch.setattr("cartcast.operators.skew._GROUPED_BYTES_PER_TASK", 6_000)
    schema = "entity_key string, event_count bigint, max_event_ts timestamp"
    live_df = make_df(spark, [("user:1", 2, at(0))], schema)
    assert measure_max_partition_size(4_000) < 1.2 * measure_max_partition_size(1_000)
