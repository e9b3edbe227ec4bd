"""Tests for exactly-once publishing, including crash recovery and concurrent producers."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cartcast import schemas
from cartcast.plans.event_log import publish, publish_log
from cartcast.sources import files, producer
from cartcast.sources.store import Store
from cartcast.sources.topics import FileTopic, KafkaTopic
from cartcast.streaming.events import start_event_ingestion
from cartcast.streaming.runner import await_all
from tests.builders import (
    make_arrow_table,
    at,
    collect_by_key,
    write_input_file,
    event_log,
    make_df,
    payload,
    collect_rows,
)


def make_view_events(items):
    """Build one view event per item, skewed so that user 0 gets every even item ID."""
    return [(item % 2 and item, item, "view", 0) for item in items]


@pytest.fixture
def topic(tmp_path):
    existing_messages = [
        (2, 3, at(0), None, b"{broken"),
        (40, 7, at(10**10), None, payload(item=999)),
    ]
    write_input_file(
        tmp_path / "topic", make_arrow_table(existing_messages, schemas.MESSAGES_SCHEMA)
    )
    return FileTopic(str(tmp_path / "topic"))


@pytest.fixture
def offer(spark, topic, tmp_path):
    def publish_events(events, name="log"):
        events_df = event_log(spark, events)
        return publish_log(events_df, topic, tmp_path / name, at(0), name).notes["sent"]

    return publish_events


def collect_new_items(spark, topic):
    """Check partitioning, offsets and ordering of new messages; count them by (producer, item)."""
    messages_pdf = (
        topic.messages(spark).where("producer IS NOT NULL").toArrow().to_pandas()
    )
    assert (messages_pdf.groupby("msg_key").msg_partition.nunique() == 1).all()
    for partition, partition_pdf in messages_pdf.sort_values("msg_offset").groupby(
        "msg_partition"
    ):
        start_offset = {3: 3, 7: 41}[partition]
        assert list(partition_pdf.msg_offset) == list(
            range(start_offset, start_offset + len(partition_pdf))
        )
        assert (
            partition_pdf.received_ts.is_monotonic_increasing
            and partition_pdf.received_ts.min() > at(10**10)
        )
        assert partition_pdf.groupby(
            ["producer", "received_ts"]
        ).producer_seq.is_monotonic_increasing.all()
    items = (json.loads(value)["item_id"] for value in messages_pdf.msg_value)
    return Counter(zip(messages_pdf.producer, items))


def test_logs_with_overlapping_sequence_numbers_are_delivered_exactly_once(
    spark, topic, offer, tmp_path
):
    original_segment = (tmp_path / "topic/0.parquet").read_bytes()
    await_all(start_event_ingestion(spark, topic, str(tmp_path / "landed")))
    logs = {
        "one": make_view_events(range(30)),
        "two": make_view_events([5, 5, *range(20, 60)]),
    }
    assert [offer(logs[name], name) for name in 2 * list(logs)] == [30, 42, 0, 0]

    expected = Counter(
        (name, event[1]) for name, events in logs.items() for event in events
    )
    assert collect_new_items(spark, topic) == expected
    assert (tmp_path / "topic/0.parquet").read_bytes() == original_segment
    await_all(start_event_ingestion(spark, topic, str(tmp_path / "landed")))
    ingested = collect_rows(
        Store.open(spark, tmp_path / "landed").read("events"), "item_id"
    )
    assert sorted(ingested) == sorted(
        [(999,), *((item,) for _, item in expected.elements())]
    )


def test_appended_or_renumbered_log_publishes_each_new_event_once(spark, topic, offer):
    assert [
        offer(make_view_events(items)) for items in ([], [0, 1], [0, 1, 2], [3, 4])
    ] == [0, 2, 1, 2]
    assert collect_new_items(spark, topic) == Counter(
        ("log", item) for item in range(5)
    )


def test_recovers_from_crash_during_file_move_without_offset_gaps(
    spark, topic, offer, tmp_path, monkeypatch, as_on_a_cluster
):
    def fail_on_fourth_move(*args):
        if next(call_counter) == 3:
            raise RuntimeError("made-up crash")
        move_files(*args)

    call_counter = iter(range(100))
    move_files = files.move_files
    monkeypatch.setattr(producer, "SEGMENT_MESSAGES", 7)
    monkeypatch.setattr(files, "move_files", fail_on_fourth_move)
    with pytest.raises(RuntimeError, match="made-up crash"):
        offer(make_view_events(range(90)))
    assert 0 < collect_new_items(spark, topic).total() <= 21
    assert offer(make_view_events(range(95))) == 5
    assert collect_new_items(spark, topic) == Counter(
        ("log", item) for item in range(95)
    )
    assert (
        max(len(pq.read_table(file)) for file in tmp_path.glob("topic/*.parquet")) == 7
    )


def test_producer_retries_after_commit_conflict(spark, topic, offer, monkeypatch):
    def commit_after_concurrent_publish(store, *changes, **notes):
        monkeypatch.undo()
        assert offer(make_view_events(range(6)), "rival") == 6
        return store.commit(*changes, **notes)

    monkeypatch.setattr(Store, "commit", commit_after_concurrent_publish)
    assert offer(make_view_events(range(6))) == 6
    assert collect_new_items(spark, topic) == Counter(
        (name, item) for name in ("log", "rival") for item in range(6)
    )


def test_partition_assignment_is_stable_across_writes_to_new_topic(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "new"), new_partitions=5)
    for users in [7], [7, *range(40)]:
        events_df = event_log(spark, [(user, 1, "view", 0) for user in users])
        publish_log(events_df, topic, tmp_path / "rejects", at(0))
    assignments = set(collect_rows(topic.messages(spark), "msg_key", "msg_partition"))
    assert len(assignments) == 40 and {
        partition for _, partition in assignments
    } == set(range(5))


def test_kafka_publish_deduplicates_and_rejects_missing_producer_seq(
    spark, tmp_path, monkeypatch
):
    schema = """key string, value string, headers array<struct<key string, value binary>>,
                offset long, partition int, timestamp timestamp"""
    sent_records = []
    topic = KafkaTopic("broker:9092", "events")
    monkeypatch.setattr(
        KafkaTopic,
        "send",
        lambda _, records: sent_records.extend(collect_rows(records)),
    )
    monkeypatch.setattr(
        KafkaTopic, "records", lambda *_, **__: make_df(spark, sent_records, schema)
    )
    events_df = event_log(spark, make_view_events(range(4)))
    duplicated_df = events_df.union(events_df).selectExpr(
        "*", "'a' producer", "nullif(event_seq, 4) producer_seq"
    )
    runs = [publish(duplicated_df, topic, tmp_path, at(0)) for _ in range(2)]
    assert [run.notes["sent"] for run in runs] == [3, 0]
    assert collect_by_key(topic.messages(spark), "producer_seq", "msg_key") == {
        1: "0",
        2: "1",
        3: "0",
    }
    assert collect_rows(runs[0].read("rejected"), "event_seq", "error") == 2 * [
        (4, "no_origin")
    ]
