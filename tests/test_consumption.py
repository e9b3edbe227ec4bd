"""Tests for topic consumption: bounded batches, arrival order and constant per-batch cost."""

import json
import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartcast import schemas
from cartcast.functions.arrival import ARRIVAL_POSITION_COLUMNS, arrived_between
from cartcast.functions.times import to_micros
from cartcast.schemas import ARRIVAL_ORDER
from cartcast.sources.store import MAX_PENDING_FOLDERS, Store
from cartcast.sources.topics import BATCH_BYTES_SETTING, FileTopic, KafkaTopic
from cartcast.streaming.live_state import read_live_state, start_live_state
from cartcast.streaming.retention import RETENTION_SETTING
from cartcast.streaming.runner import await_all, consume_topic
from tests.builders import (
    SECONDS_PER_DAY,
    make_arrow_table,
    at,
    collect_by_key,
    write_input_file,
    make_df,
    payload,
    collect_rows,
)

# (timestamp, partition, offset), in arrival order.
ARRIVALS = sorted((at(n // 20), n % 3, n // 3) for n in range(48))


def send(topic_dir, arrivals, age=0):
    rows = [
        (offset, partition, received_at) for received_at, partition, offset in arrivals
    ]
    mtime = time.time() // SECONDS_PER_DAY * SECONDS_PER_DAY - age
    os.utime(
        write_input_file(topic_dir, make_arrow_table(rows, schemas.MESSAGES_SCHEMA)),
        (mtime, mtime),
    )


def consume_backlog(spark, base_dir, batches, most=1_000, in_order=True, crash_at=None):
    """Consume the topic under ``base_dir``, appending each batch's positions to ``batches``."""

    def record_batch(batch_df, store):
        if len(batches) == crash_at:
            raise RuntimeError("made-up crash")
        batches.append(sorted(collect_rows(batch_df, *ARRIVAL_ORDER)))
        return []

    topic = FileTopic(str(base_dir / "a topic"), messages_per_batch=most)
    await_all(
        consume_topic(
            spark, topic, str(base_dir / "output"), record_batch, in_order=in_order
        )
    )
    return Store.open(spark, base_dir / "output")


@pytest.mark.parametrize(
    "ages",
    [
        [0, 0, 0, 0],
        [0, 10 * SECONDS_PER_DAY, 400 * SECONDS_PER_DAY, 20 * SECONDS_PER_DAY],
    ],
)
def test_order_does_not_depend_on_file_mtimes(spark, tmp_path, configure, ages):
    configure(BATCH_BYTES_SETTING, 1)
    shuffled = random.Random(1).sample(ARRIVALS, len(ARRIVALS))
    for i, age in enumerate(ages):
        send(tmp_path / "a topic", shuffled[i :: len(ages)], age)
    send(tmp_path / "a topic", [])
    store = consume_backlog(spark, tmp_path, batches := [], most=20)
    assert sum(batches, []) == ARRIVALS and max(map(len, batches)) == 20
    assert (store.notes["batch_id"], store.notes["held"]) == (4, [])


def test_late_files_with_older_mtimes_are_read_in_order(spark, tmp_path, configure):
    configure(BATCH_BYTES_SETTING, 1)
    send(tmp_path / "a topic", ARRIVALS[:10])
    consume_backlog(spark, tmp_path, batches := [])
    send(tmp_path / "a topic", ARRIVALS[11::2], age=40 * SECONDS_PER_DAY)
    send(tmp_path / "a topic", ARRIVALS[10::2], age=30 * SECONDS_PER_DAY)
    consume_backlog(spark, tmp_path, batches)
    assert sum(batches, []) == ARRIVALS


def test_messages_with_equal_timestamps_do_not_stall_or_get_buffered_twice(
    spark, tmp_path, configure
):
    configure(BATCH_BYTES_SETTING, 1)
    arrivals = [
        (at(0), partition, offset) for partition in range(2) for offset in range(30)
    ]
    for age, chunk in enumerate([4, 5, 2, 3, 0, 1]):
        send(tmp_path / "a topic", arrivals[10 * chunk : 10 * chunk + 10], age)
    consume_backlog(spark, tmp_path, batches := [])
    assert batches == [arrivals[:20], arrivals[20:40], arrivals[40:]]
    assert len(pq.read_table(tmp_path / "output/held")) <= len(arrivals)
    assert len(pq.read_table(tmp_path / "output/topic_files")) <= 2 * 6


@pytest.mark.parametrize("in_order", [False, True])
def test_large_file_is_split_into_batches_and_resumes_after_crash(
    spark, tmp_path, configure, in_order
):
    configure(RETENTION_SETTING, 0)
    send(tmp_path / "a topic", ARRIVALS[::-1])
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        consume_backlog(spark, tmp_path, batches := [], 10, in_order, crash_at=2)
    consume_backlog(spark, tmp_path, batches, 15, in_order)
    assert list(map(len, batches)) == [10, 10, 15, 13] and sum(batches, []) == ARRIVALS
    assert (
        len(pq.read_table(tmp_path / "output/held")) == 48
    ), "an earlier run's folder stays"


def test_arrived_between_matches_tuple_comparison(spark):
    positions = [
        (ts, partition, n)
        for ts in (-1, 5)
        for partition in (0, 2)
        for n in (-(2**63), 7)
    ]
    df = make_df(
        spark, positions, ", ".join(f"{name} long" for name in ARRIVAL_POSITION_COLUMNS)
    )
    for start, end in (1, 6), (2, 3), (4, 4):
        in_range = arrived_between(list(positions[start]), list(positions[end]))
        assert collect_rows(df.filter(in_range)) == positions[start:end]


@pytest.mark.parametrize(
    "unread, expected", [([], None), ([(8, 0, 9), (4, 1, 6), (5, 1, 7)], 6)]
)
def test_kafka_reports_backlog_only_before_end_offset(
    spark, monkeypatch, unread, expected
):
    def fake_records(topic, spark, assign, startingOffsets):
        ((partition, start),) = json.loads(startingOffsets)["events"].items()
        assert json.loads(assign) == {"events": [int(partition)]}
        rows = [
            (n, p, at(t))
            for n, p, t in consumed + unread
            if p == int(partition) and n >= start
        ]
        return make_df(
            spark,
            rows,
            "offset long, partition int, timestamp timestamp, " + payload_ddl,
        )

    consumed = [(6, 0, 1), (7, 0, 5), (3, 1, 2)]
    payload_ddl = "key binary, value binary"
    monkeypatch.setattr(KafkaTopic, "records", fake_records)
    batch_df = make_df(
        spark, [(n, p, at(t)) for n, p, t in consumed], schemas.MESSAGES_SCHEMA
    )
    backlog = KafkaTopic("broker:9092", "events", messages_per_batch=3).backlog(
        batch_df, None
    )
    assert backlog.unread_from == (expected and [to_micros(at(expected)), 1, 4])


def test_live_state_cost_stays_constant_over_100_batches(
    spark, tmp_path, configure, monkeypatch, bytes_read
):
    def instrumented_commit(store, *changes, **metadata):
        committed = original_commit(store, *changes, **metadata)
        active_dirs = {
            folder for name in committed.tables for folder in committed.folders(name)
        }
        new_dirs = active_dirs.difference(*map(store.folders, store.tables))
        bytes_written = sum(
            file.stat().st_size for x in new_dirs for file in Path(x).rglob("*.parquet")
        )
        costs.append((bytes_read(), bytes_written, len(list(output_dir.glob("*/v*")))))
        return committed

    costs = []
    original_commit = Store.commit
    output_dir = tmp_path / "state"
    monkeypatch.setattr(Store, "commit", instrumented_commit)
    configure(BATCH_BYTES_SETTING, 1)
    configure(RETENTION_SETTING, 0)
    for batch_id in range(100):
        messages = [
            (2 * batch_id + n, 0, at(batch_id), None, payload(n * batch_id, 7))
            for n in range(2)
        ]
        write_input_file(
            tmp_path / "topic", make_arrow_table(messages, schemas.MESSAGES_SCHEMA)
        )
    await_all(
        start_live_state(spark, FileTopic(str(tmp_path / "topic")), str(output_dir))
    )

    cycle = MAX_PENDING_FOLDERS + 1
    early, late = (
        map(sum, zip(*costs[start : start + cycle])) for start in (cycle, 100 - cycle)
    )
    assert len(costs) == 100 and all(
        after < 1.25 * before for before, after in zip(early, late)
    )
    store = Store.open(spark, output_dir)
    assert not store.obsolete_folders()
    state = read_live_state(store)
    assert collect_by_key(state["item"], "item_id", "event_count") == {7: 200}
    counts = collect_by_key(state["user"], "user_id", "event_count")
    assert counts == dict.fromkeys(range(100), 1) | {0: 101}
