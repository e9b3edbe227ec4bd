"""Tests that a micro-batch of requests scans only a small fraction of a large serving state."""

import random
from pathlib import Path

import pytest

from cartcast import schemas
from cartcast.operators.retrieval import IndexSettings
from cartcast.operators.serving import predict, recommend
from cartcast.plans.feature_store import (
    build_snapshots,
    load_online_store,
    read_snapshots,
)
from cartcast.plans.retrieval import build_candidate_index
from cartcast.schemas import ENTITY_KEYS
from cartcast.sources.buckets import BUCKET_BYTES_SETTING
from cartcast.sources.index_files import load_saved_index
from cartcast.sources.models import save_model
from cartcast.sources.store import Replace, Store
from cartcast.sources.topics import FileTopic, stream_parquet
from cartcast.streaming import serving
from cartcast.streaming.live_state import start_live_state
from cartcast.streaming.runner import await_all
from tests.builders import (
    make_arrow_table,
    at,
    write_input_file,
    event_log,
    make_df,
    payload,
    random_tree,
    make_tree_model,
)
from tests.comparison import assert_same_rows

MODEL = make_tree_model([random_tree(random.Random(seed), 5) for seed in range(6)])


@pytest.fixture
def stores(spark, tmp_path):
    stores = serving.ServingStores.under(str(tmp_path))
    save_model(Store.open(spark, stores.registry), MODEL)
    return stores


def test_random_user_lookups_read_few_pages_each(
    spark, tmp_path, stores, configure, bytes_read
):
    configure(BUCKET_BYTES_SETTING, 2**22)
    num_users = 1_500_000
    state_df = spark.range(num_users, numPartitions=4).selectExpr(
        "id AS user_id",
        f"id * 7 % {num_users} AS item_id",
        "pmod(xxhash64(id), 30) AS event_count",
        "timestamp_micros(pmod(xxhash64(-id), 1704067200000000)) AS last_event_ts",
    )
    tables = (
        Replace(
            kind, state_df.select(*keys, "event_count", "last_event_ts"), order=keys
        )
        for kind, keys in ENTITY_KEYS.items()
    )
    Store.open(spark, stores.snapshots).commit(*tables)
    sampled_users = random.Random(1).sample(range(num_users), 1_000)
    requests = [(user, at(0), user, user * 7 % num_users) for user in sampled_users]
    write_input_file(
        tmp_path / "inbox", make_arrow_table(requests, schemas.PREDICT_REQUESTS_SCHEMA)
    )
    request_stream = stream_parquet(
        spark, str(tmp_path / "inbox"), schemas.PREDICT_REQUESTS_SCHEMA
    )

    bytes_read()
    await_all(
        serving.start_predictions(request_stream, stores, str(tmp_path / "answers"))
    )
    stored_bytes = sum(
        file.stat().st_size for file in Path(stores.snapshots).rglob("*.parquet")
    )
    assert (
        1_000 * len(requests)
        < bytes_read()
        < min(13_000 * len(requests), stored_bytes / 5)
    )

    requests_df = make_df(spark, requests, schemas.PREDICT_REQUESTS_SCHEMA)
    batch_result = predict(requests_df, MODEL, stores.feature_sources(spark)).toArrow()
    stream_result = Store.open(spark, tmp_path / "answers").read("answers")
    assert_same_rows(stream_result.drop("model_version"), batch_result)


@pytest.mark.parametrize("from_online_store", [False, True])
def test_lookups_filter_by_entity_ids_and_cache_popular_items_per_version(
    spark, tmp_path, stores, configure, monkeypatch, from_online_store
):
    def publish_snapshots(events_df, until):
        snapshot_store = build_snapshots(
            events_df, tmp_path / "built" if from_online_store else stores.snapshots
        )
        if from_online_store:
            load_online_store(
                read_snapshots(snapshot_store),
                Store.open(spark, stores.snapshots),
                until,
            )

    configure(BUCKET_BYTES_SETTING, 4_000)
    views = [(n, 1_000 + n, "view", 977 * n) for n in range(300)]
    purchases = [
        (user, item, "transaction", user) for user in (1, 2, 70) for item in (1, 2)
    ]
    events_df = event_log(spark, views + purchases)
    index = build_candidate_index(
        events_df, stores.index, IndexSettings(max_popular_items=2)
    )
    publish_snapshots(events_df, at(10**6))
    messages = [
        (n, 0, at(0), None, payload(n, 2 if n == 71 else 1_000 + n))
        for n in range(1, 300, 2)
    ]
    write_input_file(
        tmp_path / "topic", make_arrow_table(messages, schemas.MESSAGES_SCHEMA)
    )
    await_all(
        start_live_state(spark, FileTopic(str(tmp_path / "topic")), stores.live_state)
    )

    def instrumented_read(store, table, wanted=None):
        if store.path == stores.snapshots and wanted:
            lookup_ids.setdefault(table, set()).update(wanted.ids)
        return original_read(store, table, wanted)

    def request_recommendations(*users):
        requests = [(user, at(10**7), user) for user in users]
        lookup_ids.clear()
        write_input_file(
            tmp_path / "inbox",
            make_arrow_table(requests, schemas.RECOMMEND_REQUESTS_SCHEMA),
        )
        query.processAllAvailable()
        requests_df = make_df(spark, requests, schemas.RECOMMEND_REQUESTS_SCHEMA)
        batch_result = recommend(
            requests_df, MODEL, load_saved_index(index), stores.feature_sources(spark)
        ).ranked
        stream_result = (
            Store.open(spark, tmp_path / "lists")
            .read("ranked")
            .select(batch_result.columns)
        )
        assert_same_rows(
            stream_result.filter(stream_result.request_id.isin(*users)),
            batch_result.toArrow(),
        )
        return lookup_ids

    lookup_ids, original_read = {}, Store.read
    monkeypatch.setattr(Store, "read", instrumented_read)
    (tmp_path / "inbox").mkdir()
    request_stream = stream_parquet(
        spark, str(tmp_path / "inbox"), schemas.RECOMMEND_REQUESTS_SCHEMA
    )
    query = serving.start_recommendations(
        request_stream, stores, str(tmp_path / "lists"), "0.1 seconds"
    )
    try:
        assert request_recommendations(70, 71) == {
            "user": {70, 71},
            "user_item": {70, 71},
            "item": {1, 2, 1070, 1071},
        }
        if from_online_store:
            publish_snapshots(event_log(spark, [(5, 1, "view", 10**6 + 1)]), at(10**7))
        popular_items = {1, 2} if from_online_store else set()
        assert request_recommendations(8) == {
            "user": {8},
            "user_item": {8},
            "item": {1008, *popular_items},
        }
    finally:
        query.stop()
