"""Tests for feature snapshots and the online store."""

import pytest

from cartcast import schemas
from cartcast.errors import InputError
from cartcast.operators import online_store
from cartcast.operators.entities import snapshots, union_entity_tables
from cartcast.plans import feature_store
from cartcast.queries.features import build_feature_snapshots
from cartcast.sources.store import Store
from tests.builders import (
    SECONDS_PER_DAY,
    SAMPLE_EVENTS,
    at,
    collect_by_key,
    make_csv_lines_df,
    make_csv_lines,
    event_log,
    make_df,
    random_events,
)


def state(tables):
    return collect_by_key(
        union_entity_tables(tables), "entity_key", "event_count", "last_event_ts"
    )


def test_snapshots_count_all_events_per_entity(spark, tmp_path):
    events_df = event_log(spark, [*reversed(SAMPLE_EVENTS), (1, None, "view", 10**6)])
    actual = state(
        feature_store.read_snapshots(feature_store.build_snapshots(events_df, tmp_path))
    )
    assert len(actual) == 3 + 3 + 4
    assert actual["user:1"] == (5, at(100_000))
    assert actual["item:101"] == (5, at(86_521))
    assert actual["user_item:3:103"] == (3, at(90_060))


def test_snapshots_require_event_log(spark, tmp_path):
    with pytest.raises(InputError, match="no table at .*event_log"):
        build_feature_snapshots(spark, str(tmp_path))


def test_merge_delivery_is_idempotent_and_matches_full_rebuild(spark, tmp_path):
    existing_events = random_events(40, seed=1)
    new_events = random_events(40, seed=2)
    feature_store.build_snapshots(event_log(spark, existing_events), tmp_path)
    lines_df = make_csv_lines_df(spark, {"a": make_csv_lines(new_events)})
    feature_store.merge_delivery(lines_df, tmp_path)
    rerun_store = feature_store.merge_delivery(lines_df, tmp_path)

    rebuilt = snapshots(event_log(spark, existing_events + new_events))
    assert state(feature_store.read_snapshots(rerun_store)) == state(rebuilt)
    assert rerun_store.read("changes").isEmpty()


def test_load_upserts_only_newer_snapshots_within_window(spark, tmp_path):
    times = {1: 99, 2: 100, 3: 150, 4: 150, 5: 200, 6: 201}
    tables = snapshots(
        event_log(spark, [(user, 0, "view", ts) for user, ts in times.items()])
    )
    versions = [("user:1", None, 50), ("user:3", 9, 150), ("user:4", 9, 151)]
    exported_rows = [(key, count, "", at(ts)) for key, count, ts in versions]
    initial_store = feature_store.bootstrap_online_store(
        make_df(spark, exported_rows, schemas.ONLINE_FEATURES_SCHEMA),
        tmp_path,
        loaded_until=at(100),
    )

    def get_user_counts(store):
        users_df = feature_store.read_online_rows(store).filter(
            "entity_key LIKE 'user:%'"
        )
        return collect_by_key(users_df, "entity_key", "event_count")

    loaded_store = feature_store.load_online_store(tables, initial_store, at(200))
    expected = {"user:1": None, "user:2": 1, "user:3": 1, "user:4": 9, "user:5": 1}
    assert get_user_counts(loaded_store) == expected
    assert (
        feature_store.load_online_store(tables, loaded_store, at(200)).version
        == loaded_store.version
    )
    updated_store = feature_store.load_online_store(tables, loaded_store, at(300))
    assert get_user_counts(updated_store) == expected | {"user:6": 1}


def test_initial_load_uses_ten_year_lookback(spark, tmp_path):
    tables = snapshots(event_log(spark, [(1, 1, "view", -1), (2, 2, "view", 0)]))
    store = feature_store.load_online_store(
        tables, Store.open(spark, tmp_path), at(3_650 * SECONDS_PER_DAY)
    )
    actions = collect_by_key(
        feature_store.read_online_rows(store), "entity_key", "action"
    )
    assert actions == dict.fromkeys(["user:2", "item:2", "user_item:2:2"], "inserted")
    assert state(feature_store.read_snapshots(store)) == dict.fromkeys(
        actions, (1, at(0))
    )


def test_audit_counts_pairs_not_covered_by_either_source(spark, tmp_path):
    events_df = event_log(
        spark, [(1, 1, "view", 0), (1, 2, "view", 0), (3, 3, "view", 0)]
    )
    keys = ["user:1", "item:1", "user_item:1:1", "item:2"]
    exported_df = make_df(
        spark, [(key, 1, None, at(0)) for key in keys], schemas.ONLINE_FEATURES_SCHEMA
    )
    live_state = snapshots(events_df.filter("user_id = 3"))
    online_df = online_store.decode_store(exported_df)
    audit = feature_store.audit_coverage(events_df, live_state, online_df, tmp_path)
    assert collect_by_key(audit.read("coverage"), "item_id", "covered") == {
        1: True,
        2: False,
    }
    assert audit.notes["pairs_not_covered"] == 1


def test_store_keys_must_match_exactly(spark):
    keys = "user:7 user:07 user:+7 user:7:1 User:7 user: item:-1 user_item:7 user_item:7:8".split()
    exported_df = make_df(
        spark, [(key, 1, None, at(0)) for key in keys], schemas.ONLINE_FEATURES_SCHEMA
    )
    tables = online_store.entity_tables(online_store.decode_store(exported_df))
    assert set(state(tables)) == {"user:7", "item:-1", "user_item:7:8"}
    tables_by_kind = online_store.split_by_kind(online_store.decode_store(exported_df))
    assert [df.count() for df in tables_by_kind.values()] == [1, 1, 1, 6]
