"""Tests that store commits are atomic and scratch data stays in the shared folder."""

import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartcast.errors import CartcastError, ConcurrentCommitError, InputError
from cartcast.scratch import (
    suspend_scratch_scope,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from cartcast.sources import buckets
from cartcast.sources import store as store_module
from cartcast.sources.store import Accumulate, Append, Replace, Store, Upsert
from tests.builders import collect_by_key, make_df


def values(spark, **pairs):
    return make_df(spark, list(pairs.items()), "key string, value int")


def content(store, table="t"):
    return collect_by_key(store.read(table), "key", "value")


def test_replace_preserves_previous_versions_and_other_tables(spark, tmp_path):
    initial = Store.open(spark, tmp_path).commit(
        Replace("t", values(spark, a=1)),
        Append("log", values(spark, a=1)),
        author="first",
        run=1,
    )
    initial.commit(
        Replace("t", values(spark, b=2)), Append("log", values(spark, b=2)), run=2
    )

    latest = Store.open(spark, tmp_path)
    assert (content(latest), content(latest, "log")) == ({"b": 2}, {"a": 1, "b": 2})
    assert latest.notes == {"author": "first", "run": 2}
    assert latest.row_counts() == {"t": 1, "log": 2}
    assert content(Store.open(spark, tmp_path, version=1)) == {"a": 1}
    assert latest.obsolete_folders() == initial.folders("t")
    assert latest.obsolete_folders(keep_versions=2) == initial.obsolete_folders() == []


def test_upserts_are_merged_on_read_then_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_FOLDERS", 2)
    store, expected = Store.open(spark, tmp_path), {}
    changes = [{"a": 1, "b": 1}, {"b": 2}, {"b": None, "c": 3}, {}]
    for change, folder_count in zip(changes, [1, 2, 3, 1]):
        store = store.commit(Upsert("t", values(spark, **change), ["key"]))
        expected |= change
        assert (content(store), len(store.folders("t"))) == (expected, folder_count)


def test_small_upserts_are_compacted_without_rewriting_base_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_FOLDERS", 1)
    base_df = spark.range(5_000).selectExpr("string(id) AS key", "0 AS value")
    store = initial = Store.open(spark, tmp_path).commit(Replace("t", base_df))
    for change in {"7": 1, "new": 1}, {"7": 2}:
        store = store.commit(Upsert("t", values(spark, **change), ["key"]))
    assert store.folders("t")[:-1] == initial.folders("t")
    assert content(store) == content(initial) | {"7": 2, "new": 1}


def test_appended_folders_are_compacted_unless_large_or_final(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_FOLDERS", 1)
    monkeypatch.setattr(store_module, "SETTLED_BYTES", 1)
    store, history = Store.open(spark, tmp_path), []
    for key in "abcdef":
        df = values(spark, **{key: 1})
        store = store.commit(Append("t", df), Append("log", df, final=True))
        history.append(store.folders("t"))
    assert (
        list(map(len, history)) == [1, 2, 1, 2, 3, 2] and history[2] == history[5][:1]
    )
    assert content(store) == content(store, "log") == dict.fromkeys("abcdef", 1)
    assert len(store.folders("log")) == 6


def test_key_lookup_prunes_partitions(spark, tmp_path, configure, monkeypatch):
    configure(buckets.BUCKET_BYTES_SETTING, 10_000)

    def make_range_df(ids, value):
        return spark.range(ids.start, ids.stop, ids.step).selectExpr(
            "id AS key", f"{value} AS value", "sha1(string(id)) AS filler"
        )

    def look_up(*ids):
        return store.read(
            "t", buckets.LookupKeys(make_df(spark, [(n,) for n in ids], "id long"))
        )

    initial_load = Replace("t", make_range_df(range(6_000), 0), order=["key"])
    store = Store.open(spark, tmp_path).commit(initial_load)
    for value, ids in (1, range(0, 6_000, 3)), (2, range(30, 32)):
        store = store.commit(
            Upsert("t", make_range_df(ids, value), ["key"], order=["key"])
        )
    assert look_up().isEmpty() and not store.obsolete_folders()
    with monkeypatch.context() as patch:
        patch.setattr(buckets, "MAX_IDS", 1)
        assert look_up(1, 2).count() == 6_000

    keys_by_file = {
        x: pq.read_table(x)["key"].to_pylist()
        for x in tmp_path.glob("t/v*01-*/*/*/*.parquet")
    }
    assert sum(sorted(keys_by_file.values()), []) == list(range(6_000))
    # Corrupt the files that should be pruned, so the lookup fails if it opens any of them.
    pruned_files = [
        file
        for file, keys in keys_by_file.items()
        if not {29, 30, 33, 5_998} & set(keys)
    ]
    assert len(pruned_files) >= 13
    for file in pruned_files:
        file.write_bytes(b"spoilt")
    result = look_up(29, 30, 33, 33, 5_998, 9_999, None)
    assert collect_by_key(result, "key", "value") == {29: 0, 30: 2, 33: 1, 5_998: 0}


def test_accumulate_sums_rows_before_and_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_FOLDERS", 1)
    base_df = spark.range(5_000).selectExpr("string(id) AS key", "10L AS value")
    store, totals = Store.open(spark, tmp_path), []
    for df in base_df, *3 * [base_df.filter("key = '7'")]:
        store = store.commit(Accumulate("t", df, ["key"], {"value": "sum"}))
        totals.append(
            (content(store)["7"], content(store)["8"], len(store.folders("t")))
        )
    assert totals == [(10, 10, 1), (20, 10, 2), (30, 10, 2), (40, 10, 2)]


def test_open_resolves_latest_version(spark, tmp_path):
    for version in range(10):
        store = Store.open(spark, tmp_path)
        assert store.version == version
        store.commit()


def test_failed_write_commits_nothing(spark, tmp_path):
    store = Store.open(spark, tmp_path).commit(Replace("t", values(spark, a=1)))
    failing_df = spark.range(3).select(
        F.raise_error(F.lit("disk full")).cast("int").alias("value")
    )
    with pytest.raises(Exception, match="disk full"):
        store.commit(Replace("t", values(spark, a=2)), Replace("other", failing_df))
    reopened = Store.open(spark, tmp_path)
    assert (reopened.version, content(reopened)) == (1, {"a": 1})
    assert content(reopened.commit(Replace("t", values(spark, a=3)))) == {"a": 3}


def test_concurrent_commit_is_rejected(spark, tmp_path):
    store = Store.open(spark, tmp_path)
    store.commit(writer=1)
    with pytest.raises(ConcurrentCommitError):
        store.commit(writer=2)


def test_error_message_names_missing_table_or_version(spark, tmp_path):
    with pytest.raises(InputError, match="no table 'events'"):
        Store.open(spark, tmp_path).read("events")
    with pytest.raises(InputError, match="no version 3"):
        Store.open(spark, tmp_path, version=3)


def test_scratch_scope_removes_only_its_own_folders(spark):
    existing_dir = create_scratch_folder(spark, "before")
    with scratch_scope(spark):
        scoped_dir = create_scratch_folder(spark, "inside")
        with suspend_scratch_scope():
            unscoped_dir = create_scratch_folder(spark, "kept")
    assert scoped_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert [
        os.path.isdir(folder) for folder in (existing_dir, scoped_dir, unscoped_dir)
    ] == [True, False, True]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(CartcastError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
