"""Tests that skew-aware operators return exact results and spread hot keys across partitions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cartcast.operators.skew import (
    Lookup,
    RunningAggregate,
    top_n_per_key,
    with_lookups,
    with_running_aggregates,
)
from tests.builders import collect_by_key, make_df, collect_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def largest_task_share(df):
    sizes = [size for _, size, _ in collect_rows(_aggregate_per_task(df))]
    return max(sizes) / sum(sizes)


def _aggregate_per_task(df):
    max_row_hash = F.max(F.hash(*df.columns))
    return df.groupBy(F.spark_partition_id()).agg(F.count("*"), max_row_hash)


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed DataFrame in which half of the rows share the same key and time."""
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.enabled", False)
    return spark.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key", "key AS time"
    )


def test_running_aggregates_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.choice("aaaabcd"),
            rng.choice([-1.5, 0.0, 0.0, 2.5]),
            rng.choice([None, n % 17]),
        )
        for n in range(300)
    ]
    aggregates = [
        RunningAggregate("total", ("key",), "sum", "value"),
        RunningAggregate("peak", ("key",), "max", "value"),
        RunningAggregate("next_low", ("key",), "min", "value", later=True),
        RunningAggregate("position", (), "sum", "1"),
    ]
    source_df = make_df(spark, rows, "id bigint, key string, time double, value bigint")
    result = with_running_aggregates(source_df, ["time", "id"], aggregates)

    expected = {}
    sorted_rows = sorted(rows, key=lambda row: (row[2], row[0]))
    for position, (row_id, key, _, _) in enumerate(sorted_rows):
        preceding, following = (
            [row[3] for row in frame if row[1] == key and row[3] is not None]
            for frame in (sorted_rows[:position], sorted_rows[position + 1 :])
        )
        extrema = max(preceding, default=None), min(following, default=None)
        expected[row_id] = (sum(preceding), *extrema, position)
    assert (
        collect_by_key(result, "id", "total", "peak", "next_low", "position")
        == expected
    )


def test_running_aggregate_spreads_hot_key_across_tasks(lopsided):
    result = with_running_aggregates(
        lopsided, ["time", "id"], [RunningAggregate("seen", ("key",), "sum", "1")]
    )
    assert largest_task_share(result) < 0.2


def test_lookup_spreads_hot_key_across_tasks(spark, lopsided):
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS name")
    assert largest_task_share(with_lookups(lopsided, Lookup(lookup_df, ("key",)))) < 0.2
    assert largest_task_share(lopsided.join(lookup_df, "key", "left")) > 0.5


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookups_match_unsalted_joins(spark, how):
    keys = [1] * 60 + [None] * 40 + [9] * 30 + list(range(2, 8))
    df = make_df(spark, list(enumerate(keys)), "id bigint, key bigint")
    lookup_df = make_df(
        spark, [(1, "one"), (2, "two"), (8, "unused")], "key bigint, name string"
    )
    salted = with_lookups(df, Lookup(lookup_df, ("key",), how))
    unsalted = df.join(lookup_df, "key", how)
    assert collect_by_key(salted, "id", *unsalted.columns[::2]) == collect_by_key(
        unsalted, "id", *unsalted.columns[::2]
    )


def test_small_input_prefilters_large_lookup_with_broadcast_semi_join(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", 10_000)
    df = make_df(spark, [(1, 5), (2, 5), (3, -1), (4, None)], "id bigint, key bigint")
    lookup_df = spark.range(100_000).selectExpr("id AS key", "id * 2 AS name")
    result = with_lookups(df, Lookup(lookup_df, ("key",)))
    result.explain()
    assert re.search("BroadcastHashJoin.*LeftSemi", capsys.readouterr().out)
    assert collect_by_key(result, "id", "name") == {1: 10, 2: 10, 3: None, 4: None}


def test_top_n_per_key_above_window_group_limit_threshold(spark, configure):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", 2)
    df = spark.range(100).selectExpr("id", "id % 2 AS key")
    top_df = top_n_per_key(df, ["key"], [F.desc("id")], 3, "place")
    assert collect_by_key(top_df, "id", "place") == {
        99: 1,
        97: 2,
        95: 3,
        98: 1,
        96: 2,
        94: 3,
    }
