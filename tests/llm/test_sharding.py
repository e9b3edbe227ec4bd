"""Tests for shard assignment over a weighted tree of regions, racks and shards."""

import math
from collections import Counter, defaultdict

import pytest
import xxhash

from cartcast.llm.sharding import (
    LEVELS,
    Shard,
    ShardTree,
    with_shard,
    with_slot,
    write_shards,
)
from tests.builders import collect_by_key, make_df, collect_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns

UNBALANCED_TREE = ShardTree(
    (
        Shard(0, 0, 0, 1),
        Shard(0, 0, 1, 3),
        Shard(0, 1, 2, 2),
        Shard(4, 0, 9, 4),
        Shard(4, 0, 7, 0),
    )
)


def places(spark, tree, count=12_000):
    return collect_by_key(
        with_shard(spark.range(count).toDF("doc_id"), tree), "doc_id", *LEVELS
    )


def find_shard_path(tree, doc_id):
    def hash_child(parent_hash, child_id):
        seed = xxhash.xxh64_intdigest(parent_hash.to_bytes(8, "little"), 42)
        return xxhash.xxh64_intdigest(child_id.to_bytes(4, "little"), seed)

    path, path_hash = (), xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
    for depth in range(1, len(LEVELS) + 1):
        scores = {
            child: -math.log(((hash_child(path_hash, child[-1]) >> 11) + 1) / 2**53)
            / weight
            for child, weight in tree.weights(depth).items()
            if child[:-1] == path
        }
        path = min(scores, key=scores.get)
        path_hash = hash_child(path_hash, path[-1])
    return path


def test_assignment_matches_reference_and_is_proportional_to_weights(spark):
    assignments = places(spark, UNBALANCED_TREE)
    assert assignments == {
        doc_id: find_shard_path(UNBALANCED_TREE, doc_id) for doc_id in assignments
    }
    sizes = Counter(shard for _, _, shard in assignments.values())
    assert sizes == pytest.approx({0: 1_200, 1: 3_600, 2: 2_400, 9: 4_800}, rel=0.08)


@pytest.mark.parametrize("count", [1, 7, 24])
def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, count):
    tree = ShardTree.uniform(count)
    before = places(spark, tree)
    after = places(spark, tree.grown())
    destinations = [
        after[doc_id][2] for doc_id in before if after[doc_id] != before[doc_id]
    ]
    assert set(destinations) == {count}
    assert len(destinations) == pytest.approx(len(before) / (count + 1), rel=0.15)


def test_reweighting_within_rack_only_moves_rows_in_that_rack(spark):
    tree = ShardTree.uniform(24)
    first, second, *others = tree.shards
    reweighted_tree = ShardTree(
        (first._replace(weight=0.5), second._replace(weight=1.5), *others)
    )
    before = places(spark, tree)
    after = places(spark, reweighted_tree)
    moves = {
        (old, after[doc_id]) for doc_id, old in before.items() if after[doc_id] != old
    }
    assert moves and all(old[:2] == new[:2] == (0, 0) for old, new in moves)
    assert all(old[2] == 0 or new[2] == 1 for old, new in moves)


def test_slots_are_contiguous_with_null_ids_duplicate_ids_and_conflicting_columns(
    spark,
):
    rows = [(n, "text") for n in range(300)] + [(None, None)] * 3 + [(7, "text")] * 150
    conflicting_cols = "node trail shard slot piece n before within"
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), conflicting_cols
    )
    sharded_df = with_slot(with_shard(docs, UNBALANCED_TREE))
    actual = collect_rows(sharded_df, "doc_id", "shard", "slot", "trail", "piece")
    slots_by_shard = defaultdict(list)
    for _, shard, slot, *passthrough_values in actual:
        slots_by_shard[shard].append(slot)
        assert passthrough_values == ["mine", "mine"]
    assert len(actual) == len(rows) and len({row[:2] for row in actual}) == 301
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    repartitioned_df = with_slot(with_shard(docs.repartition(5), UNBALANCED_TREE))
    assert set(
        collect_rows(repartitioned_df, "doc_id", "shard", "slot", "trail", "piece")
    ) == set(actual)
    assert with_slot(with_shard(docs.limit(0), UNBALANCED_TREE)).isEmpty()


def test_assignment_plan_has_no_python_udf_or_shuffle(spark, capsys):
    with_shard(spark.range(5).toDF("doc_id"), ShardTree.uniform(24)).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_write_shards_round_trip(spark, tmp_path):
    write_shards(
        spark.range(200).toDF("doc_id"), UNBALANCED_TREE, str(tmp_path / "shards")
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_by_key(stored_df, "doc_id", *LEVELS) == places(
        spark, UNBALANCED_TREE, 200
    )


@pytest.mark.parametrize(
    "shards",
    [
        (),
        [(0, 0, 0, 0)],
        [(0, 0, 0, -1)],
        [(0, 0, 0, math.inf)],
        [(0, 0, 0), (1, 0, 0)],
    ],
)
def test_rejects_invalid_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(tuple(Shard(*leaf) for leaf in shards))
