"""Tests for scoring with stored tree models."""

import random

import pytest

from cartcast import schemas
from cartcast.errors import InputError
from cartcast.operators import scoring
from cartcast.schemas import FEATURES
from cartcast.sources import models
from cartcast.sources.store import Store
from tests.builders import (
    make_df,
    reference_margin,
    random_tree,
    collect_rows,
    make_stump,
    make_tree_model,
)

FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def random_rows(rng, count):
    values = [-1.0, 0.0, 1.0, 2.0, 4.5, 20.0, 1e5, 1e9, float("inf"), float("nan")]
    return [{name: rng.choice(values) for name in FEATURES} for _ in range(count)]


def margins(spark, model, rows):
    return collect_rows(
        scoring.score_with_models(make_df(spark, rows, FEATURE_SCHEMA), [model]),
        "margin",
    )


@pytest.mark.parametrize(
    "depths", [(0, 1, 3), (4, 2), (5,), (0, 1, 3, 5, 6), (9, 1, 12)]
)
def test_scoring_matches_reference_tree_traversal(spark, depths):
    rng = random.Random(1)
    trees = [random_tree(rng, depth) for depth in depths]
    rows = random_rows(rng, 200)
    expected = [(reference_margin(trees, row),) for row in rows]
    assert margins(spark, make_tree_model(trees), rows) == expected


def test_top_k_ranks_lists_spanning_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(3)
    trees = [random_tree(rng, 2)]
    candidate_lists = [
        (list_id, 1 + list_id % 4, random_rows(rng, size))
        for list_id, size in enumerate([1, 6, 30, 2, 7, 9])
    ]
    lists_df = make_df(
        spark,
        candidate_lists,
        f"n int, top_k int, items array<struct<{FEATURE_SCHEMA}>>",
    )
    candidates_df = lists_df.selectExpr("*", "posexplode(items)").selectExpr(
        "n", "top_k", "pos + 1 AS candidate_pos", "col.*"
    )
    expected = []
    for list_id, top_k, rows in candidate_lists:
        order = sorted(
            range(len(rows)), key=lambda pos: -reference_margin(trees, rows[pos])
        )
        expected += [
            (list_id, rank, pos + 1) for rank, pos in enumerate(order[:top_k], start=1)
        ]
    top_k_df = scoring.top_k_per_list(
        candidates_df, make_tree_model(trees), candidates_df.top_k
    )
    assert collect_rows(top_k_df, "n", "item_rank", "candidate_pos") == expected
    with pytest.raises(Exception, match="must follow each other"):
        non_contiguous_df = candidates_df.filter("candidate_pos != 2")
        scoring.top_k_per_list(
            non_contiguous_df, make_tree_model(trees), non_contiguous_df.top_k
        ).collect()


def test_large_model_scores_match_after_save_and_load(spark, tmp_path):
    rng = random.Random(2)
    trees = [random_tree(rng, 10) for _ in range(600)]
    rows = random_rows(rng, 50)
    reloaded_model = models.load_saved_model(
        models.save_model(Store.open(spark, tmp_path), make_tree_model(trees))
    )
    assert margins(spark, reloaded_model, rows) == [
        (reference_margin(trees, row),) for row in rows
    ]


def test_extreme_margins_yield_valid_probabilities(spark):
    model = make_tree_model([make_stump("is_addtocart", 1.0, -1e4, 1e4)])
    features_df = make_df(spark, [(0,), (1,)], FEATURE_SCHEMA)
    assert collect_rows(scoring.with_proba(features_df, model), "proba") == [
        (0.0,),
        (1.0,),
    ]


@pytest.mark.parametrize(
    "damage",
    [
        {"feature": "price"},
        {"feature": None},
        {"threshold": None},
        {"left_node": 0},
        {"right_node": 3},
    ],
)
def test_rejects_malformed_trees(damage):
    root, *leaves = make_stump("is_addtocart", 1.0, 0.0, 1.0)
    with pytest.raises(InputError, match="malformed"):
        make_tree_model([[root | damage, *leaves], [root, *leaves]])


def test_loading_missing_or_oversized_model_raises(spark, tmp_path, monkeypatch):
    trees_df = make_df(
        spark,
        [(1, "baseline", make_stump("is_addtocart", 1.0, 0, 1))],
        schemas.MODEL_TREES_SCHEMA,
    )
    with pytest.raises(InputError, match="Cannot load model 'tuned'"):
        models.load_model(trees_df, "tuned")
    with pytest.raises(InputError, match="no stored model"):
        models.load_saved_model(Store.open(spark, tmp_path))
    monkeypatch.setattr(models, "MAX_LOADED_NODES", 2)
    with pytest.raises(InputError, match="3 nodes"):
        models.load_models(trees_df)
