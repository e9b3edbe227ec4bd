"""Tests for model training, the quality gate and model promotion."""

import inspect
import time
from dataclasses import fields, replace

import pyarrow.compute as pc
import pytest
from pytest import approx
from cartcast.errors import QualityGateError, InputError
from cartcast.operators.scoring import with_proba
from cartcast.plans import promotion, training
from cartcast.plans.promotion import GatePolicy
from cartcast.sources.dataset import read_table
from cartcast.sources.models import (
    load_model,
    save_model,
    load_saved_model,
    model_to_tree_table,
)
from cartcast.sources.store import Store
from tests.builders import (
    at,
    make_tree_model,
)


def roc_auc(pdf, score_col):
    num_positives = pdf.label.sum()
    mean_rank = pdf[score_col].rank()[pdf.label == 1].mean()
    return (mean_rank - (num_positives + 1) / 2) / (len(pdf) - num_positives)


def test_training_requires_train_split(spark, tmp_path):
    with pytest.raises(InputError, match="no table 'train'"):
        training.train_baseline(Store.open(spark, tmp_path), tmp_path / "model")


@pytest.mark.parametrize(
    "policy, tuned, expected",
    [
        (GatePolicy(False, 0.3), {"final_test_pr_auc": 0.9}, ("baseline", True)),
        (GatePolicy(False, 0.31), {"final_test_pr_auc": 0.9}, ("baseline", False)),
        (GatePolicy(True, 0.2), {"final_test_pr_auc": 0.1}, ("tuned", False)),
        (GatePolicy(True, 0.0), {"final_test_pr_auc": None}, ("tuned", False)),
        (GatePolicy(True, 0.0), None, ("baseline", True)),
    ],
)
def test_quality_gate_checks_selected_model_against_threshold(policy, tuned, expected):
    metrics = {"baseline": {"val_pr_auc": 0.3}} | ({"tuned": tuned} if tuned else {})
    decision = policy.decide(metrics)
    assert (decision.model_name, decision.passed) == expected


def test_promotion_requires_passing_gate_and_preserves_previous_model(spark, tmp_path):
    registry = save_model(
        Store.open(spark, tmp_path), make_tree_model([[{"leaf_value": 0.0}]], "old")
    )
    trees = model_to_tree_table(spark, make_tree_model([[{"leaf_value": 1.0}]]))
    metrics = {"baseline": {"val_pr_auc": 0.3}}
    with pytest.raises(QualityGateError, match="at least 0.5"):
        promotion.promote(trees, GatePolicy(minimum=0.5).decide(metrics), registry)

    passing_decision = GatePolicy().decide(metrics)
    updated_registry = promotion.promote(
        trees, passing_decision, Store.open(spark, tmp_path), origin="run"
    )
    assert (
        promotion.promote(
            trees, passing_decision, updated_registry, origin="run"
        ).version
        == 2
    )
    model_names = [
        load_saved_model(Store.open(spark, tmp_path, version)).name
        for version in (1, 2)
    ]
    assert model_names == ["old", "baseline"]
