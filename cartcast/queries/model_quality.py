"""Queries that evaluate the stored models as purchase classifiers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.times import utc_date
from cartcast.operators import classification, drift
from cartcast.operators.calibration import calibrate
from cartcast.operators.scoring import score_with_models
from cartcast.plans.evaluation import measure_models
from cartcast.plans.promotion import GatePolicy, run_gate
from cartcast.plans.training import BASELINE
from cartcast.queries import inputs
from cartcast.scratch import create_scratch_folder
from cartcast.sources.dataset import read_table


def score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled example with each stored model."""
    scored_df = _score_with_stored_models(spark, data_dir, inputs.examples)
    return scored_df.select(
        "model_name", "event_seq", "split", "label", "margin", "proba"
    )


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, average precision and log loss on val and test."""
    scored_df = _score_with_stored_models(spark, data_dir, inputs.holdout)
    return classification.classifier_metrics(scored_df, ["model_name", "split"])


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each non-baseline model's improvement over the baseline on the test week."""
    scored_df = _score_with_stored_models(spark, data_dir, inputs.holdout).filter(
        "split = 'test'"
    )
    metrics = classification.classifier_metrics(scored_df, ["model_name", "split"])
    return classification.gains_over(metrics, BASELINE).drop("split")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall and ROC curves on test, for threshold selection."""
    scored_df = _score_with_stored_models(spark, data_dir, inputs.holdout).filter(
        "split = 'test'"
    )
    return classification.precision_recall_curve(scored_df, ["model_name"])


def serving_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's decision threshold on val and evaluate it on test."""
    return classification.best_thresholds(
        _score_with_stored_models(spark, data_dir, inputs.holdout)
    )


def missing_history_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's degradation on test when user or item history is missing at serving time."""
    holdout_df, models = inputs.load_in_parallel(
        spark, data_dir, inputs.holdout, inputs.stored_models
    )
    return drift.missing_history_impact(holdout_df.filter("split = 'test'"), models)


def approx_daily_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's daily ROC AUC to within 0.006."""
    scored_df = _score_with_stored_models(spark, data_dir, inputs.examples).withColumn(
        "event_date", utc_date("event_ts")
    )
    return classification.estimated_auc(scored_df, ["model_name", "event_date"])


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration that maps each model's scores to purchase probabilities."""
    return calibrate(
        *inputs.load_in_parallel(spark, data_dir, inputs.holdout, inputs.stored_models)
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record which stored model each of four gate policies selects, and whether it passes."""
    holdout_df, models = inputs.load_in_parallel(
        spark, data_dir, inputs.holdout, inputs.stored_models
    )
    holdout_metrics = measure_models(holdout_df, models)
    # Stored models are final, so they are not refitted before being evaluated on test.
    metrics = {
        name: {**model_metrics, "final_test_pr_auc": model_metrics.get("test_pr_auc")}
        for name, model_metrics in holdout_metrics.items()
    }
    policies = [
        GatePolicy(prefer_tuned, minimum)
        for prefer_tuned in (False, True)
        for minimum in (0.0, 0.5)
    ]
    trees = read_table(spark, data_dir, "model_trees")
    return run_gate(
        trees, metrics, policies, create_scratch_folder(spark, "gate")
    ).read("decisions")


def _score_with_stored_models(
    spark: SparkSession,
    data_dir: str,
    load_examples: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    return score_with_models(
        *inputs.load_in_parallel(spark, data_dir, load_examples, inputs.stored_models)
    )
