"""Platt scaling to correct the score inflation caused by downsampling and class weights.

The calibrated probability is ``sigmoid(slope * margin + intercept)``.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartcast.errors import CartcastError
from cartcast.functions.columns import create_literal_df
from cartcast.operators.classification import label_counts, mean_log_loss
from cartcast.operators.scoring import TreeModel, sigmoid, score_with_models
from cartcast.session import run_in_parallel

MAX_NEWTON_STEPS = 100

# Newton's method converges quadratically, so taking a step this small leaves an error near 1e-12.
STEP_TOLERANCE = 1e-6

_RESULT_SCHEMA = (
    "model_name string, slope double, intercept double, val_logloss double, "
    "test_logloss_before double, test_logloss_after double"
)


def calibrate(examples: DataFrame, models: Sequence[TreeModel]) -> DataFrame:
    """Fit Platt scaling per model on the validation split and report its effect on test log loss.

    The slope and intercept are null if the validation classes do not overlap in margin, because
    the log loss then has no unique finite minimum.
    """
    spark = examples.sparkSession
    scored_df = score_with_models(examples.filter("split != 'train'"), models)
    counts = label_counts(scored_df, "model_name", "split", "margin")
    results = run_in_parallel(
        spark, [partial(_calibrate_model, counts, model.name) for model in models]
    )
    return create_literal_df(spark, results, _RESULT_SCHEMA)


def fit_logistic(counts: DataFrame) -> tuple[float, float] | None:
    """Fit the slope and intercept that minimize log loss over label counts by ``margin``.

    Uses Newton's method with step halving; each step is one aggregation over the distinct margins.
    Returns None if there is no unique finite optimum.
    """
    positive_margin = "if(positives > 0, margin, NULL)"
    negative_margin = "if(negatives > 0, margin, NULL)"
    classes_overlap, log_odds = counts.selectExpr(
        f"min({positive_margin}) < max({negative_margin}) AND max({positive_margin}) > min({negative_margin})",
        "ln(try_divide(sum(positives), sum(negatives)))",
    ).first()
    if not classes_overlap:
        return None

    best_params = np.array([0.0, log_odds])
    best_loss = np.inf
    step = np.zeros(2)
    for _ in range(MAX_NEWTON_STEPS):
        loss, gradient, hessian = _loss_and_derivatives(
            counts, *(best_params + step).tolist()
        )
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        best_params, best_loss = best_params + step, loss
        step = -np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        if np.abs(step).max() <= STEP_TOLERANCE * max(1.0, np.abs(best_params).max()):
            return tuple((best_params + step).tolist())
    raise CartcastError(f"The calibration did not converge in {MAX_NEWTON_STEPS} steps")


def _calibrate_model(counts: DataFrame, name: str) -> dict:
    model_counts = counts.filter(F.col("model_name") == name)
    slope, intercept = fit_logistic(model_counts.filter("split = 'val'")) or (
        None,
        None,
    )
    margin = F.col("margin")
    loss_before = mean_log_loss(sigmoid(margin))
    loss_after = (
        F.lit(None)
        if slope is None
        else mean_log_loss(sigmoid(slope * margin + intercept))
    )
    losses_by_split = {
        split: losses
        for split, *losses in model_counts.groupBy("split")
        .agg(loss_before, loss_after)
        .collect()
    }
    (_, val_after), (test_before, test_after) = (
        losses_by_split.get(split, (None, None)) for split in ("val", "test")
    )
    return {
        "model_name": name,
        "slope": slope,
        "intercept": intercept,
        "val_logloss": val_after,
        "test_logloss_before": test_before,
        "test_logloss_after": test_after,
    }


def _loss_and_derivatives(counts: DataFrame, slope: float, intercept: float) -> Row:
    """Return the total log loss, its gradient and its Hessian."""
    terms = counts.selectExpr(
        "margin",
        f"{slope!r}D * margin + {intercept!r}D AS z",
        "1 / (1 + exp(-z)) AS p",
        "positives + negatives AS n",
        "n * (greatest(z, 0) + log1p(exp(-abs(z)))) - positives * z AS loss",
        "n * p - positives AS excess",
        "n * p * (1 - p) AS spread",
    )
    return terms.selectExpr(
        "sum(loss)",
        "array(sum(excess * margin), sum(excess))",
        """array(array(sum(spread * margin * margin), sum(spread * margin)),
                 array(sum(spread * margin), sum(spread)))""",
    ).first()
