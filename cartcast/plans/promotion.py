"""Model quality gate and promotion to the model registry used by serving.

The registry is a ``Store``: its latest version is in production, and earlier ones remain loadable.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from cartcast.errors import QualityGateError
from cartcast.functions.columns import create_literal_df
from cartcast.plans.evaluation import Metrics
from cartcast.plans.training import BASELINE, TUNED
from cartcast.sources.models import load_model, save_model
from cartcast.sources.store import Replace, Store

# The tuned model was refitted on the validation split, so it must be evaluated on the test split.
GATE_METRICS = {BASELINE: "val_pr_auc", TUNED: "final_test_pr_auc"}

_DECISION_SCHEMA = (
    "prefer_tuned boolean, minimum double, model_name string, metric_name string, "
    "metric_value double, passed boolean"
)


@dataclass(frozen=True)
class GateDecision:
    """The model selected by a policy, and whether its metric met the minimum."""

    prefer_tuned: bool
    minimum: float
    model_name: str
    metric_name: str
    metric_value: float | None
    passed: bool


@dataclass(frozen=True)
class GatePolicy:
    """Specifies which model to select and the minimum average precision it must reach."""

    prefer_tuned: bool = False
    minimum: float = 0.0

    def decide(self, metrics: Mapping[str, Metrics]) -> GateDecision:
        """Check the selected model against the minimum. Models are not compared with each other."""
        name = TUNED if self.prefer_tuned and TUNED in metrics else BASELINE
        value = metrics.get(name, {}).get(GATE_METRICS[name])
        passed = value is not None and value >= self.minimum
        return GateDecision(
            self.prefer_tuned, self.minimum, name, GATE_METRICS[name], value, passed
        )


def load_saved_metrics(model_stores: Iterable[Store]) -> dict[str, Metrics]:
    """Return the metrics saved with each model, keyed by model name."""
    return {
        store.notes["model_name"]: store.notes.get("metrics", {})
        for store in model_stores
    }


def run_gate(
    trees: DataFrame,
    metrics: Mapping[str, Metrics],
    policies: Sequence[GatePolicy],
    output: str,
) -> Store:
    """Write each policy's decision to ``decisions``. Raises if a selected model fails to load."""
    spark = trees.sparkSession
    decisions = [asdict(policy.decide(metrics)) for policy in policies]
    for name in {decision["model_name"] for decision in decisions}:
        load_model(trees, name)
    replace_decisions = Replace(
        "decisions", create_literal_df(spark, decisions, _DECISION_SCHEMA)
    )
    return Store.open(spark, output).commit(replace_decisions, decisions=decisions)


def promote(
    trees: DataFrame,
    decision: GateDecision,
    registry: Store,
    origin: str | None = None,
    tested_until: str | None = None,
) -> Store:
    """Register the selected model as the next version. Raises if it failed the gate or won't load.

    ``origin`` identifies the run that produced the model. Promoting with the production model's
    origin is a no-op, which makes reruns idempotent. ``tested_until`` is the saved model's note of
    the same name; later performance decay checks use the week ending then as their baseline.
    """
    if not decision.passed:
        raise QualityGateError(
            f"Model '{decision.model_name}' has {decision.metric_name} {decision.metric_value}; "
            f"promotion needs at least {decision.minimum}"
        )
    if origin is not None and registry.notes.get("origin") == origin:
        return registry
    model = load_model(trees, decision.model_name)
    return save_model(
        registry,
        model,
        decision=asdict(decision),
        origin=origin,
        tested_until=tested_until,
    )
