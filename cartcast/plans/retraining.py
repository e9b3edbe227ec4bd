"""End-to-end batch pipeline from raw CSV to a promoted model, and drift-triggered retraining.

Each stage writes its output to a separate store under the run folder. Rerunning with the same
folder skips stages that have already committed. A failed stage raises an exception, so its
downstream stages do not run.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.columns import create_literal_df, union_all
from cartcast.operators.boosting import BoostingSettings
from cartcast.operators.decay import DriftThresholds, compute_decay_signals
from cartcast.operators.events import usable_events
from cartcast.operators.examples import ExampleSettings
from cartcast.operators.halving import SearchSettings
from cartcast.plans.evaluation import measure_models
from cartcast.plans.event_log import preprocess
from cartcast.plans.feature_store import (
    build_snapshots,
    load_online_store,
    read_snapshots,
)
from cartcast.plans.promotion import (
    GateDecision,
    GatePolicy,
    promote,
    load_saved_metrics,
    run_gate,
)
from cartcast.plans.training import train_baseline, tune_and_refit
from cartcast.plans.training_set import build_training_set, read_splits
from cartcast.session import run_in_parallel
from cartcast.sources.models import load_saved_model
from cartcast.sources.store import Replace, Store

_SUMMARY_SCHEMA = (
    "model_name string, events bigint, users bigint, items bigint, pairs bigint, "
    "train_rows bigint, val_rows bigint, test_rows bigint, val_pr_auc double, promoted boolean"
)
_SIGNAL_SCHEMA = (
    "signal string, value double, noise double, max_allowed double, triggered boolean"
)


@dataclass(frozen=True)
class RetrainSettings:
    """Settings for all pipeline stages. Hyperparameter tuning runs only if ``search`` is set."""

    examples: ExampleSettings = ExampleSettings()
    boosting: BoostingSettings = BoostingSettings()
    search: SearchSettings | None = None
    gate: GatePolicy = GatePolicy()


@dataclass(frozen=True)
class _PipelineRun:
    spark: SparkSession
    folder: str

    def output(self, stage: str) -> Store:
        return Store.open(self.spark, f"{self.folder}/{stage}")

    def stage(
        self, name: str, job: Callable[..., Store], *args: Any, **kwargs: Any
    ) -> Store:
        store = self.output(name)
        return store if store.version else job(*args, output=store.path, **kwargs)


def retrain_and_promote(
    lines: DataFrame,
    run_folder: str,
    online_store: str,
    registry: str,
    settings: RetrainSettings = RetrainSettings(),
    clock: datetime | None = None,
) -> Store:
    """Preprocess a delivery, then train, gate and promote a model while refreshing the online store.

    The online store is loaded up to ``clock``, which defaults to the current time. A model that
    fails the quality gate is not promoted. Returns a store with the single-row ``summary`` table.
    """
    spark = lines.sparkSession
    run = _PipelineRun(spark, str(run_folder))
    events = run.stage("log", preprocess, lines).read("events")

    def refresh_features() -> Store:
        snapshot_store = run.stage("snapshots", build_snapshots, events)
        end = clock or datetime.now(timezone.utc)
        load_online_store(
            read_snapshots(snapshot_store), Store.open(spark, online_store), end
        )
        return snapshot_store

    train = partial(_train_and_promote, run, events, registry, settings)
    snapshots, decision = run_in_parallel(spark, [refresh_features, train])

    entity_counts = snapshots.row_counts()
    split_counts = run.output("training_set").row_counts()
    summary = {
        "model_name": decision.model_name,
        "events": events.count(),
        "users": entity_counts["user"],
        "items": entity_counts["item"],
        "pairs": entity_counts["user_item"],
        **{f"{name}_rows": row_count for name, row_count in split_counts.items()},
        "val_pr_auc": run.output("baseline").notes["metrics"].get("val_pr_auc"),
        "promoted": decision.passed,
    }
    summary_write = Replace(
        "summary", create_literal_df(spark, [summary], _SUMMARY_SCHEMA)
    )
    return run.output("summary").commit(summary_write, **summary)


def retrain_on_drift(
    log: DataFrame,
    request_log: DataFrame,
    run_folder: str,
    registry: str,
    limits: DriftThresholds = DriftThresholds(),
    settings: RetrainSettings = RetrainSettings(),
) -> Store:
    """Check the production model for decay and retrain if any signal exceeds its threshold.

    The new model is promoted only if it performs at least as well as the production model on the
    same week. Returns a store with the ``report`` table, which lists each signal and the retraining
    outcome.
    """
    spark = log.sparkSession
    run = _PipelineRun(spark, str(run_folder))
    registry_store = Store.open(spark, registry)
    signal_store = run.stage(
        "signals",
        detect_model_decay,
        log,
        request_log,
        registry_store,
        limits,
        settings.examples,
    )

    decision = None
    if signal_store.notes["decayed"]:
        eval_split = "test" if settings.search and settings.gate.prefer_tuned else "val"
        splits = run.stage(
            "training_set", build_training_set, log, settings=settings.examples
        )
        champion = load_saved_model(
            Store.open(spark, registry, signal_store.notes["registry_version"])
        )
        champion_metrics = measure_models(read_splits(splits, eval_split), [champion])[
            champion.name
        ]
        champion_pr_auc = champion_metrics.get(f"{eval_split}_pr_auc") or 0.0
        gate = replace(
            settings.gate, minimum=max(settings.gate.minimum, champion_pr_auc)
        )
        decision = _train_and_promote(run, log, registry, replace(settings, gate=gate))

    outcome_columns = {
        "retrained": F.lit(decision is not None),
        "required_pr_auc": F.lit(decision and decision.minimum).cast("double"),
        "new_pr_auc": F.lit(decision and decision.metric_value).cast("double"),
        "promoted": F.lit(decision is not None and decision.passed),
    }
    report_write = Replace(
        "report", signal_store.read("signals").withColumns(outcome_columns)
    )
    return run.output("report").commit(report_write)


def detect_model_decay(
    log: DataFrame,
    request_log: DataFrame,
    registry: Store,
    limits: DriftThresholds,
    settings: ExampleSettings,
    output: str,
) -> Store:
    """Write the production model's ``signals`` table and set ``decayed`` if any signal triggered."""
    model = load_saved_model(registry)
    tested_until_iso = registry.notes.get("tested_until")
    tested_until = tested_until_iso and datetime.fromisoformat(tested_until_iso)
    signals = compute_decay_signals(
        usable_events(log), request_log, model, tested_until, limits, settings
    )
    rows = [{**signal._asdict(), "triggered": signal.triggered} for signal in signals]
    return Store.open(registry.spark, output).commit(
        Replace("signals", create_literal_df(registry.spark, rows, _SIGNAL_SCHEMA)),
        decayed=any(signal.triggered for signal in signals),
        registry_version=registry.version,
    )


def _train_and_promote(
    run: _PipelineRun, log: DataFrame, registry: str, settings: RetrainSettings
) -> GateDecision:
    splits = run.stage(
        "training_set", build_training_set, log, settings=settings.examples
    )
    run_baseline = partial(
        run.stage, "baseline", train_baseline, splits, settings=settings.boosting
    )
    tuned_stores = []
    if settings.search:
        tuning_args = (splits, run.output("tuning").path, run_baseline)
        tuned_stores.append(
            run.stage("tuned", tune_and_refit, *tuning_args, search=settings.search)
        )
    candidates = [run_baseline(), *tuned_stores]

    trees = union_all(candidate.read("trees") for candidate in candidates)
    gate_store = run.stage(
        "gate", run_gate, trees, load_saved_metrics(candidates), [settings.gate]
    )
    decision = GateDecision(**gate_store.notes["decisions"][0])
    promotion_store = run.output("promotion")
    if decision.passed and not promotion_store.version:
        registry_store = Store.open(run.spark, registry)
        tested_until = candidates[0].notes["tested_until"]
        updated_registry = promote(
            trees, decision, registry_store, run.folder, tested_until
        )
        promotion_store.commit(registry_version=updated_registry.version)
    return decision
