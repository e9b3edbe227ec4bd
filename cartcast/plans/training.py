"""Jobs that train the purchase model on a stored training set: baseline, tuning and final refit."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from cartcast.functions.columns import create_literal_df
from cartcast.operators.binning import TrainingVectors, training_vectors
from cartcast.operators.boosting import (
    SETTINGS_SCHEMA,
    BoostingSettings,
    Nodes,
    as_model,
    fit_trees,
    further_trees,
    positive_weight,
)
from cartcast.operators.classification import classifier_metrics, gains_over
from cartcast.operators.halving import Curve, SearchSettings, Standings
from cartcast.operators.scoring import TreeModel, score_with_models
from cartcast.plans.evaluation import measure_models
from cartcast.plans.training_set import read_splits
from cartcast.sources.models import load_model, save_model, load_saved_model
from cartcast.sources.store import Replace, Store
from cartcast.sources.trial_ledger import MEASURES_SCHEMA, TrialLedger
from cartcast.speculation import Speculator

logger = logging.getLogger(__name__)

BASELINE, TUNED = "baseline", "tuned"

_TRIALS_SCHEMA = f"trial int, {SETTINGS_SCHEMA}, trees_fitted int, {MEASURES_SCHEMA}, is_best boolean"


def train_baseline(
    training_set: Store, output: str, settings: BoostingSettings = BoostingSettings()
) -> Store:
    """Fit a model on the train split and save it with its settings and val and test metrics."""
    train_df = read_splits(training_set, "train")
    holdout_df = read_splits(training_set, "val", "test")
    class_weight = positive_weight(train_df)
    model = _fit_model(training_vectors(train_df, class_weight), settings, BASELINE)
    return save_model(
        Store.open(training_set.spark, output),
        model,
        settings=asdict(settings),
        class_weight=class_weight,
        metrics=measure_models(holdout_df, [model])[BASELINE],
        tested_until=training_set.notes.get("latest_example"),
    )


def tune(
    training_set: Store,
    output: str,
    search: SearchSettings = SearchSettings(),
    on_progress: Callable[[Standings], None] = lambda standings: None,
) -> Store:
    """Tune hyperparameters by successive halving, fitting on train and evaluating on val.

    The test split is not used. Each completed fit is checkpointed to the ``ledger`` store under
    ``output``, so a rerun executes only the missing fits, and a fit with more trees warm-starts from
    its trial's saved trees. While the last fits of a rung are running, the leading trials start
    their next-rung fits speculatively; these are cancelled if the trials are outranked.
    ``on_progress`` is called with the standings whenever they change.

    Saves the best trial's model and settings, and writes all trials to the ``trials`` table.
    """
    spark = training_set.spark
    train_df = read_splits(training_set, "train")
    val_df = read_splits(training_set, "val")
    ledger = TrialLedger(Store.open(spark, f"{output}/ledger"), training_set, search)
    class_weight = positive_weight(train_df)
    vectors = training_vectors(train_df, class_weight)
    deadline = time.monotonic() + search.time_limit_sec

    def run_trial(params: BoostingSettings) -> tuple[TreeModel, Curve]:
        trial_vectors = vectors.shared_among(search.side_by_side(params.n_trees))
        if initial_trees := ledger.head(params):
            model = as_model(
                [*initial_trees, *further_trees(trial_vectors, params, initial_trees)],
                TUNED,
            )
        else:
            model = _fit_model(trial_vectors, params)
        truncated_models = [
            model.first(n, str(n)) for n in search.lengths(params.n_trees)
        ]
        return model, {
            int(n): metrics
            for n, metrics in measure_models(val_df, truncated_models).items()
        }

    with Speculator(spark, run_trial) as executor:
        while True:
            standings = ledger.standings()
            on_progress(standings)
            running = [
                params for params in standings.open_fits if params in executor.started
            ]
            pending = [
                params for params in standings.open_fits if params not in running
            ]
            free_slots = search.parallel_fits - len(running)
            if time.monotonic() >= deadline:
                free_slots = 0 if running or standings.trials else 1
            executor.want(running + pending[:free_slots])
            if not executor.started:
                break
            params, (model, curve) = executor.take_first()
            ledger.record(params, model, curve)
            logger.info("Fitted %s: %s", params, curve[params.n_trees])

    best_trial = standings.best
    records = [
        {
            "trial": trial_number,
            "trees_fitted": trial.fit.n_trees,
            "is_best": trial is best_trial,
        }
        | asdict(trial.settings)
        | trial.measures
        for trial_number, trial in enumerate(standings.trials)
    ]
    return save_model(
        Store.open(spark, output),
        ledger.model(best_trial.fit).first(best_trial.settings.n_trees, TUNED),
        Replace("trials", create_literal_df(spark, records, _TRIALS_SCHEMA)),
        settings=asdict(best_trial.settings),
        class_weight=class_weight,
        objective=search.objective,
        metrics=best_trial.measures,
    )


def refit_best(
    training_set: Store, tuning: Store, baseline: Store, output: str
) -> Store:
    """Refit with the best hyperparameters on train and val, using the train split's class weight.

    Saves the final model with its test metrics. The ``gains`` table compares the best trial with the
    baseline on test. Both were fitted on train only, so the gain is due to the hyperparameters.
    """
    final_model = _fit_model(
        _final_training_vectors(training_set),
        BoostingSettings(**tuning.notes["settings"]),
    )
    return _save_final_model(final_model, training_set, tuning, baseline, output)


def tune_and_refit(
    training_set: Store,
    tuning_output: str,
    baseline: Callable[[], Store],
    output: str,
    search: SearchSettings = SearchSettings(),
) -> Store:
    """Produce the same results as ``tune`` then ``refit_best``, in about the time of tuning alone.

    A fit is a long sequence of short jobs that leaves most of the cluster idle, so ``baseline`` and
    speculative refits of the remaining candidate settings run concurrently with the search. A refit
    is cancelled when its settings are eliminated or need a different number of trees. Its completed
    trees are cached for the next refit, so the winning refit never restarts from scratch and is
    only awaited up to its best tree count.
    """
    spark = training_set.spark
    vectors = _final_training_vectors(training_set)
    tree_cache: dict[BoostingSettings, list[Nodes]] = {}

    def refit(params: BoostingSettings) -> list[Nodes]:
        trees = tree_cache.setdefault(replace(params, n_trees=0), [])
        initial_trees = list(trees)
        for tree_index, tree in enumerate(
            further_trees(vectors, params, initial_trees), len(initial_trees)
        ):
            # Assign by slice because a cancelled refit may have just added the same tree.
            trees[tree_index : tree_index + 1] = [tree]
        return trees[: params.n_trees]

    with Speculator(spark, lambda _: baseline()) as baseline_executor, Speculator(
        spark, refit
    ) as refit_executor:

        def schedule_refits(standings: Standings) -> None:
            refit_executor.want(_minimal_covering_settings(standings.contenders))

        baseline_executor.want([BASELINE])
        tuning = tune(training_set, tuning_output, search, schedule_refits)
        best_params = BoostingSettings(**tuning.notes["settings"])
        refit_executor.want([best_params])
        final_model = as_model(refit_executor.take(best_params), TUNED)
        return _save_final_model(
            final_model, training_set, tuning, baseline_executor.take(BASELINE), output
        )


def _fit_model(
    vectors: TrainingVectors, settings: BoostingSettings, name: str = TUNED
) -> TreeModel:
    return load_model(fit_trees(vectors, settings, name), name)


def _final_training_vectors(training_set: Store) -> TrainingVectors:
    class_weight = positive_weight(read_splits(training_set, "train"))
    return training_vectors(read_splits(training_set, "train", "val"), class_weight)


def _minimal_covering_settings(
    required: Sequence[BoostingSettings],
) -> set[BoostingSettings]:
    """Return the smallest set of settings whose models contain each ``required`` model as a prefix."""
    longest_first = sorted(required, key=lambda params: -params.n_trees)
    return {
        next(params for params in longest_first if params.begins_with(target))
        for target in required
    }


def _save_final_model(
    final_model: TreeModel,
    training_set: Store,
    tuning: Store,
    baseline: Store,
    output: str,
) -> Store:
    test_df = read_splits(training_set, "test")
    scored_df = score_with_models(
        test_df, [load_saved_model(baseline), load_saved_model(tuning)]
    )
    metrics = measure_models(test_df, [final_model])[TUNED]
    return save_model(
        Store.open(training_set.spark, output),
        final_model,
        Replace(
            "gains",
            gains_over(
                classifier_metrics(scored_df, ["model_name", "split"]), BASELINE
            ),
        ),
        settings=tuning.notes["settings"],
        class_weight=tuning.notes["class_weight"],
        metrics={f"final_{name}": value for name, value in metrics.items()},
        tested_until=training_set.notes.get("latest_example"),
    )
