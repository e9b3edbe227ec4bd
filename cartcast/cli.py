"""Purchase prediction and recommendation jobs. Each prints a JSON report of what it stored."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone
from functools import partial
from importlib import import_module
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartcast import schemas
from cartcast.errors import CartcastError, InputError
from cartcast.operators.backtest import DEFAULT_KS
from cartcast.operators.boosting import BoostingSettings
from cartcast.operators.decay import DriftThresholds
from cartcast.operators.examples import ExampleSettings
from cartcast.operators.halving import SearchSettings
from cartcast.operators.ingest import FILE_REPORT
from cartcast.operators.retrieval import DEFAULT_TOP_K, IndexSettings
from cartcast.operators.scoring import TreeModel
from cartcast.operators.serving import DEFAULT_THRESHOLD
from cartcast.plans import (
    evaluation,
    event_log,
    feature_store,
    monitoring,
    promotion,
    retraining,
    retrieval,
    serving,
    training,
    training_set,
)
from cartcast.plans.promotion import GatePolicy
from cartcast.plans.retraining import RetrainSettings
from cartcast.session import build_session
from cartcast.sources.csv_files import read_csv_lines
from cartcast.sources.dataset import read_parquet
from cartcast.sources.index_files import load_saved_index
from cartcast.sources.models import load_model, load_saved_model
from cartcast.sources.store import Replace, Store
from cartcast.sources.topics import (
    BATCH_BYTES_SETTING,
    DEFAULT_BATCH_MESSAGES,
    FileTopic,
    KafkaTopic,
    Topic,
    stream_parquet,
)
from cartcast.streaming.events import start_event_ingestion
from cartcast.streaming.labels import start_labelling
from cartcast.streaming.live_state import start_event_scoring, start_live_state
from cartcast.streaming.monitoring import (
    start_latency_percentiles,
    start_serving_metrics,
)
from cartcast.streaming.retrieval import start_popular_items, start_recent_items
from cartcast.streaming.runner import await_all
from cartcast.streaming.serving import ServingStores, start_service

T = TypeVar("T")

# Options without a default are required.
_OPTIONS: dict[str, dict[str, Any]] = {
    "csv": {"help": "delivered CSV files: a file, a folder or a pattern"},
    "log": {"help": "the event log: a store, or plain Parquet"},
    "request-log": {"help": "the service's request log, as Parquet"},
    "requests": {"help": "the requests, as Parquet"},
    "predict-requests": {"help": "the folder that prediction requests arrive in"},
    "recommend-requests": {"help": "the folder that recommendation requests arrive in"},
    "output": {"help": "the store to write to"},
    "training-set": {"help": "the store that 'training-set' wrote"},
    "tuning": {"help": "the store that 'tune' wrote"},
    "baseline": {"help": "the store that 'train' wrote"},
    "snapshots": {"help": "the store that 'snapshots' wrote"},
    "online-store": {"help": "the online store"},
    "registry": {"help": "the store of production models"},
    "run": {"help": "this run's folder; give it again to resume"},
    "service": {
        "help": "the folder with the stores registry, snapshots, index and live_state"
    },
    "model": {"help": "a saved model, the registry, or a Parquet table of trees"},
    "model-name": {
        "default": training.BASELINE,
        "help": "which model of a table of trees",
    },
    "topic": {"help": "a folder of messages, or with --kafka a topic name"},
    "kafka": {"default": None, "help": "Kafka bootstrap servers"},
    "partition": {"default": None, "type": int, "help": "read only this partition"},
    "start": {"default": "earliest", "choices": ["earliest", "latest"]},
    "interval": {
        "default": None,
        "help": "keep running, e.g. '10 seconds'; else catch up and end",
    },
    "batch-bytes": {
        "default": None,
        "type": int,
        "help": "the most that a batch of files holds",
    },
    "batch-messages": {
        "default": DEFAULT_BATCH_MESSAGES,
        "type": int,
        "help": "the most at once",
    },
    "producer": {
        "default": event_log.LOG_PRODUCER_ID,
        "help": "who numbered the log's events",
    },
    "threshold": {
        "default": DEFAULT_THRESHOLD,
        "type": float,
        "help": "the least score of a yes",
    },
    "documents": {"help": "a candidate index as JSON: a file or a folder"},
    "clock": {
        "default": None,
        "type": datetime.fromisoformat,
        "help": "instead of the present",
    },
    "gzip": {"default": False, "action": "store_true"},
    "tuning-trials": {
        "default": 0,
        "type": int,
        "help": "also tune, with this many trials",
    },
    "top-k": {"default": DEFAULT_TOP_K, "type": int},
    "k": {"default": DEFAULT_KS, "type": int, "nargs": "+"},
    "days": {
        "default": 7.0,
        "type": float,
        "help": "the length of the backtest's period",
    },
    "test-split": {
        "default": None,
        "help": "a training set whose test week replaces --days",
    },
    "name": {
        "help": "a function of cartcast.queries, such as monitoring.feature_drift"
    },
    "data-dir": {"help": "the dataset folder"},
}
_TOPIC_OPTIONS = "topic kafka partition start batch-bytes batch-messages"


class _CommandContext(argparse.Namespace):
    """Parsed command-line options, with helpers to load the inputs they refer to."""

    spark: SparkSession

    def settings(self, settings_cls: type[T]) -> T:
        return settings_cls(
            **{field.name: getattr(self, field.name) for field in fields(settings_cls)}
        )

    def retrain_settings(self) -> RetrainSettings:
        search = (
            SearchSettings(self.tuning_trials, seed=self.seed)
            if self.tuning_trials
            else None
        )
        examples = self.settings(ExampleSettings)
        boosting = self.settings(BoostingSettings)
        return RetrainSettings(examples, boosting, search, self.settings(GatePolicy))

    def now(self) -> datetime:
        return self.clock or datetime.now(timezone.utc)

    def store(self, path: str) -> Store:
        return Store.open(self.spark, path)

    def lines(self) -> DataFrame:
        return read_csv_lines(self.spark, self.csv)

    def events(self) -> DataFrame:
        if (log_store := self.store(self.log)).version:
            return log_store.read("events")
        return read_parquet(self.spark, self.log, schemas.EVENT_LOG_SCHEMA)

    def served(self) -> DataFrame:
        return read_parquet(self.spark, self.request_log, schemas.REQUEST_LOG_SCHEMA)

    def scorer(self) -> TreeModel:
        if (model_store := self.store(self.model)).version:
            return load_saved_model(model_store)
        trees_df = read_parquet(self.spark, self.model, schemas.MODEL_TREES_SCHEMA)
        return load_model(trees_df, self.model_name)

    def messages(self) -> Topic:
        topic_args = (self.topic, self.partition, self.start, self.batch_messages)
        return (
            KafkaTopic(self.kafka, *topic_args)
            if self.kafka
            else FileTopic(*topic_args)
        )

    def follow(self, start_query: Callable[..., StreamingQuery]) -> Store:
        await_all(start_query(output=self.output, interval=self.interval))
        return self.store(self.output)


_CommandHandler = Callable[[_CommandContext], Store]
_COMMANDS: list[tuple[str, _CommandHandler, list[str], Sequence[type]]] = []


def _command(
    name: str, options: str, *settings: type
) -> Callable[[_CommandHandler], _CommandHandler]:
    """Register a subcommand with the named ``_OPTIONS`` plus one option per ``settings`` field."""

    def register(handler: _CommandHandler) -> _CommandHandler:
        _COMMANDS.append((name, handler, options.split(), settings))
        return handler

    return register


@_command("check-files", "csv output")
def _check_files(call: _CommandContext) -> Store:
    """Validate the header of each CSV file without loading any events."""
    report_df = event_log.validate_delivery(call.lines()).select(*FILE_REPORT)
    return call.store(call.output).commit(Replace("files", report_df))


@_command("preprocess", "csv output")
def _preprocess(call: _CommandContext) -> Store:
    """Overwrite the stored event log with cleaned events from CSV files."""
    return event_log.preprocess(call.lines(), call.output)


@_command("append", "csv output")
def _append(call: _CommandContext) -> Store:
    """Append CSV files that have not been ingested yet to the stored event log."""
    return event_log.append_delivery(call.lines(), call.output)


@_command("publish", f"log {_TOPIC_OPTIONS} output clock producer")
def _publish(call: _CommandContext) -> Store:
    """Publish logged events that are missing from the topic, quarantining invalid ones."""
    topic = call.messages()
    return event_log.publish_log(
        call.events(), topic, call.output, call.now(), call.producer
    )


@_command("publish-files", f"csv {_TOPIC_OPTIONS} output clock")
def _publish_files(call: _CommandContext) -> Store:
    """Publish CSV events that are missing from the topic, using one producer ID per file."""
    return event_log.publish_delivery(
        call.lines(), call.messages(), call.output, call.now()
    )


@_command("training-set", "log output", ExampleSettings)
def _build_training_set(call: _CommandContext) -> Store:
    """Build the train, validation and test splits."""
    settings = call.settings(ExampleSettings)
    return training_set.build_training_set(call.events(), call.output, settings)


@_command("examples", "log output", ExampleSettings)
def _build_examples(call: _CommandContext) -> Store:
    """Store all labelled examples without downsampling so that they can be backfilled."""
    return training_set.store_examples(
        call.events(), call.output, call.settings(ExampleSettings)
    )


@_command("backfill", "csv output")
def _backfill(call: _CommandContext) -> Store:
    """Backfill the stored examples from late-arriving CSV files."""
    return training_set.backfill_examples(call.lines(), call.output)


@_command("snapshots", "log output")
def _build_snapshots(call: _CommandContext) -> Store:
    """Build the user, item and user-item feature snapshots."""
    return feature_store.build_snapshots(call.events(), call.output)


@_command("merge-snapshots", "csv snapshots")
def _merge_snapshots(call: _CommandContext) -> Store:
    """Incrementally update the snapshots from new CSV files."""
    return feature_store.merge_delivery(call.lines(), call.snapshots)


@_command("load-online", "snapshots online-store clock")
def _load_online(call: _CommandContext) -> Store:
    """Upsert the snapshots that changed since the online store's previous load."""
    snapshots = feature_store.read_snapshots(call.store(call.snapshots))
    return feature_store.load_online_store(
        snapshots, call.store(call.online_store), call.now()
    )


@_command("index", "log output gzip", IndexSettings)
def _build_index(call: _CommandContext) -> Store:
    """Build the candidate index."""
    settings = call.settings(IndexSettings)
    return retrieval.build_candidate_index(
        call.events(), call.output, settings, call.gzip
    )


@_command("import-index", "documents output")
def _import_index(call: _CommandContext) -> Store:
    """Import an externally built candidate index for serving."""
    return retrieval.import_index(call.spark, call.documents, call.output)


@_command("train", "training-set output", BoostingSettings)
def _train(call: _CommandContext) -> Store:
    """Train, evaluate and save the baseline model."""
    splits = call.store(call.training_set)
    return training.train_baseline(splits, call.output, call.settings(BoostingSettings))


@_command("tune", "training-set output", SearchSettings)
def _tune(call: _CommandContext) -> Store:
    """Run a hyperparameter search, recording every trial."""
    return training.tune(
        call.store(call.training_set), call.output, call.settings(SearchSettings)
    )


@_command("refit", "training-set tuning baseline output")
def _refit(call: _CommandContext) -> Store:
    """Refit on the combined train and validation splits with the best hyperparameters."""
    stores = map(call.store, (call.training_set, call.tuning, call.baseline))
    return training.refit_best(*stores, call.output)


@_command("promote", "model registry", GatePolicy)
def _promote(call: _CommandContext) -> Store:
    """Promote a saved model to production if it passes the quality gate."""
    model_store = call.store(call.model)
    trees_df = model_store.read("trees")
    decision = call.settings(GatePolicy).decide(
        promotion.load_saved_metrics([model_store])
    )
    tested_until = model_store.notes.get("tested_until")
    return promotion.promote(
        trees_df, decision, call.store(call.registry), tested_until=tested_until
    )


_RETRAIN_SETTINGS = (ExampleSettings, BoostingSettings, GatePolicy)


@_command(
    "retrain", "csv run online-store registry tuning-trials clock", *_RETRAIN_SETTINGS
)
def _retrain(call: _CommandContext) -> Store:
    """Run the full pipeline, from CSV ingestion to online store loading and model promotion."""
    paths = (call.run, call.online_store, call.registry)
    settings = call.retrain_settings()
    return retraining.retrain_and_promote(call.lines(), *paths, settings, call.now())


@_command(
    "watch",
    "log request-log run registry tuning-trials",
    DriftThresholds,
    *_RETRAIN_SETTINGS,
)
def _monitor_model(call: _CommandContext) -> Store:
    """Retrain and promote if the production model has drifted."""
    thresholds = call.settings(DriftThresholds)
    settings = call.retrain_settings()
    return retraining.retrain_on_drift(
        call.events(), call.served(), call.run, call.registry, thresholds, settings
    )


@_command("predict", "requests service output threshold")
def _predict(call: _CommandContext) -> Store:
    """Serve a batch of prediction requests."""
    stores = ServingStores.under(call.service)
    requests_df = read_parquet(
        call.spark, call.requests, schemas.PREDICT_REQUESTS_SCHEMA
    )
    model = load_saved_model(call.store(stores.registry))
    sources = stores.feature_sources(call.spark)
    return serving.serve_predictions(
        requests_df, model, sources, call.output, call.threshold
    )


@_command("recommend", "requests service output threshold")
def _recommend(call: _CommandContext) -> Store:
    """Serve a batch of recommendation requests."""
    stores = ServingStores.under(call.service)
    requests_df = read_parquet(
        call.spark, call.requests, schemas.RECOMMEND_REQUESTS_SCHEMA
    )
    model = load_saved_model(call.store(stores.registry))
    sources = stores.feature_sources(call.spark)
    index = (
        load_saved_index(index_store)
        if (index_store := call.store(stores.index)).version
        else None
    )
    return serving.serve_recommendations(
        requests_df, model, index, sources, call.output, call.threshold
    )


@_command("recommend-all", "log model model-name output top-k", IndexSettings)
def _recommend_all(call: _CommandContext) -> Store:
    """Precompute the top-k recommendations for every known user."""
    return serving.recommend_for_all_users(
        call.events(),
        call.scorer(),
        call.output,
        call.top_k,
        call.settings(IndexSettings),
    )


@_command("evaluate", "log model model-name output k days test-split", IndexSettings)
def _evaluate(call: _CommandContext) -> Store:
    """Backtest a model's recommendations, by default on the last week of the event log."""
    settings = call.settings(IndexSettings)
    splits = call.test_split and call.store(call.test_split)
    return evaluation.evaluate_recommender(
        call.events(), call.scorer(), call.output, call.k, settings, call.days, splits
    )


@_command(
    "evaluate-neighbours", "log training-set model model-name output k", IndexSettings
)
def _evaluate_neighbours(call: _CommandContext) -> Store:
    """Backtest candidate pools with and without co-occurring items on the test split's week."""
    settings = call.settings(IndexSettings)
    splits = call.store(call.training_set)
    return evaluation.evaluate_neighbours(
        call.events(), splits, call.scorer(), call.output, call.k, settings
    )


@_command("dashboard", "request-log output threshold")
def _build_dashboard(call: _CommandContext) -> Store:
    """Compute the time series for the service dashboard."""
    return monitoring.publish_dashboard(
        call.served(), call.output, threshold=call.threshold
    )


@_command("live-state", f"{_TOPIC_OPTIONS} service interval")
def _stream_live_state(call: _CommandContext) -> Store:
    """Update the service's live state from the topic."""
    state_path = ServingStores.under(call.service).live_state
    await_all(start_live_state(call.spark, call.messages(), state_path, call.interval))
    return call.store(state_path)


@_command("land", f"{_TOPIC_OPTIONS} output interval")
def _ingest_events(call: _CommandContext) -> Store:
    """Ingest the topic as typed events, quarantining invalid messages."""
    return call.follow(partial(start_event_ingestion, call.spark, call.messages()))


@_command("label", f"{_TOPIC_OPTIONS} output interval")
def _label_events(call: _CommandContext) -> Store:
    """Label streaming views and cart adds as matching purchases arrive."""
    return call.follow(partial(start_labelling, call.spark, call.messages()))


@_command("score-events", f"{_TOPIC_OPTIONS} model model-name output interval")
def _score_events(call: _CommandContext) -> Store:
    """Score streaming views and cart adds as they arrive."""
    return call.follow(
        partial(start_event_scoring, call.spark, call.messages(), call.scorer())
    )


@_command("recent-items", f"log {_TOPIC_OPTIONS} output interval")
def _stream_recent_items(call: _CommandContext) -> Store:
    """Update each user's recent items from the topic."""
    return call.follow(partial(start_recent_items, call.events(), call.messages()))


@_command("popular-items", f"{_TOPIC_OPTIONS} output interval")
def _stream_popular_items(call: _CommandContext) -> Store:
    """Update the most popular items per hour from the topic."""
    return call.follow(partial(start_popular_items, call.spark, call.messages()))


@_command("serving-metrics", "request-log output threshold batch-bytes interval")
def _stream_serving_metrics(call: _CommandContext) -> Store:
    """Aggregate traffic, error and score metrics from the request log in five-minute windows."""
    request_log_df = stream_parquet(
        call.spark, call.request_log, schemas.REQUEST_LOG_SCHEMA
    )
    return call.follow(
        partial(start_serving_metrics, request_log_df, threshold=call.threshold)
    )


@_command("latency", "request-log output batch-bytes interval")
def _stream_latency(call: _CommandContext) -> Store:
    """Compute latency percentiles from the request log in five-minute windows."""
    request_log_df = stream_parquet(
        call.spark, call.request_log, schemas.REQUEST_LOG_SCHEMA
    )
    return call.follow(partial(start_latency_percentiles, request_log_df))


@_command(
    "serve",
    f"{_TOPIC_OPTIONS} predict-requests recommend-requests service interval threshold",
)
def _serve(call: _CommandContext) -> Store:
    """Consume the topic and serve both request streams, hot-reloading models and indexes."""
    stores = ServingStores.under(call.service)
    request_streams = (
        stream_parquet(
            call.spark, call.predict_requests, schemas.PREDICT_REQUESTS_SCHEMA
        ),
        stream_parquet(
            call.spark, call.recommend_requests, schemas.RECOMMEND_REQUESTS_SCHEMA
        ),
    )
    options = (call.service, call.interval, call.threshold)
    await_all(*start_service(call.messages(), *request_streams, stores, *options))
    return call.store(stores.live_state)


@_command("query", "name data-dir output")
def _run_query(call: _CommandContext) -> Store:
    """Run a named query on a dataset directory and store its result."""
    module_name, _, function_name = call.name.partition(".")
    try:
        query = getattr(
            import_module(f"cartcast.queries.{module_name}"), function_name, None
        )
    except ModuleNotFoundError:
        query = None
    if not inspect.isfunction(query):
        raise InputError(f"There is no query called {call.name}")
    return call.store(call.output).commit(
        Replace("result", query(call.spark, call.data_dir))
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, handler, options, settings in _COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(job=handler)
        for option in options:
            spec = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in spec, **spec
            )
        defaults = {
            field.name: field.default for cls in settings for field in fields(cls)
        }
        for field_name, default in defaults.items():
            kwargs = (
                {"action": "store_true"}
                if default is False
                else {"type": type(default)}
            )
            flag = "--" + field_name.replace("_", "-")
            subparser.add_argument(
                flag, default=default, help=f"default: {default}", **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return the exit status."""
    call = _build_parser().parse_args(argv, _CommandContext())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)
    call.spark = spark or build_session()
    if getattr(call, "batch_bytes", None):
        call.spark.conf.set(BATCH_BYTES_SETTING, call.batch_bytes)
    try:
        print(json.dumps(call.job(call).report(), indent=2))
    except CartcastError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
