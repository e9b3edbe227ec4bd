"""Queries that run the streaming jobs over a dataset until all available input is processed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators.entities import union_entity_tables
from cartcast.operators.serving import RANKED_COLUMNS
from cartcast.plans.feature_store import build_snapshots
from cartcast.plans.retrieval import build_candidate_index
from cartcast.queries import inputs
from cartcast.schemas import MESSAGE_ID_COLUMNS, PAIR_KEYS
from cartcast.scratch import create_scratch_folder
from cartcast.session import run_in_parallel
from cartcast.sources.dataset import TABLE_SCHEMAS, table_path
from cartcast.sources.index_files import load_saved_index
from cartcast.sources.models import save_model
from cartcast.sources.store import Store
from cartcast.sources.topics import FileTopic, stream_parquet
from cartcast.streaming import (
    events,
    labels,
    live_state,
    monitoring,
    retrieval,
    serving,
)
from cartcast.streaming.runner import await_all


def stream_validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each live message and quarantine invalid ones with a rejection reason."""
    return events.read_validation_results(_ingest_events(spark, data_dir))


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid live messages as typed events, exactly once."""
    return _ingest_events(spark, data_dir).read("events")


def stream_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the event count and last event time per user, item and user-item pair."""
    output = create_scratch_folder(spark, "live-state")
    _consume_events(spark, data_dir, output)
    state = union_entity_tables(live_state.read_live_state(Store.open(spark, output)))
    return state.select(
        "entity_key", "kind", "event_count", "last_event_ts", "max_event_ts"
    )


def stream_scored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live view and add-to-cart event on arrival, using the state just before it."""
    output = create_scratch_folder(spark, "scored-events")
    model = inputs.production_model(spark, data_dir)
    await_all(
        live_state.start_event_scoring(spark, _event_topic(data_dir), model, output)
    )
    return Store.open(spark, output).read("scored")


def stream_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label live view and add-to-cart events as matching purchases arrive."""
    output = create_scratch_folder(spark, "labels")
    await_all(labels.start_labelling(spark, _event_topic(data_dir), output))
    return (
        Store.open(spark, output)
        .read("labels")
        .select(*MESSAGE_ID_COLUMNS, *PAIR_KEYS, "event_ts", "label")
    )


def stream_recent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the event log's recent-item lists with live events and return active users' lists."""
    output = create_scratch_folder(spark, "recent-items")
    event_log = inputs.events(spark, data_dir)
    await_all(retrieval.start_recent_items(event_log, _event_topic(data_dir), output))
    recent_items = load_saved_index(Store.open(spark, output)).recent
    return recent_items.filter("seen_live").selectExpr(
        "user_id", "recent_items AS item_ids"
    )


def stream_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top 20 items by live event weight per hourly window."""
    output = create_scratch_folder(spark, "popular-items")
    await_all(retrieval.start_popular_items(spark, _event_topic(data_dir), output))
    rankings = Store.open(spark, output).read("rankings")
    return rankings.select("window_start", "item_rank", "item_id", "weight", "events")


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve prediction requests as a stream, once live state and snapshots are fully populated."""
    stores = _populate_serving_stores(spark, data_dir, with_index=False)
    output = create_scratch_folder(spark, "predictions")
    requests = _read_table_stream(spark, data_dir, "predict_requests")
    await_all(serving.start_predictions(requests, stores, output))
    return Store.open(spark, output).read("answers").drop("model_version")


def stream_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve recommendation requests as a stream, using the saved index and live state."""
    stores = _populate_serving_stores(spark, data_dir, with_index=True)
    output = create_scratch_folder(spark, "recommendations")
    requests = _read_table_stream(spark, data_dir, "recommend_requests")
    await_all(serving.start_recommendations(requests, stores, output))
    return Store.open(spark, output).read("ranked").select(*RANKED_COLUMNS)


def stream_serving_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request log into traffic, error and score metrics per five-minute window."""
    output = create_scratch_folder(spark, "serving-metrics")
    await_all(
        monitoring.start_serving_metrics(
            _read_table_stream(spark, data_dir, "request_log"), output
        )
    )
    count_columns = ("requests", "errors", "scores", "positives")
    windows = Store.open(spark, output).read("windows")
    return windows.select("window_start", *count_columns, "mean_proba", "last_proba")


def stream_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per five-minute window without retaining every latency."""
    output = create_scratch_folder(spark, "latency")
    await_all(
        monitoring.start_latency_percentiles(
            _read_table_stream(spark, data_dir, "request_log"), output
        )
    )
    return Store.open(spark, output).read("windows")


def _event_topic(data_dir: str) -> FileTopic:
    return FileTopic(table_path(data_dir, "event_messages"))


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def _ingest_events(spark: SparkSession, data_dir: str) -> Store:
    output = create_scratch_folder(spark, "landing")
    await_all(events.start_event_ingestion(spark, _event_topic(data_dir), output))
    return Store.open(spark, output)


def _consume_events(spark: SparkSession, data_dir: str, output: str) -> None:
    await_all(live_state.start_live_state(spark, _event_topic(data_dir), output))


def _populate_serving_stores(
    spark: SparkSession, data_dir: str, with_index: bool
) -> serving.ServingStores:
    """Populate the model registry, live state, snapshots and, optionally, the candidate index."""
    stores = serving.ServingStores.under(create_scratch_folder(spark, "service"))
    event_log = inputs.events(spark, data_dir)
    model = inputs.production_model(spark, data_dir)
    actions = [
        partial(save_model, Store.open(spark, stores.registry), model),
        partial(_consume_events, spark, data_dir, stores.live_state),
        partial(build_snapshots, event_log, stores.snapshots),
    ]
    if with_index:
        actions.append(partial(build_candidate_index, event_log, stores.index))
    run_in_parallel(spark, actions)
    return stores
