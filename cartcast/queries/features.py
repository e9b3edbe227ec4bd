"""Queries for feature snapshots, the online store and request feature lookups from each source."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.times import timestamp_literal
from cartcast.operators import features, online_store
from cartcast.operators.entities import (
    split_state_by_kind,
    live_state,
    snapshots,
    union_entity_tables,
)
from cartcast.operators.history import with_history_as_of
from cartcast.plans import feature_store
from cartcast.queries import inputs
from cartcast.schemas import HISTORY_FEATURES
from cartcast.scratch import materialize, create_scratch_folder
from cartcast.sources.dataset import read_table

# Default load window. It starts at the end of the previous load, which produced the export.
EXPORTED_AT = datetime(2025, 4, 1, tzinfo=timezone.utc)
LOAD_UNTIL = datetime(2025, 5, 5, tzinfo=timezone.utc)


def build_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event count and last event time of every user, item and pair."""
    output = create_scratch_folder(spark, "snapshots")
    store = feature_store.build_snapshots(inputs.events(spark, data_dir), output)
    return union_entity_tables(feature_store.read_snapshots(store)).selectExpr(
        "kind",
        "entity_id",
        "event_count AS event_count_prev",
        "last_event_ts",
        "last_event_ts AS event_timestamp",
    )


def incremental_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the delivered files into the snapshots and return the affected entities."""
    output = create_scratch_folder(spark, "snapshots")
    feature_store.build_snapshots(inputs.events(spark, data_dir), output)
    merged_store = feature_store.merge_delivery(
        read_table(spark, data_dir, "event_csv_lines"), output
    )
    return merged_store.read("changes").withColumnRenamed(
        "event_count", "event_count_prev"
    )


def materialize_online_features(
    spark: SparkSession,
    data_dir: str,
    start: datetime = EXPORTED_AT,
    end: datetime = LOAD_UNTIL,
) -> DataFrame:
    """Upsert snapshots into a copy of the online store and report the action taken for each key."""
    exported_df = read_table(spark, data_dir, "online_features")
    store = feature_store.bootstrap_online_store(
        exported_df, create_scratch_folder(spark, "online"), start
    )
    updated_store = feature_store.load_online_store(
        snapshots(inputs.events(spark, data_dir)), store, end
    )
    action = F.when(
        F.col("loaded_until") > timestamp_literal(start), F.col("action")
    ).otherwise("kept")
    return feature_store.read_online_rows(updated_store).select(
        "entity_key",
        action.alias("action"),
        "event_count",
        "last_event_ts",
        "event_timestamp",
    )


def read_online_features(
    spark: SparkSession, data_dir: str, clock: datetime = inputs.REFERENCE_TIME
) -> DataFrame:
    """Decode the online store into counts, UTC timestamps and each key's age as of ``clock``."""
    return online_store.feature_values_at(_read_online_store(spark, data_dir), clock)


def online_store_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the online store keys that are missing, stale, up to date or absent from the log."""
    latest_snapshots = snapshots(inputs.events(spark, data_dir))
    return online_store.staleness_report(
        _read_online_store(spark, data_dir), latest_snapshots
    )


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair not served by live state, report whether its three stored counts exist."""
    audit_store = feature_store.audit_coverage(
        read_table(spark, data_dir, "event_log"),
        split_state_by_kind(inputs.final_live_state(spark, data_dir)),
        _read_online_store(spark, data_dir),
        create_scratch_folder(spark, "coverage"),
    )
    return audit_store.read("coverage")


def merged_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge live state with the snapshots so that a single live event does not mask stored history."""
    merged_store = feature_store.publish_merged_state(
        snapshots(inputs.events(spark, data_dir)),
        live_state(inputs.live_events(spark, data_dir)),
        create_scratch_folder(spark, "merged"),
    )
    return merged_store.read("state")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's features from events strictly before the request time."""
    features_df = with_history_as_of(
        _read_identified_requests(spark, data_dir), inputs.events(spark, data_dir)
    )
    return features_df.select("request_id", *HISTORY_FEATURES)


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's features in the current online store."""
    tables = online_store.entity_tables(_read_online_store(spark, data_dir))
    features_df = features.with_stored_features(
        _read_identified_requests(spark, data_dir), tables
    )
    return features_df.select("request_id", *HISTORY_FEATURES)


def live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's features in the final live state and flag whether the lookup hit."""
    live_tables = split_state_by_kind(inputs.final_live_state(spark, data_dir))
    features_df = features.with_live_features(
        _read_identified_requests(spark, data_dir), live_tables
    )
    return features_df.select("request_id", "hit", *HISTORY_FEATURES)


def replay_live_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each request's live features as of the request time."""
    live_events_df = materialize(inputs.live_events(spark, data_dir).drop("session_id"))
    features_df = features.with_replayed_features(
        _read_identified_requests(spark, data_dir), live_events_df
    )
    return features_df.select("request_id", "hit", *HISTORY_FEATURES)


def _read_online_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return online_store.decode_store(read_table(spark, data_dir, "online_features"))


def _read_identified_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_identified_requests(
        read_table(spark, data_dir, "predict_requests")
    )
