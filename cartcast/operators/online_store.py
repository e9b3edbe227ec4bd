"""The online feature store: one row per ``entity_key``, versioned by ``event_timestamp``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import first_true_name
from cartcast.functions.events import entity_key
from cartcast.functions.times import (
    timestamp_literal,
    parse_stored_time,
    seconds_between,
    seconds_since,
)
from cartcast.operators.entities import EntityTables, union_entity_tables
from cartcast.operators.features import with_state
from cartcast.schemas import ENTITY_KEYS, PAIR_KEYS
from cartcast.scratch import materialize

STORE_COLUMNS = ("entity_key", "event_count", "last_event_ts", "event_timestamp")

# The entity kind for non-canonical keys, such as ``user:007``. Serving never looks these up.
UNKNOWN_KIND = "unknown"


def decode_store(store_export: DataFrame) -> DataFrame:
    """Parse a store export, whose ``last_event_text`` mixes epoch numbers and ISO timestamps."""
    last_event_ts = parse_stored_time(F.col("last_event_text"))
    return store_export.withColumn("last_event_ts", last_event_ts).select(
        *STORE_COLUMNS
    )


def feature_values_at(store: DataFrame, as_of: datetime) -> DataFrame:
    """Return each key's event count and recency as serving would read them at ``as_of``."""
    return store.select(
        "entity_key",
        F.expr("coalesce(event_count, 0) AS event_count"),
        "last_event_ts",
        seconds_since("last_event_ts", timestamp_literal(as_of)).alias("seconds_since"),
    )


def split_by_kind(store: DataFrame) -> dict[str, DataFrame]:
    """Split the store by entity kind and parse the ids. Unmatched keys go under ``UNKNOWN_KIND``."""
    tables, unmatched_rows = {}, store
    for kind, keys in ENTITY_KEYS.items():
        id_columns = {
            key: F.expr(f"try_cast(split_part(entity_key, ':', {part}) AS bigint)")
            for part, key in enumerate(keys, start=2)
        }
        is_canonical = F.coalesce(F.col("entity_key") == entity_key(kind), F.lit(False))
        prefix_matches = store.filter(F.col("entity_key").startswith(f"{kind}:"))
        tables[kind] = prefix_matches.withColumns(id_columns).filter(is_canonical)
        unmatched_rows = (
            unmatched_rows.withColumns(id_columns).filter(~is_canonical).drop(*keys)
        )
    return tables | {UNKNOWN_KIND: unmatched_rows}


def entity_tables(store: DataFrame) -> EntityTables:
    """Convert the store to entity tables keyed by numeric id, dropping ``UNKNOWN_KIND`` keys."""
    tables = split_by_kind(store)
    return {
        kind: tables[kind].select(*keys, "event_count", "last_event_ts")
        for kind, keys in ENTITY_KEYS.items()
    }


def to_store_rows(snapshots: EntityTables) -> DataFrame:
    """Convert snapshots to the store schema, versioning each row by its last event time."""
    rows = union_entity_tables(snapshots).withColumn(
        "event_timestamp", F.col("last_event_ts")
    )
    return rows.select(*STORE_COLUMNS)


def compute_store_upserts(
    store: DataFrame, snapshots: EntityTables, start: datetime, end: datetime
) -> DataFrame:
    """Return snapshot rows versioned from ``start`` to ``end``, unless the stored version is newer.

    ``action`` is ``inserted`` for a new key and ``updated`` otherwise.
    """
    in_period = F.col("event_timestamp").between(
        timestamp_literal(start), timestamp_literal(end)
    )
    stored_versions = store.selectExpr(
        "entity_key", "event_timestamp AS stored_version"
    )
    return (
        to_store_rows(snapshots)
        .filter(in_period)
        .join(stored_versions, "entity_key", "left")
        .filter("stored_version IS NULL OR stored_version <= event_timestamp")
        .selectExpr(
            *STORE_COLUMNS,
            "if(stored_version IS NULL, 'inserted', 'updated') AS action",
        )
    )


def staleness_report(store: DataFrame, snapshots: EntityTables) -> DataFrame:
    """Count missing, orphaned, stale and current keys per entity kind, with the lag of stale keys."""
    stored_versions = store.selectExpr("entity_key", "event_timestamp AS stored")
    snapshot_versions = to_store_rows(snapshots).selectExpr(
        "entity_key", "event_timestamp AS fresh"
    )
    is_stale = F.expr("stored < fresh")
    mismatch_status = first_true_name(
        {"missing": F.isnull("stored"), "orphan": F.isnull("fresh"), "behind": is_stale}
    )
    lag = F.when(is_stale, seconds_between("stored", "fresh"))
    return (
        stored_versions.join(snapshot_versions, "entity_key", "full")
        .groupBy(
            F.substring_index("entity_key", ":", 1).alias("kind"),
            F.coalesce(mismatch_status, F.lit("current")).alias("status"),
        )
        .agg(
            F.count("*").alias("key_count"),
            F.avg(lag).alias("mean_lag_sec"),
            F.max(lag).alias("max_lag_sec"),
        )
    )


def coverage(log: DataFrame, live_state: EntityTables, store: DataFrame) -> DataFrame:
    """Flag which counts the store has for each logged user-item pair not served by live state."""
    pairs = materialize(log.select(*PAIR_KEYS).dropna().distinct())
    coverage_flags = [
        f"stored_{kind}_count IS NOT NULL AS has_{kind}" for kind in ENTITY_KEYS
    ]
    return (
        with_state(pairs, live=live_state, stored=entity_tables(store))
        .filter("live_user_count IS NULL AND live_item_count IS NULL")
        .selectExpr(*PAIR_KEYS, *coverage_flags)
        .withColumn("covered", F.expr("has_user AND has_item AND has_user_item"))
    )
