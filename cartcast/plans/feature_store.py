"""Jobs that maintain the entity snapshots and the online store."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import union_all
from cartcast.functions.times import timestamp_literal, ensure_timezone
from cartcast.operators import online_store
from cartcast.operators.entities import (
    EntityTables,
    split_state_by_kind,
    merge_state,
    snapshot_changes,
    snapshots,
)
from cartcast.operators.events import usable_events
from cartcast.plans.event_log import Delivery
from cartcast.schemas import ENTITY_KEYS, PAIR_KEYS
from cartcast.scratch import materialize
from cartcast.sources.buckets import LookupKeys
from cartcast.sources.store import Replace, Store, Upsert

# Lookback window for the initial load of an online store.
INITIAL_LOAD_LOOKBACK = timedelta(days=3_650)


def build_snapshots(log: DataFrame, output: str) -> Store:
    """Overwrite the ``user``, ``item`` and ``user_item`` tables, each sorted by its key columns.

    Previously merged files stay marked as loaded, so ``log`` should already contain their events.
    """
    tables = snapshots(usable_events(log))
    replacements = [
        Replace(kind, df, order=ENTITY_KEYS[kind]) for kind, df in tables.items()
    ]
    return Store.open(log.sparkSession, output).commit(*replacements).logged(*tables)


def read_entities(
    store: Store, users: LookupKeys | None, items: LookupKeys | None, *select_exprs: str
) -> EntityTables:
    """Read the key columns and ``select_exprs`` from each entity table in ``store``.

    ``users`` and ``items`` are pruning hints: rows for other users, their user-item pairs and
    other items may be omitted.
    """
    key_filters = dict(zip(PAIR_KEYS, (users, items)))
    return {
        kind: store.read(kind, key_filters[keys[0]]).selectExpr(*keys, *select_exprs)
        for kind, keys in ENTITY_KEYS.items()
    }


def read_snapshots(
    store: Store, users: LookupKeys | None = None, items: LookupKeys | None = None
) -> EntityTables:
    """Read the entity snapshots from a snapshot store or an online store; serving can use either."""
    return read_entities(store, users, items, "event_count", "last_event_ts")


def read_online_rows(store: Store) -> DataFrame:
    """Union the online store's tables for all entity kinds, keyed by ``entity_key``."""
    kinds = (
        kind for kind in (*ENTITY_KEYS, online_store.UNKNOWN_KIND) if kind in store
    )
    return union_all(store.read(kind).drop(*PAIR_KEYS) for kind in kinds)


def merge_delivery(lines: DataFrame, snapshots_path: str) -> Store:
    """Merge a delivery's events into the stored snapshots, skipping files already loaded.

    The ``changes`` table lists the entities that this run inserted or updated.
    """
    store = Store.open(lines.sparkSession, snapshots_path)
    delivery = Delivery.new_to(store, lines)
    stored_snapshots = read_snapshots(
        store, *(LookupKeys(delivery.events.select(key)) for key in PAIR_KEYS)
    )
    changes = materialize(snapshot_changes(stored_snapshots, delivery.events))
    upserts = [
        Upsert(kind, df, ENTITY_KEYS[kind], order=ENTITY_KEYS[kind])
        for kind, df in split_state_by_kind(changes).items()
    ]
    return store.commit(
        *upserts, Replace("changes", changes.drop(*PAIR_KEYS)), *delivery.receipts()
    )


def bootstrap_online_store(
    export_df: DataFrame, output: str, loaded_until: datetime
) -> Store:
    """Initialize an online store, one table per kind, from an export as of ``loaded_until``."""
    audit_cols = {
        "action": F.lit("inserted"),
        "loaded_until": timestamp_literal(loaded_until),
    }
    tables = online_store.split_by_kind(
        online_store.decode_store(export_df).withColumns(audit_cols)
    )
    replacements = (
        Replace(kind, df, order=ENTITY_KEYS.get(kind, ()))
        for kind, df in tables.items()
    )
    store = Store.open(export_df.sparkSession, output)
    return store.commit(*replacements, loaded_until=loaded_until.isoformat())


def load_online_store(
    snapshot_tables: EntityTables, store: Store, end: datetime
) -> Store:
    """Upsert the snapshots that changed between the previous load's end and ``end``.

    Each row records the ``action`` and end time (``loaded_until``) of the load that wrote it.
    This is a no-op unless ``end`` is later than the previous load's end.
    """
    previous_end = store.notes.get("loaded_until")
    start = (
        datetime.fromisoformat(previous_end)
        if previous_end
        else end - INITIAL_LOAD_LOOKBACK
    )
    if ensure_timezone(end) <= ensure_timezone(start):
        return store
    empty_df = online_store.to_store_rows(snapshot_tables).filter(F.lit(False))
    current_df = read_online_rows(store) if previous_end else empty_df
    updates_df = materialize(
        online_store.compute_store_upserts(current_df, snapshot_tables, start, end)
    )
    tables = online_store.split_by_kind(
        updates_df.withColumn("loaded_until", timestamp_literal(end))
    )
    upserts = (
        Upsert(kind, tables[kind], keys, order=keys)
        for kind, keys in ENTITY_KEYS.items()
    )
    return store.commit(*upserts, loaded_until=end.isoformat())


def audit_coverage(
    log: DataFrame, live_tables: EntityTables, features: DataFrame, output: str
) -> Store:
    """Write the ``coverage`` table, showing which stored counts would serve each user-item pair."""
    report = materialize(online_store.coverage(log, live_tables, features))
    return Store.open(log.sparkSession, output).commit(
        Replace("coverage", report),
        pairs_not_covered=report.filter("NOT covered").count(),
    )


def publish_merged_state(
    snapshot_tables: EntityTables, live_state: DataFrame, output: str
) -> Store:
    """Overwrite the ``state`` table with snapshots and live state summed per ``entity_key``."""
    replace_state = Replace("state", merge_state(snapshot_tables, live_state))
    return Store.open(live_state.sparkSession, output).commit(replace_state)
