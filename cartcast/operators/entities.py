"""Per-entity state: the event count and last event time of each user, item and user-item pair.

Snapshots, live state and the online store are all represented as ``EntityTables``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import union_all
from cartcast.functions.events import entity_id, entity_key
from cartcast.operators.history import LAST_ARRIVAL
from cartcast.operators.skew import Lookup, repartition_by_size, with_lookups
from cartcast.schemas import ENTITY_KEYS, PAIR_KEYS

# Maps each entity kind to a table with its key columns, ``event_count`` and ``last_event_ts``.
EntityTables = dict[str, DataFrame]

# Aggregate functions that merge ``live_totals`` across batches, regardless of batch order.
LIVE_TOTALS = {"event_count": "sum", "last_arrival": "max", "max_event_ts": "max"}


def snapshots(events: DataFrame) -> EntityTables:
    """Compute the event count and maximum event time of each entity."""
    aggregates = (
        F.count("*").alias("event_count"),
        F.max("event_ts").alias("last_event_ts"),
    )
    return {
        kind: events.groupBy(*keys).agg(*aggregates)
        for kind, keys in ENTITY_KEYS.items()
    }


def snapshots_from_pair_totals(pairs: DataFrame) -> EntityTables:
    """Compute ``snapshots`` from pre-aggregated ``pair_totals``."""
    state = pairs.selectExpr(
        *PAIR_KEYS, "event_count", "touched.event_ts AS last_event_ts"
    )
    aggregates = (
        "sum(event_count) AS event_count",
        "max(last_event_ts) AS last_event_ts",
    )
    return {
        kind: (
            state
            if keys == PAIR_KEYS
            else state.groupBy(*keys).agg(*map(F.expr, aggregates))
        )
        for kind, keys in ENTITY_KEYS.items()
    }


def live_state(messages: DataFrame) -> DataFrame:
    """Aggregate decoded messages into one row per entity, using a single aggregation.

    ``last_event_ts`` is the event time of the last message to arrive, so a late message moves it
    backwards; ``max_event_ts`` is the maximum event time.
    """

    def entity_struct(kind: str) -> Column:
        key_fields = ", ".join(
            key if key in ENTITY_KEYS[kind] else f"NULL AS {key}" for key in PAIR_KEYS
        )
        return F.expr(f"struct('{kind}' AS kind, {key_fields})")

    return (
        messages.select(
            F.inline(F.array(*map(entity_struct, ENTITY_KEYS))),
            "event_ts",
            F.expr(f"{LAST_ARRIVAL} AS arrival"),
        )
        .groupBy(*PAIR_KEYS, "kind")
        .agg(
            F.count("*").alias("event_count"),
            F.expr("max(arrival).event_ts AS last_event_ts"),
            F.max("event_ts").alias("max_event_ts"),
        )
        .select(F.concat_ws(":", "kind", *PAIR_KEYS).alias("entity_key"), "*")
    )


def live_totals(messages: DataFrame) -> dict[str, DataFrame]:
    """Aggregate a batch of decoded messages into partial ``LIVE_TOTALS`` for each entity kind."""
    increments = messages.selectExpr(
        *PAIR_KEYS,
        "1L AS event_count",
        f"{LAST_ARRIVAL} AS last_arrival",
        "event_ts AS max_event_ts",
    )
    aggregates = [
        F.expr(f"{function}({name}) AS {name}")
        for name, function in LIVE_TOTALS.items()
    ]
    return {
        kind: increments.groupBy(*keys).agg(*aggregates)
        for kind, keys in ENTITY_KEYS.items()
    }


def split_state_by_kind(state: DataFrame) -> EntityTables:
    """Split a table with ``kind``, ``user_id`` and ``item_id`` into one table per entity kind."""
    return {
        kind: state.filter(f"kind = '{kind}'").select(
            *keys, "event_count", "last_event_ts"
        )
        for kind, keys in ENTITY_KEYS.items()
    }


def union_entity_tables(tables: EntityTables) -> DataFrame:
    """Union the tables, replacing key columns with ``kind``, ``entity_id`` and ``entity_key``."""
    return union_all(
        table.select(
            F.lit(kind).alias("kind"),
            entity_id(kind).alias("entity_id"),
            entity_key(kind).alias("entity_key"),
            *(name for name in table.columns if name not in PAIR_KEYS),
        )
        for kind, table in tables.items()
    )


def snapshot_changes(snapshot_tables: EntityTables, new_events: DataFrame) -> DataFrame:
    """Return the snapshot row to upsert and the added event count per entity in ``new_events``.

    The result holds all entity kinds; use ``split_state_by_kind`` to separate them.
    """
    changes = []
    for kind, delta in snapshots(new_events).items():
        keys = ENTITY_KEYS[kind]
        existing = snapshot_tables[kind].select(
            *keys, F.struct("event_count", "last_event_ts").alias("was")
        )
        changes.append(
            with_lookups(delta, Lookup(existing, keys)).select(
                F.lit(kind).alias("kind"),
                entity_id(kind).alias("entity_id"),
                F.expr("if(was IS NULL, 'inserted', 'updated') AS action"),
                F.expr("event_count AS added_events"),
                F.expr("event_count + coalesce(was.event_count, 0) AS event_count"),
                F.expr("greatest(last_event_ts, was.last_event_ts) AS last_event_ts"),
                *keys,
            )
        )
    return union_all(changes)


def merge_state(snapshot_tables: EntityTables, live: DataFrame) -> DataFrame:
    """Merge snapshots and live state by ``entity_key``, as if aggregating both sets of events."""
    snapshot_rows = union_entity_tables(snapshot_tables).selectExpr(
        "entity_key",
        "event_count AS snapshot_count",
        "0L AS live_count",
        "last_event_ts",
    )
    live_rows = live.selectExpr(
        "entity_key",
        "0L AS snapshot_count",
        "event_count AS live_count",
        "max_event_ts AS last_event_ts",
    )
    return (
        repartition_by_size(snapshot_rows.unionByName(live_rows), "entity_key")
        .groupBy("entity_key")
        .agg(
            F.sum("snapshot_count").alias("snapshot_count"),
            F.sum("live_count").alias("live_count"),
            F.expr("sum(snapshot_count) + sum(live_count) AS event_count"),
            F.max("last_event_ts").alias("last_event_ts"),
        )
    )
