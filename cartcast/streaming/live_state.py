"""Maintain live per-entity state and score each event against the state preceding it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.functions.columns import alias_columns
from cartcast.functions.events import cart_flag, is_example
from cartcast.operators.entities import (
    LIVE_TOTALS,
    EntityTables,
    live_totals,
    snapshots,
)
from cartcast.operators.features import with_state
from cartcast.operators.history import (
    LAST_ARRIVAL,
    entity_running_aggregates,
    feature_columns,
)
from cartcast.operators.messages import (
    accepted_events,
    decode_messages,
    validate_messages,
    rejected_messages,
)
from cartcast.operators.scoring import TreeModel, with_proba
from cartcast.operators.skew import with_running_aggregates
from cartcast.plans.feature_store import read_entities
from cartcast.schemas import ARRIVAL_ORDER, ENTITY_KEYS, MESSAGE_ID_COLUMNS, PAIR_KEYS
from cartcast.scratch import materialize
from cartcast.sources.buckets import LookupKeys
from cartcast.sources.store import Accumulate, Append, TableChange, Store, Upsert
from cartcast.sources.topics import Topic
from cartcast.streaming.runner import consume_topic


def start_live_state(
    spark: SparkSession, topic: Topic, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``user``, ``item`` and ``user_item`` tables; see ``read_live_state``. Invalid
    messages go to ``rejected`` with their raw bytes and error. All four tables commit atomically.

    Each batch is parsed once and writes only its own aggregates. It reads no state, so its cost
    does not grow over the stream's lifetime. State never expires and late events are never dropped.
    """

    def aggregate_batch(batch: DataFrame, store: Store) -> list[TableChange]:
        raw_columns = {
            name: F.when(F.isnotnull("error"), F.col(name))
            for name in ("msg_key", "msg_value")
        }
        validated = materialize(validate_messages(batch).withColumns(raw_columns))
        totals = live_totals(accepted_events(validated))
        increments = [
            Accumulate(entity, totals[entity], keys, LIVE_TOTALS, order=keys)
            for entity, keys in ENTITY_KEYS.items()
        ]
        return [*increments, Append("rejected", rejected_messages(validated))]

    return consume_topic(spark, topic, output, aggregate_batch, interval)


def read_live_state(
    store: Store, users: LookupKeys | None = None, items: LookupKeys | None = None
) -> EntityTables:
    """Read each entity's ``event_count``, ``last_event_ts`` (by arrival order) and
    ``max_event_ts``. If ``users`` or ``items`` is given, rows for other keys may be omitted.
    """
    value_exprs = (
        "event_count",
        "last_arrival.event_ts AS last_event_ts",
        "max_event_ts",
    )
    return read_entities(store, users, items, *value_exprs)


def start_event_scoring(
    spark: SparkSession,
    topic: Topic,
    model: TreeModel,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append every view and add-to-cart event, with its features and score, to ``scored``.

    Events are processed in arrival order, regardless of file and batch boundaries. State is stored
    in tables alongside the scores rather than in Spark's per-key state, which would route all
    events for a hot item through a single task.
    """

    def score_batch(batch: DataFrame, store: Store) -> list[TableChange]:
        events = materialize(decode_messages(batch).drop("session_id"))
        return _score_and_update_state(events, store, model)

    return consume_topic(spark, topic, output, score_batch, interval, in_order=True)


def _score_and_update_state(
    events: DataFrame, store: Store, model: TreeModel
) -> list[TableChange]:
    lookup_keys = {key: LookupKeys(events.select(key)) for key in PAIR_KEYS}
    prior_state = {
        entity: store.read_or_empty(
            entity, template_df, lookup_keys[ENTITY_KEYS[entity][0]]
        )
        for entity, template_df in snapshots(events).items()
    }
    enriched = materialize(with_state(events, before=prior_state))
    state_upserts = (
        Upsert(entity, _compute_updated_state(enriched, entity), keys, order=keys)
        for entity, keys in ENTITY_KEYS.items()
    )
    return [
        Append("scored", with_proba(_features_on_arrival(enriched), model)),
        *state_upserts,
    ]


def _features_on_arrival(events: DataFrame) -> DataFrame:
    """Compute features from the pre-batch state plus earlier events in the same batch."""
    features = feature_columns(
        "coalesce(before_{kind}_count, 0) + {kind}_seen",
        "coalesce({kind}_latest.event_ts, before_{kind}_last)",
        "event_ts",
    )
    return (
        with_running_aggregates(
            events, ARRIVAL_ORDER, entity_running_aggregates(latest=LAST_ARRIVAL)
        )
        .filter(is_example())
        .select(
            *MESSAGE_ID_COLUMNS,
            cart_flag().alias("is_addtocart"),
            *alias_columns(features),
        )
    )


def _compute_updated_state(events: DataFrame, entity: str) -> DataFrame:
    return events.groupBy(*ENTITY_KEYS[entity]).agg(
        F.expr(f"coalesce(max(before_{entity}_count), 0) + count(*) AS event_count"),
        F.expr(f"max({LAST_ARRIVAL}).event_ts AS last_event_ts"),
    )
