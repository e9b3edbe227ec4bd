"""Purchase labels for live views and cart adds, updated as purchases arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.functions.columns import union_all
from cartcast.functions.events import is_example, is_purchase
from cartcast.operators.examples import ExampleSettings, purchase_label
from cartcast.operators.history import with_next_purchase
from cartcast.operators.messages import decode_messages
from cartcast.operators.skew import Lookup, with_lookups
from cartcast.schemas import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS, PAIR_KEYS
from cartcast.scratch import materialize
from cartcast.sources.buckets import LookupKeys
from cartcast.sources.store import Append, TableChange, Store, Upsert
from cartcast.sources.topics import Topic
from cartcast.streaming.runner import consume_topic

_LABEL_SORT_KEYS = (*PAIR_KEYS, *MESSAGE_ID_COLUMNS)


def start_labelling(
    spark: SparkSession,
    topic: Topic,
    output: str,
    horizon_hours: float = ExampleSettings.horizon_hours,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``labels`` table: one row per view or cart add, 0 until a purchase sets it to 1.

    There is no watermark, because a purchase counts however late it arrives, and even if it arrives
    before its view. Each batch relabels only its own examples and those with the same pair key as
    one of its purchases, and upserts only the labels that changed.
    """

    def relabel_batch(batch: DataFrame, store: Store) -> list[TableChange]:
        decoded = (
            decode_messages(batch)
            .filter(is_example() | is_purchase())
            .drop("session_id")
        )
        new_events = materialize(decoded.withColumn("label", F.lit(None).cast("int")))
        purchases = new_events.filter(is_purchase())
        affected_events = union_all(
            [
                new_events,
                _read_matching_pairs(store, "labels", purchases),
                _read_matching_pairs(store, "purchases", new_events),
            ]
        )
        label = purchase_label(horizon_hours)
        changed_labels = (
            with_next_purchase(
                materialize(affected_events), ["event_ts", *ARRIVAL_ORDER]
            )
            .filter(is_example() & ~label.eqNullSafe(F.col("label")))
            .withColumn("label", label)
            .select(*new_events.columns)
        )
        return [
            Upsert(
                "labels", changed_labels, MESSAGE_ID_COLUMNS, order=_LABEL_SORT_KEYS
            ),
            Append("purchases", purchases, order=_LABEL_SORT_KEYS),
        ]

    return consume_topic(spark, topic, output, relabel_batch, interval)


def _read_matching_pairs(store: Store, table: str, events: DataFrame) -> DataFrame:
    stored = store.read_or_empty(table, events, LookupKeys(events.select("user_id")))
    return with_lookups(
        stored, Lookup(events.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi")
    )
