"""Incrementally update the candidate retrieval sources from the live topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartcast.functions.events import event_weight
from cartcast.operators.messages import decode_messages
from cartcast.operators.retrieval import (
    LIVE_INTERACTION_ORDER,
    IndexSettings,
    latest_interactions,
)
from cartcast.operators.skew import top_n_per_key
from cartcast.plans.retrieval import build_candidate_index
from cartcast.schemas import PAIR_KEYS
from cartcast.scratch import materialize
from cartcast.sources.buckets import LookupKeys
from cartcast.sources.index_files import live_lists_store
from cartcast.sources.store import TableChange, Store, Upsert
from cartcast.sources.topics import Topic
from cartcast.streaming.runner import consume_topic, start


def start_recent_items(
    log: DataFrame,
    topic: Topic,
    output: str,
    settings: IndexSettings = IndexSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each user's recent items in the candidate index at ``output``, first building the
    index from ``log`` if it does not exist. ``load_saved_index`` sees updated lists immediately.

    Lists store each item's latest event time, so late messages are ordered correctly. An evicted
    item can only re-enter a list through a newer event, so no other state is needed.
    """
    spark = log.sparkSession
    index = Store.open(spark, output)
    if not index.version:
        index = build_candidate_index(log, output, settings)
    limit = index.notes["settings"]["max_recent_items"]
    live_lists_path = live_lists_store(index).path

    def upsert_recent_items(batch: DataFrame, store: Store) -> list[TableChange]:
        interactions = materialize(
            decode_messages(batch).selectExpr(
                *PAIR_KEYS, f"{LIVE_INTERACTION_ORDER} AS touched"
            )
        )
        if "recent" in store:
            users = interactions.select("user_id").distinct()
            existing_lists = store.read("recent", LookupKeys(users)).join(
                users, "user_id", "left_semi"
            )
            interactions = interactions.unionByName(
                existing_lists.select("user_id", F.inline("touches"))
            )
        return [
            Upsert(
                "recent",
                latest_interactions(interactions, limit),
                ["user_id"],
                order=["user_id"],
            )
        ]

    return consume_topic(spark, topic, live_lists_path, upsert_recent_items, interval)


def start_popular_items(
    spark: SparkSession,
    topic: Topic,
    output: str,
    limit: int = 20,
    window: str = "1 hour",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``limit`` items by weight for each window in the ``rankings`` table.

    Weights never decrease, so re-ranking only needs the previous top items and the updated items.
    """
    totals = (
        decode_messages(topic.stream(spark, output))
        .groupBy(F.window("event_ts", window).start.alias("window_start"), "item_id")
        .agg(F.sum(event_weight()).alias("weight"), F.count("*").alias("events"))
    )

    def rerank(batch: DataFrame, store: Store) -> list[TableChange]:
        updates = materialize(batch)
        candidates = (
            store.read_or_empty("rankings", updates)
            .join(
                updates.select("window_start").distinct(), "window_start", "left_semi"
            )
            .join(updates, ["window_start", "item_id"], "left_anti")
            .select(*updates.columns)
            .union(updates)
        )
        rank_order = [F.desc("weight"), "item_id"]
        ranked = top_n_per_key(
            candidates, ["window_start"], rank_order, limit, "item_rank"
        )
        return [Upsert("rankings", ranked, ["window_start", "item_rank"])]

    return start(totals, output, rerank, interval, mode="update")
