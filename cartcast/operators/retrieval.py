"""Candidate retrieval: each user's recent items, padded with the most popular ones."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import ColumnOrName, typed_literal, union_all
from cartcast.functions.events import event_weight
from cartcast.functions.times import timestamp_literal
from cartcast.operators.events import latest_time
from cartcast.operators.skew import (
    Lookup,
    is_hot_key,
    repartition_by_size,
    top_n_per_key,
)
from cartcast.schemas import ARRIVAL_ORDER, LOG_ORDER, PAIR_KEYS

DEFAULT_TOP_K = 10

# Sort key for live events: event time, then arrival order.
LIVE_INTERACTION_ORDER = f"struct(event_ts, {', '.join(ARRIVAL_ORDER)})"


@dataclass(frozen=True)
class IndexSettings:
    """Popularity window and size limits for the index's item lists and candidate pools."""

    popular_days: float = 90.0
    max_recent_items: int = 50
    max_popular_items: int = 500
    pool_multiplier: int = 10
    min_pool_size: int = 50

    def pool_limit(self, top_k: int) -> int:
        """Return the maximum number of candidates scored to recommend ``top_k`` items."""
        return max(top_k * self.pool_multiplier, self.min_pool_size, 1)

    def counts_as_popular(self, latest_event_ts: datetime | None) -> Column:
        """Return a predicate for events that fall within the popularity window."""
        window_start = latest_event_ts and latest_event_ts - timedelta(
            days=self.popular_days
        )
        return F.col("event_ts") >= timestamp_literal(window_start)


@dataclass(frozen=True)
class CandidateIndex:
    """Per-user recent items and globally popular items, used to build candidate pools.

    ``recent`` has ``user_id`` and ``recent_items``, newest first; ``popular`` is in rank order.
    To be merged with live events, ``recent`` also needs ``recent_times``, null if unknown.
    """

    recent: DataFrame
    popular: list[int]
    settings: IndexSettings = IndexSettings()

    def lookup(self) -> Lookup:
        """Return the lookup that joins ``recent_items`` on ``user_id``."""
        return Lookup(self.recent.select("user_id", "recent_items"), ("user_id",))

    def pool(self, top_k: ColumnOrName) -> Column:
        """Build a row's candidate pool from its ``recent_items`` (null for an unknown user)."""
        multiplier = self.settings.pool_multiplier
        min_size = self.settings.min_pool_size
        limit = pool_limit(top_k, F.lit(multiplier), F.lit(min_size))
        return candidate_pool(
            "recent_items", typed_literal(self.popular, "array<bigint>"), limit
        )


def pool_limit(top_k: ColumnOrName, multiplier: Column, min_size: Column) -> Column:
    """Compute ``IndexSettings.pool_limit`` as a column expression, for per-row values."""
    return F.greatest(
        F.try_multiply(top_k, multiplier.cast("bigint")), min_size, F.lit(1)
    )


def candidate_pool(recent: ColumnOrName, popular: Column, limit: Column) -> Column:
    """Return recent items followed by popular ones, deduplicated and truncated to ``limit``.

    The first occurrence of each item is kept. ``popular`` must already be distinct.
    """

    def truncate(items: Column) -> Column:
        return F.slice(items, 1, F.least(limit, F.lit(2**30)).cast("int"))

    return truncate(F.array_union(F.coalesce(recent, F.array()), truncate(popular)))


def pair_totals(
    events: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Aggregate events per user-item pair.

    Returns ``event_count``, the latest event's sort key (``touched``) and the total ``weight``
    within the popularity window. The index and all three snapshots derive from this single pass.
    """
    in_window = settings.counts_as_popular(latest_time(events))
    return events.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("event_count"),
        F.max(F.struct(*LOG_ORDER)).alias("touched"),
        F.sum(F.when(in_window, event_weight())).alias("weight"),
    )


def latest_interactions(interactions: DataFrame, limit: int) -> DataFrame:
    """Collect each user's ``limit`` latest distinct items into ``touches`` as (touched, item_id).

    The input has ``user_id``, ``item_id`` and ``touched``, which can be any chronological sort key.
    """
    return _collect_recent_interactions(
        interactions.groupBy(*PAIR_KEYS).agg(F.max("touched").alias("touched")), limit
    )


def recent_items(
    events: DataFrame, limit: int = IndexSettings.max_recent_items
) -> DataFrame:
    """Return each user's ``recent_items``: distinct items over all history, newest first.

    All steps reuse one shuffle by user. Only hot users, such as crawlers, are first aggregated by
    user-item pair to avoid skew.
    """
    is_hot_user = is_hot_key(events, "user_id")
    splits = repartition_by_size(events.filter(~is_hot_user), "user_id"), events.filter(
        is_hot_user
    )
    interactions = (
        df.select(*PAIR_KEYS, F.struct(*LOG_ORDER).alias("touched")) for df in splits
    )
    return _to_recent_lists(
        union_all(latest_interactions(df, limit) for df in interactions)
    )


def merge_live_interactions(
    recent: DataFrame, live: DataFrame, limit: int
) -> DataFrame:
    """Merge the index's recent lists with live ``latest_interactions`` and add ``seen_live``.

    Indexed items have no arrival time, so they count as older when event times are tied.
    """
    indexed_sql = """transform(recent_items, (item, place) -> struct(
        struct(get(recent_times, place) AS event_ts, timestamp(NULL) AS received_ts,
               0L AS msg_partition, bigint(-place) AS msg_offset) AS touched,
        item AS item_id))"""
    combined_sql = f"sort_array(concat(touches, nvl({indexed_sql}, array())), false)"
    merged_sql = f"slice(array_distinct({combined_sql}.item_id), 1, {limit})"
    return recent.join(live, "user_id", "full").selectExpr(
        "user_id",
        f"if(touches IS NULL, recent_items, {merged_sql}) AS recent_items",
        "touches IS NOT NULL AS seen_live",
    )


def popular_items(
    events: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Return the top items by total ``weight`` in the popularity window, with ``item_rank``."""
    recent_events = events.filter(settings.counts_as_popular(latest_time(events)))
    return _top_items_by_weight(
        recent_events.withColumn("weight", event_weight()), settings
    )


def frequent_items(event_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top items by row count, including invalid log rows, with ``item_rank``."""
    by_item = event_log.filter("item_id IS NOT NULL").groupBy("item_id")
    return top_items(
        by_item.agg(F.count("*").alias("event_count")), "event_count", limit
    )


def top_items(totals: DataFrame, metric: str, limit: int) -> DataFrame:
    """Rank the top ``limit`` items by ``metric``, breaking ties by ascending item id."""
    top_rows = totals.orderBy(F.desc(metric), "item_id").limit(limit)
    sorted_items = F.expr(
        f"sort_array(collect_list(struct(-{metric}, item_id, {metric})))"
    )
    return (
        top_rows.agg(sorted_items.alias("items"))
        .select(F.posexplode("items").alias("position", "item"))
        .selectExpr("position + 1 AS item_rank", "item.item_id", f"item.{metric}")
    )


def build_index(
    events: DataFrame, settings: IndexSettings = IndexSettings()
) -> CandidateIndex:
    """Build the index from ``events``. Only the bounded popular list is collected to the driver."""
    popular = _collect_ranked_item_ids(popular_items(events, settings))
    return CandidateIndex(
        recent_items(events, settings.max_recent_items), popular, settings
    )


def build_index_from_pair_totals(
    pairs: DataFrame, settings: IndexSettings = IndexSettings()
) -> CandidateIndex:
    """Build the same index as ``build_index`` from precomputed ``pair_totals``."""
    popular = _collect_ranked_item_ids(
        _top_items_by_weight(pairs.filter("weight IS NOT NULL"), settings)
    )
    recent = _to_recent_lists(
        _collect_recent_interactions(pairs, settings.max_recent_items)
    )
    return CandidateIndex(recent, popular, settings)


def user_pools(
    index: CandidateIndex, users: DataFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the candidate pool (``item_ids``) of every user in the index or in ``users``."""
    distinct_users = users.select("user_id").dropna().distinct()
    return index.recent.join(distinct_users, "user_id", "full").select(
        "user_id",
        index.pool(F.lit(top_k)).alias("item_ids"),
        F.expr("coalesce(array_size(recent_items), 0) AS recent_count"),
    )


def _collect_recent_interactions(pairs: DataFrame, limit: int) -> DataFrame:
    """Collect each user's latest interactions, applying ``limit`` first to bound hot users."""
    latest_pairs = top_n_per_key(
        pairs, ["user_id"], [F.desc("touched")], limit, "position"
    )
    newest_first = F.sort_array(
        F.collect_list(F.struct("touched", "item_id")), asc=False
    )
    return latest_pairs.groupBy("user_id").agg(newest_first.alias("touches"))


def _to_recent_lists(interactions: DataFrame) -> DataFrame:
    return interactions.selectExpr(
        "user_id",
        "touches.item_id AS recent_items",
        "touches.touched.event_ts AS recent_times",
    )


def _top_items_by_weight(weighted: DataFrame, settings: IndexSettings) -> DataFrame:
    totals = weighted.groupBy("item_id").agg(F.sum("weight").alias("weight"))
    return top_items(totals, "weight", settings.max_popular_items)


def _collect_ranked_item_ids(ranked: DataFrame) -> list[int]:
    return [row.item_id for row in sorted(ranked.collect())]
