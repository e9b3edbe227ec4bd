"""Backtest rankings built from historical events against each buyer's subsequent purchases."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.functions.columns import typed_literal, union_all
from cartcast.functions.events import is_example, is_purchase
from cartcast.functions.times import timestamp_literal
from cartcast.operators.events import earliest_time
from cartcast.operators.examples import latest_example
from cartcast.operators.pools import POOL_KEYS, build_historical_pools, rank_pools
from cartcast.operators.retrieval import IndexSettings, recent_items
from cartcast.operators.scoring import TreeModel
from cartcast.operators.similarity import cooccurring_items, suggest_neighbours
from cartcast.operators.skew import Lookup, with_lookups
from cartcast.scratch import materialize

DEFAULT_KS = (5, 10, 20)


@dataclass(frozen=True)
class Period:
    """An evaluation window from ``start`` to ``end``, inclusive, predicted as of ``start``."""

    start: datetime
    end: datetime

    def follows_event(self) -> Column:
        """Return a predicate matching events before the start of the period."""
        return F.col("event_ts") < timestamp_literal(self.start)

    def holds_purchase(self) -> Column:
        """Return a predicate matching purchases within the period."""
        return is_purchase() & F.col("event_ts").between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )


@dataclass(frozen=True)
class Backtest:
    """Ground-truth purchases and each buyer's candidate pool at each period start (``as_of``)."""

    purchases: DataFrame
    pools: DataFrame

    @classmethod
    def prepare(
        cls,
        events: DataFrame,
        periods: Sequence[Period],
        top_k: int,
        settings: IndexSettings = IndexSettings(),
        candidate_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Backtest":
        """Build candidate pools sized for ``top_k`` items, each with the buyer's ``truth_size``.

        The optional ``candidate_fn`` maps buyers to additional candidates, in the format expected
        by ``build_historical_pools``.
        """
        purchases = materialize(purchased_pairs(events, periods))
        buyers = purchases.groupBy(*POOL_KEYS).agg(F.count("*").alias("truth_size"))
        start_times = [period.start for period in periods]
        pool_limit = settings.pool_limit(top_k)
        extra_candidates = (
            candidate_fn(buyers.select(*POOL_KEYS)) if candidate_fn else None
        )
        return cls(
            purchases,
            build_historical_pools(
                events, buyers, start_times, pool_limit, settings, extra_candidates
            ),
        )

    def rankings(self, model: TreeModel, top_k: int) -> DataFrame:
        """Return the model's top-k items for each buyer, with ``hit`` marking purchased items."""
        return self.with_hits(rank_pools(self.pools, model, top_k))

    def with_hits(self, ranked_df: DataFrame) -> DataFrame:
        """Add a ``hit`` column indicating whether the user purchased the item in the period."""
        hits_df = self.purchases.withColumn("hit", F.lit(True))
        return ranked_df.join(hits_df, [*POOL_KEYS, "item_id"], "left").fillna(
            {"hit": False}
        )


def last_period(events: DataFrame, days: float = 7) -> Period:
    """Return the test split's period: first to last view or cart add in the final ``days``."""
    end = _latest_example_time(events)
    in_window = F.col("event_ts") >= timestamp_literal(end - timedelta(days=days))
    return Period(earliest_time(events.filter(is_example() & in_window)), end)


def rolling_periods(events: DataFrame, count: int = 4, days: float = 7) -> list[Period]:
    """Return ``count`` consecutive periods ending just before the last view or cart add."""
    end = _latest_example_time(events)
    duration = timedelta(days=days)
    start_times = [end - duration * offset for offset in range(count, 0, -1)]
    return [
        Period(start, start + duration - timedelta(microseconds=1))
        for start in start_times
    ]


def history_before(events: DataFrame, period: Period) -> DataFrame:
    """Return the events before the start of the period."""
    return events.filter(period.follows_event())


def check_period(events: DataFrame, period: Period) -> None:
    """Raise ``InputError`` if the period has no prior events or contains no purchases."""
    if history_before(events, period).isEmpty():
        raise InputError(f"There is no event before {period.start} to backtest from")
    if events.filter(period.holds_purchase()).isEmpty():
        raise InputError(
            f"There is no purchase from {period.start} to {period.end} to backtest on"
        )


def describe_period(events: DataFrame, period: Period) -> DataFrame:
    """Return one row with the period's bounds, prior event count and purchase count."""
    return events.select(
        timestamp_literal(period.start).alias("window_start"),
        timestamp_literal(period.end).alias("window_end"),
        F.count_if(period.follows_event()).alias("history_events"),
        F.count_if(period.holds_purchase()).alias("window_purchases"),
    )


def purchased_pairs(events: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the distinct user-item pairs purchased in each period, with its start as ``as_of``."""
    period_bounds = [
        F.struct(
            timestamp_literal(period.start).alias("as_of"),
            timestamp_literal(period.end).alias("until"),
        )
        for period in periods
    ]
    earliest_start = timestamp_literal(min(period.start for period in periods))
    return (
        events.filter(is_purchase() & (F.col("event_ts") >= earliest_start))
        .select("*", F.inline(F.array(*period_bounds)))
        .filter("event_ts BETWEEN as_of AND until")
        .select(*POOL_KEYS, "item_id")
        .distinct()
    )


def ground_truth(events: DataFrame, period: Period) -> DataFrame:
    """Return each buyer's distinct purchased ``item_ids``, with ``is_cold`` set if no history."""
    warm_users = (
        history_before(events, period)
        .selectExpr("user_id", "false AS is_cold")
        .distinct()
    )
    return (
        purchased_pairs(events, [period])
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
        .join(warm_users, "user_id", "left")
        .fillna({"is_cold": True})
    )


def per_list_metrics(
    ranked_df: DataFrame, keys: Sequence[str], ks: Iterable[int]
) -> DataFrame:
    """Compute precision, recall, hit rate and average precision at each ``k`` per ranked list.

    ``keys`` identifies a list, and ``ranked_df`` must have ``item_rank``, ``hit`` and
    ``truth_size``. Precision is divided by k even for shorter lists; average precision is
    normalized by ``min(truth_size, k)``.
    """
    hit_ranks = F.expr(
        "sort_array(collect_list(if(hit, item_rank, NULL))) AS hit_ranks"
    )
    precision_sum = """aggregate(transform(ranks, (rank, earlier) -> (earlier + 1) / rank),
                                 0D, (total, precision) -> total + precision)"""
    return (
        ranked_df.groupBy(*keys, "truth_size")
        .agg(hit_ranks)
        .withColumn("k", F.explode(typed_literal(sorted(set(ks)), "array<int>")))
        .withColumn("ranks", F.expr("filter(hit_ranks, rank -> rank <= k)"))
        .selectExpr(
            *keys,
            "k",
            "truth_size",
            "bigint(size(ranks)) AS hits",
            "size(ranks) / k AS precision_at_k",
            "size(ranks) / truth_size AS recall_at_k",
            "double(size(ranks) > 0) AS hit_rate_at_k",
            f"{precision_sum} / least(truth_size, k) AS ap_at_k",
        )
    )


def mean_metrics(
    ranked_df: DataFrame, group_cols: Sequence[str], ks: Iterable[int]
) -> DataFrame:
    """Compute the unweighted mean of ``per_list_metrics`` over users for each group and ``k``."""
    return (
        per_list_metrics(ranked_df, ["user_id", *group_cols], ks)
        .groupBy(*group_cols, "k")
        .agg(
            F.count("*").alias("users_evaluated"),
            F.avg("precision_at_k").alias("precision_at_k"),
            F.avg("recall_at_k").alias("recall_at_k"),
            F.avg("hit_rate_at_k").alias("hit_rate_at_k"),
            F.avg("ap_at_k").alias("map_at_k"),
        )
    )


def compare_rankers(
    backtest: Backtest, models: Iterable[TreeModel], ks: Sequence[int] = DEFAULT_KS
) -> DataFrame:
    """Compute mean metrics by ``is_cold`` for each model and pool-order/popularity baselines."""
    pools = materialize(backtest.pools)
    top_k = max(ks)
    common_cols = (*POOL_KEYS, "is_cold", "truth_size", "item_id")

    def rank_by_position(ranker: str, items_expr: str) -> DataFrame:
        exploded_items = F.posexplode(F.expr(f"slice({items_expr}, 1, {top_k})")).alias(
            "offset", "item_id"
        )
        return pools.select("*", exploded_items).selectExpr(
            *common_cols, "offset + 1 AS item_rank", f"'{ranker}' AS ranker"
        )

    def rank_by_score(model: TreeModel) -> DataFrame:
        ranker = F.lit(f"model:{model.name}").alias("ranker")
        return rank_pools(pools, model, top_k).select(*common_cols, "item_rank", ranker)

    ranked_df = union_all(
        [
            *map(rank_by_score, models),
            rank_by_position("pool_order", "pool"),
            rank_by_position("popular", "map_keys(popular)"),
        ]
    )
    return mean_metrics(backtest.with_hits(ranked_df), ["ranker", "is_cold"], ks)


def compare_retrieval(
    events: DataFrame,
    period: Period,
    model: TreeModel,
    ks: Sequence[int] = DEFAULT_KS,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Compute mean metrics and ``pool_recall`` for two ``retrieval`` strategies.

    ``plain`` uses the default candidate pools. ``neighbours`` inserts items that co-occur with the
    user's recent items ahead of the popular items.
    """
    user_history_df = recent_items(
        history_before(events, period), settings.max_recent_items
    )
    recent_df = materialize(user_history_df.select("user_id", "recent_items"))
    top_k = max(ks)
    neighbours = materialize(cooccurring_items(recent_df))

    def generate_candidates(buyers: DataFrame) -> DataFrame:
        buyer_history_df = buyers.join(recent_df, "user_id")
        return materialize(
            suggest_neighbours(buyer_history_df, neighbours, settings.pool_limit(top_k))
        )

    backtest = Backtest.prepare(events, [period], top_k, settings, generate_candidates)
    common_cols = [
        name
        for name in backtest.pools.columns
        if name not in ("pool", "suggested_pool")
    ]
    unpivot_expr = (
        "stack(2, 'plain', pool, 'neighbours', suggested_pool) AS (retrieval, pool)"
    )
    pools = backtest.pools.selectExpr(*common_cols, unpivot_expr)
    candidates_df = pools.select(*POOL_KEYS, "retrieval", "pool", "truth_size")
    recall_expr = (
        "sum(int(array_contains(pool, item_id)) / truth_size) / sum(1 / truth_size)"
    )
    recall_df = (
        with_lookups(backtest.purchases, Lookup(candidates_df, POOL_KEYS, "inner"))
        .groupBy("retrieval")
        .agg(F.expr(recall_expr).alias("pool_recall"))
    )
    ranked_df = backtest.with_hits(rank_pools(pools, model, top_k))
    return mean_metrics(ranked_df, ["retrieval"], ks).join(recall_df, "retrieval")


def retrieval_recall(
    backtest: Backtest, top_ks: Sequence[int], settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Compute candidate recall per ``top_k``, with counts of retrieved purchases by source.

    This is an upper bound on the recall of any ranker.
    """
    pools = backtest.pools.select(*POOL_KEYS, "truth_size", "recent_items", "pool")
    pool_limits = [{"top_k": k, "pool_limit": settings.pool_limit(k)} for k in top_ks]
    return (
        with_lookups(backtest.purchases, Lookup(pools, POOL_KEYS))
        .selectExpr(
            "truth_size",
            "array_position(pool, item_id) AS position",
            "coalesce(array_contains(recent_items, item_id), false) AS is_recent",
        )
        .select(
            "*",
            F.inline(
                typed_literal(pool_limits, "array<struct<top_k int, pool_limit int>>")
            ),
        )
        .withColumn("found", F.expr("position BETWEEN 1 AND pool_limit"))
        .groupBy("top_k", "pool_limit", "truth_size")
        .agg(
            F.count("*").alias("pairs"),
            F.expr("count_if(found AND is_recent) AS recent"),
            F.expr("count_if(found AND NOT is_recent) AS popular"),
        )
        .groupBy("top_k", "pool_limit")
        .agg(
            F.sum("pairs").alias("truth_pairs"),
            F.sum("recent").alias("from_recent"),
            F.sum("popular").alias("from_popular"),
            F.expr("sum(pairs - recent - popular) AS missed"),
            # Users are pre-aggregated by truth_size, so each group has pairs / truth_size users.
            F.expr(
                "sum((recent + popular) / truth_size) / sum(pairs / truth_size) AS mean_recall"
            ),
        )
    )


def _latest_example_time(events: DataFrame) -> datetime:
    latest = latest_example(events)
    if latest is None:
        raise InputError("There is no view or cart add to place a backtest by")
    return latest
