"""Build candidate pools and their features in batch, directly from the event log.

A pool has a hundred or more items, so pool rows far outnumber events. To avoid shuffling them,
everything a user's pool needs is first aggregated into one bounded-size row per user, which is
then exploded, scored and ranked within its partition.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.functions.columns import alias_columns
from cartcast.functions.events import event_weight
from cartcast.functions.times import from_micros, timestamp_literal
from cartcast.operators.events import latest_time
from cartcast.operators.history import feature_columns
from cartcast.operators.retrieval import IndexSettings, candidate_pool
from cartcast.operators.scoring import TreeModel, top_k_per_list
from cartcast.operators.skew import Lookup, top_n_per_key, filter_by_keys, with_lookups
from cartcast.schemas import LOG_ORDER, PAIR_KEYS
from cartcast.scratch import materialize
from cartcast.session import run_in_parallel

# Pools are keyed by user and cutoff, so several cutoffs can be processed in one pass.
POOL_KEYS = ("user_id", "as_of")
_ITEM_KEYS = ("item_id", "as_of")

# Search this range first for the last event before a cutoff, to avoid a full scan of the log.
_DEFAULT_LOOKBACK = timedelta(days=1)


class _Cutoff(NamedTuple):
    """A cutoff time, with predicates for visible events and those that count towards popularity."""

    as_of: datetime
    knows: Column
    is_recent: Column


def build_current_pools(
    events: DataFrame, limit: int, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Build every user's pool from all events, as of the latest event time."""
    latest_ts = latest_time(events)
    if latest_ts is None:
        raise InputError("There is no usable event to build candidate pools from")
    cutoff = _Cutoff(latest_ts, F.lit(True), settings.counts_as_popular(latest_ts))
    return _build_pools(events, [cutoff], None, None, limit, settings)


def build_historical_pools(
    events: DataFrame,
    users: DataFrame,
    cutoff_times: Sequence[datetime],
    limit: int,
    settings: IndexSettings = IndexSettings(),
    suggestions: DataFrame | None = None,
) -> DataFrame:
    """Build point-in-time pools for ``users``, each from the events strictly before its ``as_of``.

    ``users`` has one row per ``POOL_KEYS``, with ``as_of`` in ``cutoff_times``. Cold-start users
    get popular items; a cutoff with no prior events produces no rows.

    ``suggestions`` may list up to ``limit`` extra items per pool, each with a ``suggestion_rank``.
    Their state is also collected, and ``suggested_pool`` puts them between recent and popular items.
    """
    cutoffs = [
        _Cutoff(
            as_of,
            F.col("event_ts") < timestamp_literal(as_of),
            settings.counts_as_popular(latest_ts),
        )
        for as_of, latest_ts in zip(
            cutoff_times, _latest_times_before(events, cutoff_times)
        )
    ]
    history = events.filter(F.col("event_ts") < timestamp_literal(max(cutoff_times)))
    return _build_pools(history, cutoffs, users, suggestions, limit, settings)


def explode_pools(pools: DataFrame) -> DataFrame:
    """Explode to one row per pool item, with ``candidate_pos`` and the seven features at ``as_of``."""
    nested_columns = ("pool", "recent_items", "popular", "touched", "user_state")
    features = feature_columns("{kind}_state.events", "{kind}_state.last", "as_of")
    return (
        pools.select("*", F.posexplode_outer("pool").alias("offset", "item_id"))
        .withColumn("touch", F.expr("try_element_at(touched, item_id)"))
        .withColumns(
            {
                "user_item_state": F.col("touch.user_item_state"),
                "item_state": F.expr(
                    "nvl(touch.item_state, try_element_at(popular, item_id))"
                ),
            }
        )
        .select(
            *(name for name in pools.columns if name not in nested_columns),
            "item_id",
            F.expr("offset + 1 AS candidate_pos"),
            F.lit(0).alias("is_addtocart"),
            *alias_columns(features),
        )
    )


def rank_pools(pools: DataFrame, model: TreeModel, top_k: int) -> DataFrame:
    """Return each pool's ``top_k`` items by purchase probability, with ``proba`` and ``item_rank``."""
    return top_k_per_list(explode_pools(pools), model, F.lit(top_k))


def _latest_times_before(
    events: DataFrame, cutoff_times: Sequence[datetime]
) -> list[datetime | None]:
    event_ts = F.col("event_ts")
    max_ts_exprs = [
        F.unix_micros(F.max(F.when(event_ts < timestamp_literal(as_of), event_ts)))
        for as_of in cutoff_times
    ]
    in_lookback = event_ts.between(
        timestamp_literal(min(cutoff_times) - _DEFAULT_LOOKBACK),
        timestamp_literal(max(cutoff_times)),
    )
    latest_micros = events.filter(in_lookback).select(*max_ts_exprs).first()
    if None in tuple(latest_micros):
        latest_micros = events.select(*max_ts_exprs).first()
    return list(map(from_micros, latest_micros))


def _build_pools(
    history: DataFrame,
    cutoffs: Sequence[_Cutoff],
    users: DataFrame | None,
    suggestions: DataFrame | None,
    limit: int,
    settings: IndexSettings,
) -> DataFrame:
    """Build one row per user and cutoff with ``pool``, ``recent_items``, ``is_cold`` and feature state.

    ``touched`` maps item ids to user-item and item state; ``popular`` maps them to item state.
    """
    pairs, items = run_in_parallel(
        history.sparkSession,
        [
            lambda: _pair_totals(history, cutoffs, users),
            lambda: _item_totals(history, cutoffs),
        ],
    )
    user_totals = pairs.groupBy(*POOL_KEYS).agg(
        F.expr(
            "struct(sum(events) AS events, max(latest.event_ts) AS last) AS user_state"
        )
    )
    popular_count = min(limit, settings.max_popular_items)
    popular_items = _popular_item_maps(items, popular_count)
    max_interactions = popular_count + settings.max_recent_items
    pool_prefixes = {"pool": F.col("recent_items")}
    if suggestions is None:
        pairs = pairs.withColumn("suggestion_rank", F.lit(None).cast("int"))
    else:
        pairs = pairs.join(suggestions, [*POOL_KEYS, "item_id"], "full")
        max_interactions += limit
        pool_prefixes["suggested_pool"] = F.concat("recent_items", "suggested_items")

    warm_users = _candidate_interactions(
        pairs, items, popular_items, max_interactions
    ).join(user_totals, list(POOL_KEYS))
    pool_users = (
        warm_users if users is None else users.join(warm_users, list(POOL_KEYS), "left")
    )
    return (
        pool_users.join(F.broadcast(popular_items), "as_of")
        .selectExpr(
            "*",
            "touches IS NULL AS is_cold",
            f"slice(touches.item_id, 1, least(met, {settings.max_recent_items})) AS recent_items",
            "map_from_arrays(touches.item_id, touches) AS touched",
        )
        .withColumns(
            {
                name: candidate_pool(
                    personalized_items, F.map_keys("popular"), F.lit(limit)
                )
                for name, personalized_items in pool_prefixes.items()
            }
        )
        .drop("touches", "met", "suggested_items")
    )


def _aggregate_per_cutoff(
    history: DataFrame,
    keys: Sequence[str],
    cutoffs: Sequence[_Cutoff],
    *extra_aggregates: Callable[[_Cutoff], Column],
) -> DataFrame:
    """Build a ``totals`` array per key, with each cutoff's ``events`` count and ``extra_aggregates``.

    Events are aggregated in a single pass, regardless of the number of cutoffs.
    """
    totals = (
        F.struct(
            timestamp_literal(cutoff.as_of).alias("as_of"),
            F.count_if(cutoff.knows).alias("events"),
            *(aggregate(cutoff) for aggregate in extra_aggregates),
        )
        for cutoff in cutoffs
    )
    return history.groupBy(*keys).agg(F.array(*totals).alias("totals"))


def _pair_totals(
    history: DataFrame, cutoffs: Sequence[_Cutoff], users: DataFrame | None
) -> DataFrame:
    def latest_event(cutoff: _Cutoff) -> Column:
        return F.max(F.when(cutoff.knows, F.struct(*LOG_ORDER))).alias("latest")

    if users is not None:
        history = filter_by_keys(history, users.select("user_id"))
    pairs = _aggregate_per_cutoff(history, PAIR_KEYS, cutoffs, latest_event)
    return materialize(
        pairs.select(*PAIR_KEYS, F.inline("totals")).filter("events > 0")
    )


def _item_totals(history: DataFrame, cutoffs: Sequence[_Cutoff]) -> DataFrame:
    def last_event_ts(cutoff: _Cutoff) -> Column:
        return F.max(F.when(cutoff.knows, F.col("event_ts"))).alias("last")

    def popularity_weight(cutoff: _Cutoff) -> Column:
        return F.sum(F.when(cutoff.knows & cutoff.is_recent, event_weight())).alias(
            "weight"
        )

    return materialize(
        _aggregate_per_cutoff(
            history, ["item_id"], cutoffs, last_event_ts, popularity_weight
        )
        .select("item_id", F.inline("totals"))
        .filter("events > 0")
        .selectExpr(*_ITEM_KEYS, "struct(events, last) AS item_state", "weight")
    )


def _popular_item_maps(items: DataFrame, limit: int) -> DataFrame:
    """Build a ``popular`` map per cutoff: the top ``limit`` items by descending weight.

    The result is small enough to broadcast.
    """
    weighted_items = items.filter("weight IS NOT NULL")
    return (
        top_n_per_key(
            weighted_items, ["as_of"], [F.desc("weight"), "item_id"], limit, "position"
        )
        .groupBy("as_of")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, item_id, item_state))) AS entries"
            )
        )
        .selectExpr(
            "as_of", "map_from_arrays(entries.item_id, entries.item_state) AS popular"
        )
    )


def _candidate_interactions(
    pairs: DataFrame, items: DataFrame, popular_items: DataFrame, limit: int
) -> DataFrame:
    """Collect ``touches`` per user and cutoff: the pairs eligible for the pool, newest first.

    Keeps all of the user's popular and suggested items, then the most recent others, up to ``limit``
    in total. The first ``met`` entries are actual interactions; the rest are only suggestions.
    """
    popular_flags = popular_items.selectExpr(
        "as_of", "explode(map_keys(popular)) AS item_id", "1 AS is_popular"
    )
    enriched_pairs = with_lookups(pairs, Lookup(items.drop("weight"), _ITEM_KEYS))
    flagged_pairs = enriched_pairs.join(
        F.broadcast(popular_flags), list(_ITEM_KEYS), "left"
    )
    is_optional = F.expr("is_popular IS NULL AND suggestion_rank IS NULL")
    interaction_sql = """struct(latest, item_id, item_state,
                      struct(events, latest.event_ts AS last) AS user_item_state)"""
    suggestion_sql = (
        "if(suggestion_rank IS NULL, NULL, struct(suggestion_rank, item_id))"
    )
    return (
        top_n_per_key(
            flagged_pairs, POOL_KEYS, [is_optional, F.desc("latest")], limit, "position"
        )
        .groupBy(*POOL_KEYS)
        .agg(
            F.expr(f"sort_array(collect_list({interaction_sql}), false) AS touches"),
            F.expr("int(count(latest)) AS met"),
            F.expr(
                f"sort_array(collect_list({suggestion_sql})).item_id AS suggested_items"
            ),
        )
    )
