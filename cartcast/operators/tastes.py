"""Learned retrieval using taste clusters found by label propagation on the user-item graph.

A user's affinity for an item blends their own interest with their cluster's, which is in turn
smoothed with global popularity. For unseen items, affinity follows the cluster's ranking, so the
exact top items are found without scoring every user against the catalogue, as a latent factor
model would require.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.functions.columns import typed_literal, union_all
from cartcast.functions.events import event_weight
from cartcast.operators.retrieval import top_items
from cartcast.operators.skew import Lookup, top_n_per_key, with_lookups
from cartcast.schemas import PAIR_KEYS
from cartcast.scratch import materialize


@dataclass(frozen=True)
class TasteSettings:
    """Hyperparameters of the taste model. Prior weights are in units of interest."""

    sweeps: int = 3
    group_prior: float = 10.0
    popularity_prior: float = 50.0
    list_size: int = 20


@dataclass(frozen=True)
class TasteModel:
    """A fitted taste model.

    ``interests``  per user-item pair: the user's ``interest`` and their ``taste`` cluster
    ``tastes``     per cluster and item: the item's ``share`` of the cluster's interest
    """

    interests: DataFrame
    tastes: DataFrame
    settings: TasteSettings

    def recommend(self) -> DataFrame:
        """Return each user's top ``list_size`` items by ``affinity``, ranked in ``item_rank``.

        A user's top seen items and their cluster's top items are merged as arrays in a single row
        per user, so the recommendation lists themselves are never shuffled.
        """
        top_n = self.settings.list_size
        prior = self.settings.group_prior

        def collect_top_items(
            df: DataFrame, key: str, rank_by: Column, score: Column
        ) -> DataFrame:
            top_df = top_n_per_key(
                df, [key], [rank_by.desc(), "item_id"], top_n, "place"
            )
            entry = F.struct((-score).alias("aversion"), "item_id")
            return top_df.groupBy(key).agg(F.collect_list(entry).alias(f"by_{key}"))

        share, score = F.col("share"), F.col("appeal")
        cluster_top_items = collect_top_items(
            self.tastes, "taste", share, prior * share
        )
        seen_items = with_lookups(
            self.interests, Lookup(self.tastes, ("taste", "item_id"))
        ).select(*PAIR_KEYS, (F.col("interest") + prior * share).alias("appeal"))
        user_totals = self.interests.groupBy("user_id", "taste").agg(
            F.sum("interest").alias("total")
        )
        users = materialize(
            user_totals.join(
                collect_top_items(seen_items, "user_id", score, score), "user_id"
            )
        )

        unseen_expr = "filter(by_taste, entry -> NOT array_contains(by_user_id.item_id, entry.item_id))"
        merged_items = F.expr(
            f"slice(sort_array(concat(by_user_id, {unseen_expr})), 1, {top_n})"
        )
        affinity = (-F.col("entry.aversion") / (F.col("total") + prior)).alias(
            "affinity"
        )
        return (
            with_lookups(users, Lookup(cluster_top_items, ("taste",)))
            .select(
                "user_id", "total", F.posexplode(merged_items).alias("offset", "entry")
            )
            .select(
                "user_id", F.expr("offset + 1 AS item_rank"), "entry.item_id", affinity
            )
        )


def fit_taste_model(
    events: DataFrame, settings: TasteSettings = TasteSettings()
) -> TasteModel:
    """Fit the model on all ``events``. Interest is ``log1p`` of a pair's total event weight."""
    pairs = materialize(
        events.groupBy(*PAIR_KEYS).agg(
            _quantize(F.log1p(F.sum(event_weight()))).alias("interest")
        )
    )
    user_totals, item_totals = (
        materialize(
            pairs.groupBy(f"{kind}_id").agg(F.sum("interest").alias(f"{kind}_total"))
        )
        for kind in ("user", "item")
    )
    # Down-weight best sellers and crawlers, which carry little signal about taste.
    edge_weight = _quantize(F.expr("interest / sqrt(sqrt(user_total * item_total))"))
    # Join users last so each user's edges are co-located and aggregate map-side before a shuffle.
    pairs_with_totals = with_lookups(
        pairs, Lookup(item_totals, ("item_id",)), Lookup(user_totals, ("user_id",))
    )
    edges = materialize(pairs_with_totals.select(*PAIR_KEYS, edge_weight.alias("vote")))

    user_labels = _select_top_labels(edges.toDF("user_id", "taste", "votes"), "user_id")
    for _ in range(settings.sweeps - 1):
        item_labels = _propagate_labels(
            with_lookups(edges, Lookup(user_labels, ("user_id",))), "item_id"
        )
        user_labels = _propagate_labels(
            with_lookups(edges, Lookup(item_labels, ("item_id",))), "user_id"
        )

    interests = materialize(with_lookups(pairs, Lookup(user_labels, ("user_id",))))
    return TasteModel(
        interests, _smoothed_item_shares(interests, item_totals, settings), settings
    )


def _quantize(value: Column) -> Column:
    """Round to the nearest multiple of 2**-16, so sums are order-independent and ties are stable."""
    return F.rint(value * 2**16) / 2**16


def _propagate_labels(labeled_edges: DataFrame, node_col: str) -> DataFrame:
    """Assign each user or item the ``taste`` label with the most weight among its neighbours."""
    label_weights = labeled_edges.groupBy(node_col, "taste").agg(
        F.sum("vote").alias("votes")
    )
    return _select_top_labels(label_weights, node_col)


def _select_top_labels(label_weights: DataFrame, node_col: str) -> DataFrame:
    top_label = F.expr("max(struct(votes, taste)).taste AS taste")
    return materialize(label_weights.groupBy(node_col).agg(top_label))


def _smoothed_item_shares(
    interests: DataFrame, item_totals: DataFrame, settings: TasteSettings
) -> DataFrame:
    """Compute each cluster's smoothed share for its seen items and the globally popular items.

    Any other item has a smaller share than all of those popular items.
    """
    global_total = item_totals.agg(F.sum("item_total")).first()[0]
    if global_total is None:
        raise InputError("There is no usable event to learn tastes from")
    popular_ids = [
        row.item_id
        for row in top_items(item_totals, "item_total", settings.list_size).collect()
    ]

    cluster_totals = materialize(
        interests.groupBy("taste").agg(F.sum("interest").alias("group_total"))
    )
    popular_padding = cluster_totals.withColumns(
        {
            "item_id": F.explode(typed_literal(popular_ids, "array<bigint>")),
            "interest": F.lit(0.0),
        }
    )
    cluster_interests = materialize(
        union_all([interests, popular_padding])
        .groupBy("taste", "item_id")
        .agg(F.sum("interest").alias("interest"))
    )
    prior = settings.popularity_prior
    smoothed_interest = F.col("interest") + prior * F.col("item_total") / global_total
    return with_lookups(
        cluster_interests,
        Lookup(cluster_totals, ("taste",)),
        Lookup(item_totals, ("item_id",)),
    ).select(
        "taste",
        "item_id",
        (smoothed_interest / (F.col("group_total") + prior)).alias("share"),
    )
