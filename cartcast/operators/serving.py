"""Batch serving of prediction and recommendation requests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import typed_literal, union_all
from cartcast.operators.features import FeatureSources, feature_overrides
from cartcast.operators.requests import (
    GENERATED_MODE,
    validate_predict_requests,
    validate_recommend_requests,
)
from cartcast.operators.retrieval import CandidateIndex
from cartcast.operators.scoring import TreeModel, top_k_per_list, with_proba
from cartcast.operators.skew import Lookup, repartition_for_fanout, with_lookups
from cartcast.schemas import FEATURES, HISTORY_FEATURES, PAIR_KEYS
from cartcast.scratch import materialize

# Included in responses for callers that need a binary decision; never applied here.
DEFAULT_THRESHOLD = 0.5

RANKED_COLUMNS = (
    "request_id",
    "item_rank",
    *PAIR_KEYS,
    "proba",
    "feature_source",
    "request_mode",
    "num_candidates",
)


@dataclass(frozen=True)
class Recommendations:
    """Ranked items for successful requests, and errors for failed ones."""

    ranked: DataFrame
    failed: DataFrame


def resolve_features(requests: DataFrame, sources: FeatureSources) -> DataFrame:
    """Resolve each prediction request's ``feature_source`` and seven features, or set ``error``."""
    validated = (
        validate_predict_requests(requests)
        .withColumn("manual", feature_overrides())
        .drop(*HISTORY_FEATURES)
    )
    resolved = sources.choose(
        with_lookups(validated, *sources.lookups(), selective=True)
    )
    return resolved.withColumn(
        "error", F.coalesce("error", "feature_error")
    ).selectExpr(
        "request_id",
        "as_of",
        *PAIR_KEYS,
        "error",
        *(
            f"if(error IS NULL, {name}, NULL) AS {name}"
            for name in ("feature_source", *FEATURES)
        ),
    )


def predict(
    requests: DataFrame,
    model: TreeModel,
    sources: FeatureSources,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return a purchase probability or an ``error`` for each prediction request."""
    response = {
        "proba": F.col("proba"),
        "model_name": model.name,
        "threshold": float(threshold),
    }
    return with_proba(resolve_features(requests, sources), model).select(
        "request_id",
        *PAIR_KEYS,
        "feature_source",
        *(
            F.when(F.isnull("error"), value).alias(name)
            for name, value in response.items()
        ),
        "error",
    )


def with_candidate_lists(
    requests: DataFrame, index: CandidateIndex | None, *user_lookups: Lookup
) -> DataFrame:
    """Validate recommendation requests and add ``item_ids``: the supplied list or a generated pool.

    If the index is missing or the pool is empty, only requests that need a pool fail. Additional
    ``user_lookups`` reuse the shuffle that joins the recent items.
    """
    validated = validate_recommend_requests(requests)
    if index is None:
        lookups = user_lookups
        pool = F.array()
        error_code = "no_index"
    else:
        lookups = (index.lookup(), *user_lookups)
        pool = index.pool("top_k")
        error_code = "empty_pool"
    is_pool_empty = F.expr(f"request_mode = '{GENERATED_MODE}' AND size(item_ids) = 0")
    return (
        with_lookups(validated, *lookups, selective=True)
        .withColumn(
            "item_ids", F.coalesce("candidate_item_ids", "candidates.item_id", pool)
        )
        .withColumn(
            "error", F.when(is_pool_empty, error_code).otherwise(F.col("error"))
        )
        .drop("candidate_item_ids", "recent_items")
    )


def explode_candidates(candidate_lists: DataFrame) -> DataFrame:
    """Explode valid requests into candidate rows with position, cart flag and feature overrides."""
    excluded_cols = ("item_ids", "candidates", "is_addtocart", "error")
    request_cols = [
        name for name in candidate_lists.columns if name not in excluded_cols
    ]
    return (
        candidate_lists.filter("error IS NULL")
        .withColumn("num_candidates", F.size("item_ids"))
        .select("*", F.posexplode_outer("item_ids").alias("offset", "item_id"))
        .withColumn("entry", F.expr("get(candidates, offset)"))
        .select(
            *request_cols,
            "num_candidates",
            F.expr("offset + 1 AS candidate_pos"),
            "item_id",
            F.expr(
                "if(entry IS NULL, is_addtocart, nvl(entry.is_addtocart, 0)) AS is_addtocart"
            ),
            feature_overrides("entry.").alias("manual"),
        )
    )


def recommend(
    requests: DataFrame,
    model: TreeModel,
    index: CandidateIndex | None,
    sources: FeatureSources,
    threshold: float = DEFAULT_THRESHOLD,
    popular_sources: FeatureSources | None = None,
) -> Recommendations:
    """Return the ``top_k`` highest-scoring candidates for each recommendation request.

    A request fails if any of its candidates has unresolvable features. Candidates far outnumber
    requests and are never shuffled: the required feature state is aggregated into the request's
    row, which is then exploded, scored and ranked within its partition.

    Callers that already have the popular items' feature state can pass it as ``popular_sources``
    and omit those items from ``sources``.
    """
    # Popular items appear in every pool, so broadcast their state instead of looking it up.
    popular = typed_literal(index.popular if index else [], "array<bigint>")
    pair_lookups = sources.lookups(["user_item"])
    item_lookups = sources.lookups(["item"])
    user_lookups = [
        *sources.lookups(["user"]),
        *_popular_history_lookups(pair_lookups, popular),
    ]
    candidate_lists = materialize(with_candidate_lists(requests, index, *user_lookups))
    failed = candidate_lists.filter("error IS NOT NULL").select("request_id", "error")
    valid = repartition_for_fanout(
        candidate_lists.filter("error IS NULL"), "request_id"
    )
    popular_lookups = (popular_sources or sources).lookups(["item"])
    popular_tables = [
        _filter_by_items(lookup.table, popular) for lookup in popular_lookups
    ]
    candidates = sources.choose(
        _candidates_with_state(
            valid, pair_lookups + item_lookups, popular_tables, popular
        )
    )

    passthrough_cols = [name for name in RANKED_COLUMNS if name in candidates.columns]
    scoring_input = candidates.select(
        *passthrough_cols, "top_k", "candidate_pos", *FEATURES
    )
    ranked = top_k_per_list(scoring_input, model, F.col("top_k"))
    # When snapshots are available, validation has already ruled out unresolvable candidates.
    if sources.snapshots is None:
        unresolved = materialize(
            candidates.selectExpr("request_id", "feature_error AS error")
            .dropna()
            .distinct()
        )
        ranked = ranked.join(unresolved, "request_id", "left_anti")
        failed = failed.unionByName(unresolved)

    responses = ranked.select(
        *RANKED_COLUMNS,
        F.lit(model.name).alias("model_name"),
        F.lit(float(threshold)).alias("threshold"),
    )
    return Recommendations(responses, failed)


def _popular_history_lookups(
    pair_lookups: Sequence[Lookup], popular: Column
) -> list[Lookup]:
    """Build the lookup that adds ``met``: the popular items the user has interacted with."""
    if not pair_lookups:
        return []
    pairs = _filter_by_items(
        union_all(lookup.table.select(*PAIR_KEYS) for lookup in pair_lookups), popular
    )
    history = pairs.groupBy("user_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("met")
    )
    return [Lookup(history, ("user_id",))]


def _candidates_with_state(
    candidate_lists: DataFrame,
    lookups: Sequence[Lookup],
    popular_tables: Sequence[DataFrame],
    popular: Column,
) -> DataFrame:
    """Apply ``explode_candidates`` and add the lookups' feature state columns to each candidate."""
    if not lookups:
        return explode_candidates(candidate_lists)
    seen_popular = F.coalesce(F.array_intersect("met", "item_ids"), F.array())
    lookup_items = F.concat(F.array_except("item_ids", popular), seen_popular)
    lookup_keys = candidate_lists.select(
        "request_id", "user_id", F.explode(lookup_items).alias("item_id")
    )
    joined = with_lookups(lookup_keys, *lookups, selective=True)
    state_cols = [name for name in joined.columns if name not in lookup_keys.columns]
    entries = F.collect_list(F.struct("item_id", F.struct(*state_cols)))
    request_state = joined.groupBy("request_id").agg(
        F.map_from_entries(entries).alias("personal")
    )

    enriched = candidate_lists.drop("met").join(request_state, "request_id", "left")
    candidates = explode_candidates(enriched).withColumn(
        "own", F.expr("personal[item_id]")
    )
    exprs = {name: F.col("own")[name] for name in state_cols}
    for table in popular_tables:
        candidates = candidates.join(F.broadcast(table), "item_id", "left")
        exprs |= {
            name: F.coalesce(exprs[name], name)
            for name in table.drop("item_id").columns
        }
    return candidates.withColumns(exprs)


def _filter_by_items(table: DataFrame, items: Column) -> DataFrame:
    """Keep the rows whose ``item_id`` is in the constant array ``items``."""
    items_df = table.sparkSession.range(1, numPartitions=1).select(
        F.explode(items).alias("item_id")
    )
    return table.join(F.broadcast(items_df), "item_id", "left_semi")
