"""Jobs that serve requests in batch and precompute recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.events import usable_events
from cartcast.operators.features import FeatureSources
from cartcast.operators.pools import build_current_pools, rank_pools
from cartcast.operators.retrieval import DEFAULT_TOP_K, CandidateIndex, IndexSettings
from cartcast.operators.scoring import TreeModel
from cartcast.operators.serving import DEFAULT_THRESHOLD, predict, recommend
from cartcast.sources.store import Replace, Store


def serve_predictions(
    requests: DataFrame,
    model: TreeModel,
    sources: FeatureSources,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> Store:
    """Write one row per prediction request to the ``answers`` table."""
    predictions_write = Replace("answers", predict(requests, model, sources, threshold))
    return Store.open(requests.sparkSession, output).commit(predictions_write)


def serve_recommendations(
    requests: DataFrame,
    model: TreeModel,
    index: CandidateIndex | None,
    sources: FeatureSources,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> Store:
    """Write recommendations to the ``ranked`` table and failed requests to ``failed``."""
    responses = recommend(requests, model, index, sources, threshold)
    return Store.open(requests.sparkSession, output).commit(
        Replace("ranked", responses.ranked), Replace("failed", responses.failed)
    )


def recommend_for_all_users(
    log: DataFrame,
    model: TreeModel,
    output: str,
    top_k: int = DEFAULT_TOP_K,
    settings: IndexSettings = IndexSettings(),
) -> Store:
    """Overwrite the ``ranked`` table with each known user's top-k items as of the end of the log."""
    pools = build_current_pools(
        usable_events(log), settings.pool_limit(top_k), settings
    )
    ranked_df = rank_pools(pools, model, top_k).select(
        "user_id",
        "item_rank",
        "item_id",
        "proba",
        F.lit(model.name).alias("model_name"),
        "as_of",
    )
    return Store.open(log.sparkSession, output).commit(Replace("ranked", ranked_df))
