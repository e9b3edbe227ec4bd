"""Queries for validating and serving prediction and recommendation requests."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import requests, serving
from cartcast.operators.entities import split_state_by_kind
from cartcast.operators.features import FeatureSources
from cartcast.plans import serving as jobs
from cartcast.queries import inputs
from cartcast.schemas import FEATURES
from cartcast.scratch import create_scratch_folder
from cartcast.sources.dataset import read_table


def resolve_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's feature vector from a single source: live, snapshot, then manual."""
    requests_df = read_table(spark, data_dir, "predict_requests")
    resolved = serving.resolve_features(
        requests_df, inputs.feature_sources(spark, data_dir)
    )
    return resolved.select("request_id", "feature_source", "error", *FEATURES)


def predict_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production model's purchase probability for each prediction request."""
    requests_df = read_table(spark, data_dir, "predict_requests")
    model, sources = inputs.load_in_parallel(
        spark, data_dir, inputs.production_model, inputs.feature_sources
    )
    output = create_scratch_folder(spark, "predictions")
    return jobs.serve_predictions(requests_df, model, sources, output).read("answers")


def predict_during_store_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prediction requests without snapshots, falling back to caller-supplied features."""
    requests_df = read_table(spark, data_dir, "predict_requests")
    model, live_state = inputs.load_in_parallel(
        spark, data_dir, inputs.production_model, inputs.final_live_state
    )
    predictions = serving.predict(
        requests_df, model, FeatureSources(live=split_state_by_kind(live_state))
    )
    return predictions.select("request_id", "feature_source", "proba", "error")


def validate_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommendation request's mode, or the service limit it violates."""
    requests_df = read_table(spark, data_dir, "recommend_requests")
    validated = requests.validate_recommend_requests(requests_df)
    return validated.select("request_id", "top_k", "request_mode", "error")


def parse_candidate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user-entered, comma-separated candidate lists into item ids, flagging invalid input."""
    return requests.parse_candidate_text(read_table(spark, data_dir, "candidate_forms"))


def resolve_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid request's candidate list, falling back to the user's candidate pool."""
    requests_df = read_table(spark, data_dir, "recommend_requests")
    with_candidates = serving.with_candidate_lists(
        requests_df, inputs.candidate_index(spark, data_dir)
    )
    return serving.explode_candidates(with_candidates).select(
        "request_id", "candidate_pos", "item_id", "is_addtocart", "request_mode"
    )


def recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k items by purchase probability for each valid recommendation request."""
    requests_df = read_table(spark, data_dir, "recommend_requests")
    loaders = (
        inputs.production_model,
        inputs.index_and_snapshots,
        inputs.final_live_state,
    )
    model, (index, snapshots), live_state = inputs.load_in_parallel(
        spark, data_dir, *loaders
    )
    sources = FeatureSources(split_state_by_kind(live_state), snapshots)
    output = create_scratch_folder(spark, "recommendations")
    store = jobs.serve_recommendations(requests_df, model, index, sources, output)
    return store.read("ranked").select(*serving.RANKED_COLUMNS)


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the top 10 items by purchase probability for each known user."""
    store = jobs.recommend_for_all_users(
        inputs.events(spark, data_dir),
        inputs.production_model(spark, data_dir),
        create_scratch_folder(spark, "recommendations"),
    )
    return store.read("ranked").select("user_id", "item_rank", "item_id", "proba")
