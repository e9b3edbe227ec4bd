"""Queries for retrieving recommendation candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.columns import create_literal_df
from cartcast.functions.events import entity_key
from cartcast.operators import index_documents, retrieval, similarity
from cartcast.operators.backtest import history_before, last_period
from cartcast.plans import retrieval as jobs
from cartcast.queries import inputs
from cartcast.scratch import create_scratch_folder
from cartcast.sources.dataset import read_table
from cartcast.sources.index_files import load_exported_index


def build_candidate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the index of per-user recent items and popular items, then read it back."""
    events = inputs.events(spark, data_dir)
    output = create_scratch_folder(spark, "index")
    index = load_exported_index(jobs.build_candidate_index(events, output))
    popular_row = {"list_key": "popular", "item_ids": index.popular}
    return index.recent.select(
        entity_key("user").alias("list_key"), F.col("recent_items").alias("item_ids")
    ).union(
        create_literal_df(
            spark, [popular_row], "list_key string, item_ids array<bigint>"
        )
    )


def check_candidate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored index document and report its settings, before serving uses it."""
    documents = read_table(spark, data_dir, "index_documents")
    return index_documents.document_report(index_documents.parse_documents(documents))


def load_candidate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid index documents, in either layout, and return each user's candidate pool."""
    documents = read_table(spark, data_dir, "index_documents")
    return jobs.unpack_index_documents(
        documents, create_scratch_folder(spark, "pools")
    ).read("pools")


def rank_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 500 items by event weight over the last 90 days of the event log."""
    return retrieval.popular_items(inputs.events(spark, data_dir))


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 items by event count, the default for an explicit candidate list."""
    return retrieval.frequent_items(read_table(spark, data_dir, "event_log"))


def candidate_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pool for each known or requesting user: recent items padded with popular items."""
    index = inputs.candidate_index(spark, data_dir)
    return retrieval.user_pools(
        index, read_table(spark, data_dir, "recommend_requests")
    )


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top 20 co-occurring items across users' recent-item lists."""
    return similarity.cooccurring_items(
        retrieval.recent_items(inputs.events(spark, data_dir))
    )


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs whose user sets overlap by at least 30%."""
    return similarity.similar_items(inputs.events(spark, data_dir))


def learned_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a preference model on events before the backtest week; retrieve 20 items per user."""
    events = inputs.events(spark, data_dir)
    history = history_before(events, last_period(events))
    model = jobs.train_taste_model(history, create_scratch_folder(spark, "tastes"))
    return jobs.retrieve_taste_candidates(
        model, create_scratch_folder(spark, "lists")
    ).read("candidates")
