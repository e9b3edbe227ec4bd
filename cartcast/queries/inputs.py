"""Shared query inputs derived from a dataset."""

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators.entities import (
    EntityTables,
    split_state_by_kind,
    live_state,
    snapshots,
    snapshots_from_pair_totals,
)
from cartcast.operators.events import usable_events
from cartcast.operators.examples import holdout_examples, labeled_examples
from cartcast.operators.features import FeatureSources
from cartcast.operators.ingest import clean_events
from cartcast.operators.messages import decode_messages
from cartcast.operators.retrieval import (
    CandidateIndex,
    build_index,
    build_index_from_pair_totals,
    pair_totals,
)
from cartcast.operators.scoring import TreeModel
from cartcast.plans.event_log import validate_delivery
from cartcast.plans.training import BASELINE
from cartcast.plans.training_set import build_training_set
from cartcast.scratch import materialize, create_scratch_folder
from cartcast.session import run_in_parallel
from cartcast.sources.dataset import read_table
from cartcast.sources.models import load_model, load_models
from cartcast.sources.store import Store

# Default for the current time, fixed so that query results are reproducible.
REFERENCE_TIME = datetime(2025, 5, 6, tzinfo=timezone.utc)


def load_in_parallel(
    spark: SparkSession, data_dir: str, *loaders: Callable[[SparkSession, str], Any]
) -> list[Any]:
    """Load several of this module's inputs concurrently."""
    return run_in_parallel(
        spark, [partial(loader, spark, data_dir) for loader in loaders]
    )


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable events from the stored event log."""
    return usable_events(read_table(spark, data_dir, "event_log"))


def delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events from the delivered CSV files."""
    lines = read_table(spark, data_dir, "event_csv_lines")
    return materialize(clean_events(lines, validate_delivery(lines)))


def training_set(spark: SparkSession, data_dir: str) -> Store:
    """Build and store the train, val and test splits from the event log."""
    return build_training_set(
        events(spark, data_dir), create_scratch_folder(spark, "training-set")
    )


def examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled examples from the stored event log, without downsampling."""
    return labeled_examples(events(spark, data_dir))


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled examples for the val and test weeks."""
    return holdout_examples(events(spark, data_dir))


def candidate_index(spark: SparkSession, data_dir: str) -> CandidateIndex:
    """Build the candidate index from the full event log."""
    return build_index(events(spark, data_dir))


def index_and_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[CandidateIndex, EntityTables]:
    """Build the candidate index and snapshots from a single aggregation of the full event log."""
    pair_totals_df = materialize(pair_totals(events(spark, data_dir)))
    return build_index_from_pair_totals(pair_totals_df), snapshots_from_pair_totals(
        pair_totals_df
    )


def live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid live messages into events."""
    return decode_messages(read_table(spark, data_dir, "event_messages"))


def final_live_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live state after all messages have been consumed."""
    return materialize(live_state(live_events(spark, data_dir)).drop("entity_key"))


def feature_sources(spark: SparkSession, data_dir: str) -> FeatureSources:
    """Return the final live state together with snapshots of the full event log."""
    live_tables = split_state_by_kind(final_live_state(spark, data_dir))
    return FeatureSources(live_tables, snapshots(events(spark, data_dir)))


def stored_models(spark: SparkSession, data_dir: str) -> list[TreeModel]:
    """Load all stored models."""
    return list(load_models(read_table(spark, data_dir, "model_trees")).values())


def production_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Load the stored production model."""
    return load_model(read_table(spark, data_dir, "model_trees"), BASELINE)
