"""Queries that ingest, publish and profile the event log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import profiling
from cartcast.operators.ingest import FILE_REPORT, dropped_lines
from cartcast.operators.messages import validate_messages
from cartcast.plans import event_log
from cartcast.queries import inputs
from cartcast.schemas import MESSAGE_ID_COLUMNS
from cartcast.scratch import create_scratch_folder
from cartcast.sources.dataset import read_table
from cartcast.sources.topics import FileTopic

_MESSAGE_TEXT_EXPRS = ("string(msg_key) AS msg_key", "string(msg_value) AS msg_value")


def check_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each delivered CSV file before ingestion."""
    lines = read_table(spark, data_dir, "event_csv_lines")
    return event_log.validate_delivery(lines).select(*FILE_REPORT)


def preprocess_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV files into a cleaned, typed, time-ordered event log."""
    lines = read_table(spark, data_dir, "event_csv_lines")
    store = event_log.preprocess(lines, create_scratch_folder(spark, "log"))
    return store.read("events").drop("event_seq")


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines dropped from accepted files, by file and reason."""
    lines = read_table(spark, data_dir, "event_csv_lines")
    return dropped_lines(lines, event_log.validate_delivery(lines))


def append_event_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files to a stored copy of the log and reconcile daily row counts."""
    log_store = event_log.bootstrap_log(
        inputs.events(spark, data_dir), create_scratch_folder(spark, "log")
    )
    lines = read_table(spark, data_dir, "event_csv_lines")
    return event_log.reconcile_append(event_log.append_delivery(lines, log_store.path))


def publish_events(
    spark: SparkSession, data_dir: str, clock: datetime = inputs.REFERENCE_TIME
) -> DataFrame:
    """Replay the log's valid events to a topic as JSON keyed by user, and return the messages."""
    folder = create_scratch_folder(spark, "replay")
    topic = FileTopic(f"{folder}/topic")
    log = read_table(spark, data_dir, "event_log")
    event_log.publish_log(log, topic, f"{folder}/rejects", clock)
    return topic.messages(spark).selectExpr(
        "producer_seq AS event_seq", *_MESSAGE_TEXT_EXPRS
    )


def append_to_live_topic(
    spark: SparkSession, data_dir: str, clock: datetime = inputs.REFERENCE_TIME
) -> DataFrame:
    """Publish the log and each delivered file to a copy of the live topic, and return the new
    messages. Every producer publishes twice to simulate a retry after a lost acknowledgement.
    """
    folder = create_scratch_folder(spark, "producers")
    topic = FileTopic(f"{folder}/topic", new_partitions=1)
    read_table(spark, data_dir, "event_messages").write.parquet(topic.path)
    log, lines = (
        read_table(spark, data_dir, name) for name in ("event_log", "event_csv_lines")
    )
    for _ in range(2):
        event_log.publish_delivery(lines, topic, f"{folder}/rejected-lines", clock)
        event_log.publish_log(log, topic, f"{folder}/rejected-events", clock)
    new_messages_df = topic.messages(spark).filter("producer IS NOT NULL")
    return new_messages_df.selectExpr(
        "producer", "producer_seq", *MESSAGE_ID_COLUMNS, *_MESSAGE_TEXT_EXPRS
    )


def event_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows, unknown event types, duplicates and out-of-order events per day."""
    return profiling.daily_quality(read_table(spark, data_dir, "event_log"))


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message completeness, validity and lateness for each topic partition."""
    return profiling.message_lateness(
        validate_messages(read_table(spark, data_dir, "event_messages"))
    )


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users, items and pairs, to size the serving state."""
    return profiling.entity_counts(inputs.events(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and items that account for at least 0.5% of all events."""
    return profiling.find_hot_keys(inputs.events(spark, data_dir))
