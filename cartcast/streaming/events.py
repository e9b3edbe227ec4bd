"""Live topic ingestion: validate each message, store typed events, and quarantine invalid messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartcast.functions.columns import union_all
from cartcast.operators.messages import (
    accepted_events,
    validate_messages,
    rejected_messages,
)
from cartcast.schemas import MESSAGE_ID_COLUMNS
from cartcast.scratch import materialize
from cartcast.sources.store import Append, TableChange, Store
from cartcast.sources.topics import Topic
from cartcast.streaming.runner import consume_topic


def start_event_ingestion(
    spark: SparkSession, topic: Topic, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append valid messages to the ``events`` table and invalid ones, unparsed, to ``rejected``."""

    def ingest_batch(batch: DataFrame, store: Store) -> list[TableChange]:
        validated = materialize(validate_messages(batch))
        return [
            Append("events", accepted_events(validated)),
            Append("rejected", rejected_messages(validated)),
        ]

    return consume_topic(spark, topic, output, ingest_batch, interval)


def read_validation_results(store: Store) -> DataFrame:
    """Return the ``accepted`` flag and validation ``error``, if any, of every ingested message."""
    validated = union_all([store.read("events"), store.read("rejected")])
    return validated.selectExpr(
        *MESSAGE_ID_COLUMNS, "error IS NULL AS accepted", "error"
    )
