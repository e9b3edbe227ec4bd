"""Jobs that ingest CSV deliveries into the stored event log and publish events to the topic."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.functions.columns import union_all
from cartcast.functions.times import utc_date
from cartcast.operators.events import usable_events
from cartcast.operators.ingest import (
    EVENT_COLUMNS,
    FILE_REPORT,
    check_files,
    clean_events,
    parse_lines,
)
from cartcast.operators.messages import (
    REQUIRED_FIELDS,
    serialize_message,
    send_validation_error,
)
from cartcast.schemas import LOG_ORDER
from cartcast.scratch import materialize
from cartcast.sources.store import Append, TableChange, Replace, Store
from cartcast.sources.topics import Topic

logger = logging.getLogger(__name__)

LOG_PRODUCER_ID = "log"


@dataclass(frozen=True)
class Delivery:
    """A delivery's ``files`` with their validation status, and the valid files' clean ``events``."""

    files: DataFrame
    events: DataFrame

    @classmethod
    def new_to(cls, store: Store, lines: DataFrame, first_seq: int = 0) -> "Delivery":
        """Build a delivery from the files that ``store`` has not loaded yet, matched by name."""
        files = validate_delivery(lines)
        if "loaded_files" in store:
            files = files.join(store.read("loaded_files"), "file_name", "left_anti")
        return cls(files, materialize(clean_events(lines, files, first_seq)))

    def receipts(
        self, change_type: type[Append | Replace] = Append
    ) -> list[TableChange]:
        """Return changes recording loaded and rejected files. Commit them with the event changes."""
        report = self.files.select(*FILE_REPORT)
        return [
            change_type(
                "loaded_files", report.filter("status = 'ok'").select("file_name")
            ),
            Replace("refused_files", report.filter("status != 'ok'")),
        ]


def validate_delivery(lines: DataFrame, need_usable_file: bool = False) -> DataFrame:
    """Validate file headers. Raises if there are no files or, optionally, no valid ones."""
    files = materialize(check_files(lines))
    file_count, rejected_count = files.selectExpr(
        "count(*)", "count_if(status != 'ok')"
    ).first()
    if not file_count:
        raise InputError("There is no input file: the delivery has no lines")
    if need_usable_file and rejected_count == file_count:
        raise InputError(
            f"No file passes the header check; all {file_count} are refused"
        )
    if rejected_count:
        logger.warning(
            "%d of %d files have no usable header and are refused",
            rejected_count,
            file_count,
        )
    return files


def preprocess(lines: DataFrame, output: str) -> Store:
    """Overwrite the ``events`` table at ``output`` with a delivery's events, sorted by time."""
    files = validate_delivery(lines, need_usable_file=True)
    delivery = Delivery(files, materialize(clean_events(lines, files)))
    replace_events = Replace("events", delivery.events.orderBy(*LOG_ORDER))
    store = Store.open(lines.sparkSession, output)
    return store.commit(replace_events, *delivery.receipts(Replace)).logged("events")


def bootstrap_log(log: DataFrame, output: str) -> Store:
    """Initialize a stored event log at ``output`` with the usable events from ``log``."""
    replace_events = Replace("events", usable_events(log).select(*EVENT_COLUMNS))
    return Store.open(log.sparkSession, output).commit(replace_events)


def append_delivery(lines: DataFrame, log_path: str) -> Store:
    """Append the events from files that the stored log has not loaded yet.

    Their ``event_seq`` continues from the existing maximum. Daily counts of the new events are
    written to the ``added_per_day`` table.
    """
    store = Store.open(lines.sparkSession, log_path)
    first_seq = 0
    if "events" in store:
        first_seq = (
            store.read("events")
            .selectExpr("coalesce(max(event_seq) + 1, 0)")
            .first()[0]
        )
    delivery = Delivery.new_to(store, lines, first_seq)
    return store.commit(
        Append("events", delivery.events.orderBy(*LOG_ORDER), final=True),
        Replace("added_per_day", _rows_per_day(delivery.events, "rows_added")),
        *delivery.receipts(),
    )


def reconcile_append(log_store: Store) -> DataFrame:
    """Return daily counts for the latest append: rows before, rows added, rows and users after."""
    previous_store = Store.open(log_store.spark, log_store.path, log_store.version - 1)
    events = log_store.read("events")
    counts_after = events.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("user_id").alias("users_after"),
    )
    counts_before = _rows_per_day(
        previous_store.read_or_empty("events", events), "rows_before"
    )
    counts = union_all([counts_before, log_store.read("added_per_day"), counts_after])
    return counts.groupBy("event_date").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counts.columns[1:])
    )


def publish_log(
    log: DataFrame,
    topic: Topic,
    rejects_path: str,
    now: datetime,
    producer: str = LOG_PRODUCER_ID,
) -> Store:
    """Publish the log's events as a single producer, using ``event_seq`` as the sequence number."""
    producer_cols = {"producer": F.lit(producer), "producer_seq": F.col("event_seq")}
    return publish(log.withColumns(producer_cols), topic, rejects_path, now)


def publish_delivery(
    lines: DataFrame, topic: Topic, rejects_path: str, now: datetime
) -> Store:
    """Publish a delivery's clean events. Each file acts as a producer named ``file:<file_name>``,
    with line numbers as sequence numbers."""
    events = parse_lines(lines, validate_delivery(lines)).filter("error IS NULL")
    producer_exprs = ("'file:' || file_name AS producer", "line_no AS producer_seq")
    return publish(
        materialize(events.selectExpr(*producer_exprs, *REQUIRED_FIELDS)),
        topic,
        rejects_path,
        now,
    )


def publish(events: DataFrame, topic: Topic, rejects_path: str, now: datetime) -> Store:
    """Publish valid ``events``, keyed by user, skipping those their ``producer`` has already sent.

    The store at ``rejects_path`` receives invalid events with a reason in the ``rejected`` table,
    and records the ``sent`` count in its notes. An event without a ``producer_seq`` is invalid
    because it could not be deduplicated on a rerun.
    """
    origin_error = F.when(F.isnull("producer") | F.isnull("producer_seq"), "no_origin")
    validated_df = events.withColumn(
        "error", F.coalesce(send_validation_error(now), origin_error)
    )
    valid_df = validated_df.filter("error IS NULL").selectExpr(
        "producer",
        "bigint(producer_seq)",
        "string(user_id) AS msg_key",
        *REQUIRED_FIELDS,
    )
    sent_count = topic.publish(valid_df, serialize_message(now))
    replace_rejected = Replace("rejected", validated_df.filter("error IS NOT NULL"))
    return Store.open(events.sparkSession, rejects_path).commit(
        replace_rejected, sent=sent_count
    )


def _rows_per_day(events: DataFrame, count_col: str) -> DataFrame:
    return events.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.count("*").alias(count_col)
    )
