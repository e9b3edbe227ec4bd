"""Idempotent producer: resubmitted events are sent only once, including across restarts.

Input events have ``producer``, ``producer_seq``, ``msg_key`` and the fields used to build the
message value. Each message retains its ``ORIGIN_COLUMNS``, so the topic itself records what has
been sent. These include a digest of the fields, so no new events are lost if a producer restarts
its sequence numbers from 0.

Publishing to a file topic is all-or-nothing. Files are staged and committed in the topic's
``_outbox`` store, and only then moved into the topic folder, in order. The next publish first
completes any unfinished move, and a producer retries if another one commits before it.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.errors import ConcurrentCommitError
from cartcast.functions.columns import typed_literal, alias_columns
from cartcast.operators.skew import (
    Lookup,
    RunningAggregate,
    with_file_lookup,
    with_running_aggregates,
)
from cartcast.schemas import MESSAGE_ID_COLUMNS, MESSAGES_SCHEMA
from cartcast.scratch import materialize, scratch_scope
from cartcast.sources import files
from cartcast.sources.dataset import read_parquet
from cartcast.sources.store import Store

logger = logging.getLogger(__name__)

ORIGIN_COLUMNS = ("producer", "producer_seq", "digest")
PRODUCED_MESSAGES_SCHEMA = (
    f"{MESSAGES_SCHEMA}, producer string, producer_seq bigint, digest bigint"
)

# Maximum number of messages per topic file. A file is the smallest unit a consumer can read.
SEGMENT_MESSAGES = 1_000_000

# Spark output file names contain the task number and a per-task file counter.
_FILE_NAME_PATTERN = r"^part-(\d+).*c(\d+)\."

# Sequence numbers are compared in ranges whose members differ only in this many low-order bits.
_RANGE_BITS = 16
_RANGE_KEYS = ("producer", "_range")


def filter_unsent_events(
    events: DataFrame, sent: DataFrame, **leading_columns: Column
) -> DataFrame:
    """Add a ``digest`` to the events, deduplicate them, and drop those whose origin is in ``sent``.

    Adds ``leading_columns`` and sorts by them and the origin columns, reusing the deduplication
    shuffle. Only messages within the input's sequence number range are compared, so older files
    are skipped.
    """
    payload_columns = sorted(set(events.columns) - set(ORIGIN_COLUMNS))
    seq_bounds = events.selectExpr("min(producer_seq)", "max(producer_seq)").first()
    sent_in_range = sent.filter(F.col("producer_seq").between(*seq_bounds)).select(
        *ORIGIN_COLUMNS
    )
    # Use a single struct key, or Spark would drop a constant producer from some keys and reshuffle.
    return (
        _exclude_sent(
            events.withColumn("digest", F.xxhash64(*payload_columns)), sent_in_range
        )
        .select(
            F.struct(*alias_columns(leading_columns), *ORIGIN_COLUMNS).alias("_place"),
            *payload_columns,
        )
        .repartitionByRange("_place")
        .dropDuplicates(["_place"])
        .orderBy("_place")
        .select("_place.*", *payload_columns)
    )


def publish_to_file_topic(
    events: DataFrame, value: Column, folder: str, new_partitions: int
) -> int:
    """Publish events to a file topic and return the number of messages added.

    The message key selects one of the partitions the topic had at its first publish, or one of
    ``new_partitions`` partitions if it had none. Offsets continue from each partition's end without
    gaps and increase with each producer's sequence numbers. New messages get a later arrival time
    than all existing ones.
    """
    spark = events.sparkSession
    files.ensure_folder(spark, folder)
    while True:
        outbox = Store.open(spark, f"{folder}/_outbox")
        _flush_outbox(outbox, folder)
        staged = outbox.new_folder("segments")
        with scratch_scope(spark):
            commit_notes = _stage_messages(
                events, value, folder, outbox, staged, new_partitions
            )
        if not commit_notes["messages"]:
            return 0
        try:
            _flush_outbox(outbox.commit(staged=staged, **commit_notes), folder)
            return commit_notes["messages"]
        except ConcurrentCommitError:
            logger.info(
                "Another producer has published to %s meanwhile; starting again", folder
            )
            files.remove(spark, f"{outbox.path}/{staged}")


def _exclude_sent(events: DataFrame, sent: DataFrame) -> DataFrame:
    """Return the events whose origin is not in ``sent``.

    A sequence number range with no sent messages is new, and one with matching checksums on both
    sides has already been sent. Only the remaining ranges are shuffled for a row-level anti join.
    """

    def compute_range_checksums(df: DataFrame, alias: str) -> DataFrame:
        checksum = F.sum(F.xxhash64(*ORIGIN_COLUMNS).cast("decimal(20, 0)"))
        return df.groupBy(*_RANGE_KEYS).agg(
            F.struct(F.count("*"), checksum).alias(alias)
        )

    def filter_by_ranges(
        df: DataFrame, ranges: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        return with_file_lookup(
            df, Lookup(ranges.select(*_RANGE_KEYS), _RANGE_KEYS, how)
        )

    range_id = F.shiftright("producer_seq", _RANGE_BITS)
    events, sent = (df.withColumn("_range", range_id) for df in (events, sent))
    sent_ranges = materialize(compute_range_checksums(sent, "sent"))
    if sent_ranges.isEmpty():
        return events
    shared_ranges = compute_range_checksums(events, "offered").join(
        sent_ranges, list(_RANGE_KEYS)
    )
    new_events = filter_by_ranges(events, sent_ranges, "left_anti")
    mismatched_ranges = materialize(shared_ranges.filter("offered != sent"))
    if mismatched_ranges.isEmpty():
        return new_events
    missing_events = filter_by_ranges(events, mismatched_ranges).join(
        filter_by_ranges(sent, mismatched_ranges), list(ORIGIN_COLUMNS), "left_anti"
    )
    return new_events.unionByName(missing_events)


def _stage_messages(
    events: DataFrame,
    value: Column,
    folder: str,
    outbox: Store,
    staged: str,
    new_partitions: int,
) -> dict:
    sent = read_parquet(outbox.spark, folder, PRODUCED_MESSAGES_SCHEMA)
    end_aggregates = (F.max("msg_offset"), F.unix_micros(F.max("received_ts")))
    partition_ends = sorted(
        sent.groupBy("msg_partition").agg(*end_aggregates).collect()
    )
    partitions = outbox.notes.get("partitions") or [row[0] for row in partition_ends]
    partitions = partitions or list(range(new_partitions))

    sorted_events = filter_unsent_events(
        events, sent, msg_partition=_partition_for_key(partitions)
    )
    segments = materialize(sorted_events, maxRecordsPerFile=str(SEGMENT_MESSAGES))
    if message_count := segments.count():
        min_received_micros = F.lit(
            max((micros + 1 for _, _, micros in partition_ends), default=0)
        )
        events_with_offsets = _with_offsets(
            segments,
            {
                str(partition): last_offset + 1
                for partition, last_offset, _ in partition_ends
            },
        )
        messages = events_with_offsets.sortWithinPartitions(
            "segment", *MESSAGE_ID_COLUMNS
        ).select(
            "msg_offset",
            "msg_partition",
            F.greatest(
                F.current_timestamp(), F.timestamp_micros(min_received_micros)
            ).alias("received_ts"),
            F.col("msg_key").cast("binary"),
            value.cast("binary").alias("msg_value"),
            *ORIGIN_COLUMNS,
            "segment",
        )
        messages.write.partitionBy("segment").parquet(f"{outbox.path}/{staged}")
    return {"messages": message_count, "partitions": partitions}


def _partition_for_key(partitions: list[int]) -> Column:
    """Choose a partition by the key's MD5 hash, which producers in any language can reproduce."""
    hash_prefix = F.md5(F.coalesce(F.col("msg_key").cast("binary"), F.lit(b""))).substr(
        1, 7
    )
    key_hash = F.conv(hash_prefix, 16, 10).cast("int")
    return F.get(typed_literal(partitions, "array<bigint>"), key_hash % len(partitions))


def _with_offsets(segments: DataFrame, next_offsets: dict[str, int]) -> DataFrame:
    """Assign per-partition offsets to the rows of sorted files, and add each file's ``segment``.

    The running sum covers only per-file row counts, so a partition skewed by a crawler does not
    have to be processed in a single task.
    """
    rows = segments.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    task_id, file_index = (
        F.regexp_extract("_file", _FILE_NAME_PATTERN, n).cast("bigint") for n in (1, 2)
    )
    file_counts = (
        rows.groupBy("_file", "msg_partition")
        .agg(F.count("*").alias("size"), F.min("_row").alias("first_row"))
        .withColumn("segment", F.shiftleft(task_id, 32) + file_index)
    )
    running_counts = with_running_aggregates(
        file_counts,
        ["segment"],
        [RunningAggregate("before", ("msg_partition",), "sum", "size")],
    )
    next_offset = typed_literal(next_offsets, "map<string, bigint>")[
        F.col("msg_partition").cast("string")
    ]
    offset_shift = (
        F.coalesce(next_offset, F.lit(0)) + F.col("before") - F.col("first_row")
    )
    file_shifts = materialize(
        running_counts.select(
            "_file", "msg_partition", "segment", offset_shift.alias("_shift")
        )
    )
    rows_with_shift = with_file_lookup(
        rows, Lookup(file_shifts, ("_file", "msg_partition"))
    )
    return rows_with_shift.withColumn("msg_offset", F.col("_row") + F.col("_shift"))


def _flush_outbox(outbox: Store, folder: str) -> None:
    """Move the latest commit's remaining files into the topic, in order, so readers see no gaps."""
    if not outbox.version:
        return
    staging_path = f"{outbox.path}/{outbox.notes['staged']}"
    segment_folders = files.list_subfolders(outbox.spark, staging_path)
    for segment in sorted(
        int(name.removeprefix("segment=")) for name in segment_folders
    ):
        prefix = f"{folder}/{outbox.version:09d}-{segment:016x}-"
        files.move_files(outbox.spark, f"{staging_path}/segment={segment}", prefix)
