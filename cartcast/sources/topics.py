"""The live event topic, backed by Kafka or a folder of Parquet files, and streaming table reads.

Both topic types yield the columns of ``schemas.MESSAGES_SCHEMA``, plus a ``segment`` column
identifying each message's source file or Kafka partition.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.functions.arrival import (
    ArrivalPosition,
    arrival_position,
    to_arrival_position,
)
from cartcast.functions.columns import is_in_longs, typed_literal, union_all
from cartcast.schemas import MESSAGES_SCHEMA
from cartcast.scratch import materialize
from cartcast.sources import files
from cartcast.sources.dataset import read_parquet
from cartcast.sources.producer import (
    ORIGIN_COLUMNS,
    PRODUCED_MESSAGES_SCHEMA,
    publish_to_file_topic,
    filter_unsent_events,
)
from cartcast.sources.store import Accumulate, TableChange, Store

# Maximum size of a micro-batch of files, unless a single file is larger.
BATCH_BYTES_SETTING = "spark.cartcast.batchBytes"
DEFAULT_BATCH_BYTES = 2**30

DEFAULT_BATCH_MESSAGES = 10_000_000

# By default Spark ignores files over a week older than the newest, which can skip copied files.
_UNLIMITED_FILE_AGE = "100000d"

# Above this many new files, a full scan is cheaper than filtering on a list of the new ones.
_MAX_NAMED_FILES = 50_000

# Aggregate functions that merge a file's ledger entries across batches.
_LEDGER_AGGREGATES = {"first": "min", "is_read": "max"}


class Backlog(NamedTuple):
    """The arrival position of a topic's first unread message, if any, and the changes to commit
    with the batch so that the next backlog can be computed."""

    unread_from: ArrivalPosition | None = None
    changes: Sequence[TableChange] = ()


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or a folder that may keep receiving files, as a stream."""
    if not files.glob_exists(spark, path):
        raise InputError(f"There is nothing to stream from at {path}")
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file stream source accepts a single file only as a glob pattern.
        path = f"{hadoop_path.getParent()}/{{{hadoop_path.getName()}}}"
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(schema).parquet(path)


@dataclass(frozen=True)
class FileTopic:
    """A topic backed by immutable Parquet files, each identified by its path.

    ``new_partitions`` is the number of partitions to create when publishing to a topic with none.
    """

    path: str
    partition: int | None = None
    start: Literal["earliest", "latest"] = "earliest"
    messages_per_batch: int = DEFAULT_BATCH_MESSAGES
    new_partitions: int = 4

    def stream(self, spark: SparkSession, job_folder: str) -> DataFrame:
        """Stream one or all partitions. Starting offsets for "latest" are saved in ``job_folder``."""
        return self._chosen(
            stream_parquet(spark, self.path, MESSAGES_SCHEMA), job_folder
        )

    def is_oversized(self, batch: DataFrame) -> bool:
        """Return whether a batch exceeds ``messages_per_batch``, as Spark reads only whole files."""
        return batch.count() > self.messages_per_batch

    def backlog(self, batch: DataFrame, store: Store) -> Backlog:
        """Return the backlog remaining after ``batch`` for the consumer that writes to ``store``.

        The store's ``topic_files`` table is a ledger of each file's first arrival position and read
        status. Each file is scanned for the ledger once, when its path is first listed.
        """
        spark = batch.sparkSession
        listing = spark.read.format("binaryFile").load(self.path)
        listed_files = listing.selectExpr("_metadata.file_path AS segment")
        stored_ledger = [store.read("topic_files")] if "topic_files" in store else []
        new_files = listed_files
        messages = self._chosen(
            read_parquet(spark, self.path, MESSAGES_SCHEMA), store.path
        )
        if stored_ledger:
            new_files = listed_files.join(*stored_ledger, "segment", "left_anti")
            path_hashes = (
                new_files.select(F.xxhash64("segment"))
                .limit(_MAX_NAMED_FILES + 1)
                .collect()
            )
            if len(path_hashes) <= _MAX_NAMED_FILES:
                messages = messages.filter(
                    is_in_longs("xxhash64(segment)", [row[0] for row in path_hashes])
                )

        def aggregate_by_file(*dfs: DataFrame) -> DataFrame:
            aggregates = (
                F.expr(f"{func}({name}) AS {name}")
                for name, func in _LEDGER_AGGREGATES.items()
            )
            return union_all(dfs).groupBy("segment").agg(*aggregates)

        arrivals = messages.select("segment", arrival_position().alias("first"))
        read_files = batch.selectExpr("segment", "true AS is_read").distinct()
        ledger_entries = materialize(aggregate_by_file(arrivals, new_files, read_files))
        unread_files = (
            aggregate_by_file(ledger_entries, *stored_ledger)
            .filter("is_read IS NULL")
            .join(listed_files, "segment")
        )
        ledger_update = Accumulate(
            "topic_files", ledger_entries, ["segment"], _LEDGER_AGGREGATES
        )
        return Backlog(
            to_arrival_position(unread_files.agg(F.min("first")).first()[0]),
            [ledger_update],
        )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read all current messages, including the origin columns written by ``publish``."""
        return read_parquet(spark, self.path, PRODUCED_MESSAGES_SCHEMA)

    def publish(self, events: DataFrame, value: Column) -> int:
        """Publish the events not yet in the topic, exactly once, and return their count."""
        return publish_to_file_topic(events, value, self.path, self.new_partitions)

    def _chosen(self, messages: DataFrame, job_folder: str) -> DataFrame:
        messages = messages.withColumn("segment", F.col("_metadata.file_path"))
        if self.partition is not None:
            messages = messages.filter(F.col("msg_partition") == self.partition)
        if self.start == "earliest":
            return messages
        skipped_offsets = self._offsets_at_first_start(
            messages.sparkSession, job_folder
        )
        partition = F.col("msg_partition").cast("string")
        last_skipped = F.try_element_at(
            typed_literal(skipped_offsets, "map<string, bigint>"), partition
        )
        return messages.filter(
            last_skipped.isNull() | (F.col("msg_offset") > last_skipped)
        )

    def _offsets_at_first_start(
        self, spark: SparkSession, job_folder: str
    ) -> dict[str, int]:
        offsets_path = f"{job_folder}/_skipped_offsets.json"
        if not files.exists(spark, offsets_path):
            existing_messages = read_parquet(spark, self.path, MESSAGES_SCHEMA)
            last_offsets = (
                existing_messages.groupBy("msg_partition")
                .agg(F.max("msg_offset"))
                .collect()
            )
            files.create_json_atomically(spark, offsets_path, dict(last_offsets))
        return files.read_json(spark, offsets_path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector on the classpath."""

    servers: str
    name: str
    partition: int | None = None
    start: Literal["earliest", "latest"] = "earliest"
    messages_per_batch: int = DEFAULT_BATCH_MESSAGES

    def read_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        if self.partition is None:
            subscription = {"subscribe": self.name}
        else:
            subscription = {"assign": json.dumps({self.name: [self.partition]})}
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": self.start,
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            **subscription,
        }

    def stream(self, spark: SparkSession, job_folder: str) -> DataFrame:
        """Stream the topic. Starting offsets for "latest" are saved in Spark's checkpoint."""
        records = spark.readStream.format("kafka").options(**self.read_options()).load()
        return _from_kafka_records(records, "string(partition) AS segment")

    def is_oversized(self, batch: DataFrame) -> bool:
        """Return False, since the Kafka source enforces ``messages_per_batch`` itself."""
        return False

    def backlog(self, batch: DataFrame, store: Store) -> Backlog:
        """Return the backlog after ``batch``, based on each partition's next unread record, if any.

        A batch includes records from every partition with unread data, so partitions absent from
        it have no backlog.
        """
        next_messages = [batch.drop("segment").filter(F.lit(False))]
        for partition, last_offset in (
            batch.groupBy("msg_partition").agg(F.max("msg_offset")).collect()
        ):
            unread_records = self.records(
                batch.sparkSession,
                assign=json.dumps({self.name: [partition]}),
                startingOffsets=json.dumps({self.name: {partition: last_offset + 1}}),
            )
            next_messages.append(_from_kafka_records(unread_records.limit(1)))
        return Backlog(
            to_arrival_position(
                union_all(next_messages).agg(F.min(arrival_position())).first()[0]
            )
        )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages, with origin columns from the headers set by ``publish``."""
        origin_exprs = (
            f"try_cast(string(get(filter(headers, h -> h.key = '{x}'), 0).value) AS {data_type}) {x}"
            for x, data_type in zip(ORIGIN_COLUMNS, ("string", "bigint", "bigint"))
        )
        records = self.records(spark, subscribe=self.name, includeHeaders="true")
        return _from_kafka_records(records, *origin_exprs)

    def publish(self, events: DataFrame, value: Column) -> int:
        """Publish the events not yet in the topic and return their count.

        Spark's Kafka sink is not transactional, so a retried task may send duplicates.
        """
        unsent_events = materialize(
            filter_unsent_events(events, self.messages(events.sparkSession))
        )
        headers = (
            F.expr(f"struct('{x}' AS key, binary(string({x})) AS value)")
            for x in ORIGIN_COLUMNS
        )
        records = unsent_events.select("msg_key", value, F.array(*headers))
        self.send(records.toDF("key", "value", "headers"))
        return unsent_events.count()

    def records(self, spark: SparkSession, **options: str) -> DataFrame:
        """Batch-read the records selected by ``options``, up to the current end offsets."""
        reader = spark.read.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return reader.load(**options)

    def send(self, records: DataFrame) -> None:
        """Write records to the topic unchanged."""
        writer = records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        writer.save(topic=self.name)


def _from_kafka_records(records: DataFrame, *extra_exprs: str) -> DataFrame:
    return records.selectExpr(
        "offset AS msg_offset",
        "bigint(partition) AS msg_partition",
        "timestamp AS received_ts",
        "key AS msg_key",
        "value AS msg_value",
        *extra_exprs,
    )


Topic = FileTopic | KafkaTopic
