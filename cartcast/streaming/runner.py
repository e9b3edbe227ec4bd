"""Commit micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartcast.errors import InputError
from cartcast.scratch import scratch_scope
from cartcast.session import PUSHED_IDS, PUSHED_IDS_SETTING
from cartcast.sources import files
from cartcast.sources.store import TableChange, Store
from cartcast.sources.topics import Backlog, Topic
from cartcast.streaming.reorder import ReorderBuffer
from cartcast.streaming.retention import RetentionCleaner

# Takes a micro-batch and the store as of the previous batch; returns the changes to commit.
BatchHandler = Callable[[DataFrame, Store], Sequence[TableChange]]

# Takes a micro-batch, its batch ID and the store; yields each store version it commits.
_CommitHandler = Callable[[DataFrame, int, Store], Iterator[Store]]

_CHECKPOINT_DIR = "_checkpoint"


def start(
    stream: DataFrame,
    output: str,
    handler: BatchHandler,
    interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that writes ``stream`` to the store at ``output``.

    With a trigger ``interval`` such as ``"10 seconds"`` the query keeps running; without one it
    stops after processing all available data. Writes are idempotent: changes are committed with
    their batch ID, so a batch that Spark replays after a restart is detected and skipped.
    """

    def commit_batch(batch: DataFrame, batch_id: int, store: Store) -> Iterator[Store]:
        if _is_new_batch(batch_id, store):
            yield store.commit(*handler(batch, store), batch_id=batch_id)
        else:
            # Spark's own state store advances only if the batch is consumed.
            batch.write.format("noop").mode("append").save()

    return _start_query(stream, output, commit_batch, interval, mode)


def consume_topic(
    spark: SparkSession,
    topic: Topic,
    output: str,
    handler: BatchHandler,
    interval: str | None = None,
    in_order: bool = False,
) -> StreamingQuery:
    """Like ``start``, for a topic. ``handler`` gets at most ``topic.messages_per_batch`` messages.

    With ``in_order``, a message is buffered while the topic has an unread message that arrived
    earlier. The handler then sees arrival order regardless of file and batch boundaries.
    """

    def commit_batch(batch: DataFrame, batch_id: int, store: Store) -> Iterator[Store]:
        if _is_new_batch(batch_id, store):
            unread_from, changes = (
                topic.backlog(batch, store) if in_order else Backlog()
            )
            buffer = ReorderBuffer(store)
            messages = batch.drop("segment")
            buffered_runs = []
            if unread_from or buffer.runs or topic.is_oversized(batch):
                buffered_runs = buffer.with_batch(messages)
            else:
                changes = [*changes, *handler(messages, store)]
            store = store.commit(
                *changes, batch_id=batch_id, held=buffered_runs, unread_from=unread_from
            )
            yield store
        release_limits = store.notes.get("unread_from"), topic.messages_per_batch
        for end in ReorderBuffer(store).release_points(*release_limits):
            buffer = ReorderBuffer(store)
            changes = handler(buffer.before(end), store)
            store = store.commit(*changes, held=buffer.released_until(end))
            yield store

    return _start_query(
        topic.stream(spark, output), output, commit_batch, interval, "append"
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _is_new_batch(batch_id: int, store: Store) -> bool:
    return batch_id > store.notes.get("batch_id", -1)


def _start_query(
    stream: DataFrame,
    output: str,
    commit_batch: _CommitHandler,
    interval: str | None,
    mode: str,
) -> StreamingQuery:
    has_batches = "batch_id" in Store.open(stream.sparkSession, output).notes
    if has_batches and not files.exists(
        stream.sparkSession, f"{output}/{_CHECKPOINT_DIR}"
    ):
        raise InputError(
            f"{output} has lost its checkpoint; new batches would be taken for old"
        )
    cleaner = RetentionCleaner()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Each query has its own session, so this does not affect the caller's configuration.
        spark = batch.sparkSession
        spark.conf.set(PUSHED_IDS_SETTING, PUSHED_IDS)
        store = Store.open(spark, output)
        versions = commit_batch(batch, batch_id, store)
        while True:
            with scratch_scope(spark):
                previous, store = store, next(versions, None)
            if store is None:
                return
            cleaner.follow(previous, store)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option(
        "checkpointLocation", f"{output}/{_CHECKPOINT_DIR}"
    )
    return (
        writer.trigger(**trigger).outputMode(mode).foreachBatch(process_batch).start()
    )
