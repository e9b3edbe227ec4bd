"""An append-only buffer that releases messages in arrival order, in chunks of bounded size.

Each batch is written once, as a sorted run. Releasing messages only advances the runs' cursors,
which live in the store's metadata and so commit atomically with the effects of those messages.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.arrival import (
    ARRIVAL_POSITION_COLUMNS,
    ArrivalPosition,
    arrived_between,
    to_arrival_position,
)
from cartcast.functions.columns import union_all
from cartcast.operators.skew import RunningAggregate, with_running_aggregates
from cartcast.schemas import MESSAGES_SCHEMA
from cartcast.sources import files
from cartcast.sources.store import Store

# Spark's default timestamp encoding has no statistics for data skipping, so also store a bigint.
_TIME_COLUMN = ARRIVAL_POSITION_COLUMNS[0]


class BufferedRun(NamedTuple):
    """Metadata for one buffered batch. Messages before ``cursor`` have already been released."""

    folder: str
    size: int
    first: ArrivalPosition
    last: ArrivalPosition
    cursor: ArrivalPosition | None = None

    def is_due(self, end: ArrivalPosition | None) -> bool:
        """Return whether the run may contain a pending message that arrived before ``end``."""
        return end is None or (self.cursor or self.first) < end


@dataclass(frozen=True)
class ReorderBuffer:
    """The buffer at one store version. Updates return the new value for ``notes["held"]``."""

    store: Store

    @property
    def runs(self) -> list[BufferedRun]:
        """The runs that still have pending messages."""
        return [BufferedRun(*run) for run in self.store.notes.get("held", [])]

    def with_batch(self, batch: DataFrame) -> list[BufferedRun]:
        """Write ``batch`` as a new run, unless it is empty, and return the updated list of runs."""
        folder = self.store.new_folder("held")
        position = F.struct(*ARRIVAL_POSITION_COLUMNS)
        messages = batch.withColumn(_TIME_COLUMN, F.unix_micros("received_ts"))
        messages.sortWithinPartitions(*ARRIVAL_POSITION_COLUMNS).write.parquet(
            f"{self.store.path}/{folder}"
        )
        size, *bounds = (
            self._scan([folder])
            .agg(F.count("*"), F.min(position), F.max(position))
            .first()
        )
        if size:
            return [
                *self.runs,
                BufferedRun(folder, size, *map(to_arrival_position, bounds)),
            ]
        files.remove(self.store.spark, f"{self.store.path}/{folder}")
        return self.runs

    def release_points(
        self, end: ArrivalPosition | None, max_messages: int
    ) -> list[ArrivalPosition | None]:
        """Return boundaries that split messages before ``end`` into chunks of ``max_messages``."""
        due_runs = [run for run in self.runs if run.is_due(end)]
        if sum(run.size for run in due_runs) <= max_messages:
            return [end] if due_runs else []
        positions = self._waiting(end).select(*ARRIVAL_POSITION_COLUMNS)
        numbered = with_running_aggregates(
            positions,
            ARRIVAL_POSITION_COLUMNS,
            [RunningAggregate("earlier", (), "sum", "1")],
        )
        boundaries = (
            numbered.filter(f"earlier > 0 AND earlier % {max_messages} = 0")
            .drop("earlier")
            .collect()
        )
        return [*sorted(map(to_arrival_position, boundaries)), end]

    def before(self, end: ArrivalPosition | None) -> DataFrame:
        """Return the pending messages that arrived before ``end``, one of ``release_points``."""
        return self._waiting(end).drop(_TIME_COLUMN)

    def released_until(self, end: ArrivalPosition | None) -> list[BufferedRun]:
        """Return the runs that remain after releasing ``before(end)``, with cursors advanced."""
        remaining_runs = [run for run in self.runs if end and run.last >= end]
        return [
            run._replace(cursor=end) if run.is_due(end) else run
            for run in remaining_runs
        ]

    def _waiting(self, end: ArrivalPosition | None) -> DataFrame:
        folders_by_cursor = defaultdict(list)
        for run in self.runs:
            if run.is_due(end):
                folders_by_cursor[tuple(run.cursor or ())].append(run.folder)
        return union_all(
            self._scan(folders).filter(arrived_between(list(cursor), end))
            for cursor, folders in folders_by_cursor.items()
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.store.spark.read.schema(
            f"{MESSAGES_SCHEMA}, {_TIME_COLUMN} bigint"
        )
        return reader.parquet(*(f"{self.store.path}/{folder}" for folder in folders))
