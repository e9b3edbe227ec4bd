"""A job's output folder: versioned Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder, and a small numbered JSON manifest then lists the subfolders
that make up each table. Readers use the latest manifest, so they never see partial output and an
interrupted run can safely be retried. This module never overwrites or deletes committed data, so
earlier versions stay readable. A store supports one writer at a time.

    <store>/<table>/v<version>-<token>/part-*.parquet
    <store>/_versions/<version>.json
"""

from __future__ import annotations

import logging
import re
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.errors import ConcurrentCommitError, InputError
from cartcast.functions.columns import union_all
from cartcast.session import run_in_parallel
from cartcast.sources import buckets, files
from cartcast.sources.buckets import LookupKeys

logger = logging.getLogger(__name__)

# Each change writes only its own rows. After MAX_PENDING_FOLDERS changes, the newest folders are
# compacted into one to bound read amplification. An older folder is included only once the newer
# ones reach MAX_PENDING_SHARE of its size.
MAX_PENDING_FOLDERS = 16
MAX_PENDING_SHARE = 0.25

# In an append-only, unordered table, a compacted folder of this size is never compacted again.
SETTLED_BYTES = 2**30


@dataclass(frozen=True)
class TableChange:
    """Rows to write to a table. If ``order`` is set (its first column must be a 64-bit id), the
    table is bucketed so that ``Store.read`` can look up ids without a full scan. Otherwise,
    ``compression`` can override the session's Parquet codec for these rows."""

    table: str
    rows: DataFrame
    order: Sequence[str] = field(default=(), kw_only=True)
    compression: str | None = field(default=None, kw_only=True)


@dataclass(frozen=True)
class Replace(TableChange):
    """Replace the contents of ``table`` with ``rows``."""


@dataclass(frozen=True)
class Append(TableChange):
    """Append ``rows`` to ``table``. If ``final`` is set, its files are excluded from compaction."""

    final: bool = False


@dataclass(frozen=True)
class Upsert(TableChange):
    """Upsert ``rows`` into ``table``, matching on ``keys``, which must be unique and non-null."""

    keys: Sequence[str]


@dataclass(frozen=True)
class Accumulate(Upsert):
    """Aggregate ``rows`` with stored rows by ``keys``, using ``sum``, ``min`` or ``max`` for each
    other column. Aggregation is deferred to reads and compaction, so stored rows are not read now.
    """

    functions: Mapping[str, str]


@dataclass(frozen=True)
class _TableMetadata:
    """A table's manifest entry. The first ``settled`` ``folders`` are excluded from compaction."""

    schema: dict
    folders: list[str]
    upsert_keys: list[str]
    order: Sequence[str] = ()
    settled: int = 0
    in_buckets: bool = False
    functions: Mapping[str, str] | None = None


@dataclass(frozen=True)
class Store:
    """A snapshot of an output folder at one version. Version 0 precedes the first commit."""

    spark: SparkSession
    path: str
    version: int = 0
    tables: Mapping[str, _TableMetadata] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    _listed: dict[tuple, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, path: str, version: int | None = None) -> Store:
        """Open the store at ``path`` at the given version, defaulting to the latest."""
        path = str(path).rstrip("/")
        latest_version = _find_latest_version(spark, path)
        version = latest_version if version is None else version
        if not 0 <= version <= latest_version:
            raise InputError(f"{path} has no version {version}")
        if version == 0:
            return cls(spark, path)
        manifest = files.read_json(spark, _version_file_path(path, version))
        tables = {
            name: _TableMetadata(**table) for name, table in manifest["tables"].items()
        }
        return cls(spark, path, version, tables, manifest["notes"])

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, lookup_keys: LookupKeys | None = None) -> DataFrame:
        """Read ``table`` at this version. Rows with ids not in ``lookup_keys`` may be pruned."""
        return self._content(self._table(table), lookup_keys)

    def read_or_empty(
        self, table: str, template: DataFrame, lookup_keys: LookupKeys | None = None
    ) -> DataFrame:
        """Read ``table`` if it exists, or return an empty DataFrame with ``template``'s schema."""
        return (
            self.read(table, lookup_keys)
            if table in self
            else template.filter(F.lit(False))
        )

    def folders(self, table: str) -> list[str]:
        """Return the paths of the Parquet folders of ``table``, oldest first."""
        return [f"{self.path}/{folder}" for folder in self._table(table).folders]

    def obsolete_folders(self, keep_versions: int = 1) -> list[str]:
        """List table folders unreferenced by the last ``keep_versions`` versions, for a retention job.

        Folders that an in-progress commit may still publish are never included.
        """
        retained_versions = range(
            max(self.version - keep_versions + 1, 1), self.version
        )
        stores = [
            self,
            *(
                Store.open(self.spark, self.path, version)
                for version in retained_versions
            ),
        ]
        referenced_folders = {
            f
            for store in stores
            for table in store.tables.values()
            for f in table.folders
        }
        return sorted(
            f"{self.path}/{name}/{folder}"
            for name in self.tables
            for folder in files.list_subfolders(self.spark, f"{self.path}/{name}")
            if (version_match := re.fullmatch(r"v(\d+)-[0-9a-f]+", folder))
            and int(version_match[1]) <= self.version
            and f"{name}/{folder}" not in referenced_folders
        )

    def new_folder(self, name: str) -> str:
        """Return a unique subfolder path for the next version, relative to the store."""
        return f"{name}/v{self.version + 1:06d}-{uuid4().hex[:8]}"

    def commit(self, *changes: TableChange, **notes: Any) -> Store:
        """Write the changes and publish them, with ``notes``, as the next version.

        Other tables and notes carry over unchanged.
        """
        updated_tables = run_in_parallel(
            self.spark, [partial(self._apply, change) for change in changes]
        )
        tables = {
            **self.tables,
            **{c.table: table for c, table in zip(changes, updated_tables)},
        }
        notes = {**self.notes, **notes}
        manifest = {
            "tables": {name: asdict(t) for name, t in tables.items()},
            "notes": notes,
        }
        version = self.version + 1
        if not files.create_json_atomically(
            self.spark, _version_file_path(self.path, version), manifest
        ):
            raise ConcurrentCommitError(f"{self.path} already has a version {version}")
        logger.info("Committed version %d of %s: %s", version, self.path, notes)
        return Store(self.spark, self.path, version, tables, notes)

    def row_counts(self, *tables: str) -> dict[str, int]:
        """Return the row count of each named table, or of every table if none is named."""
        names = tables or tuple(self.tables)
        tagged_dfs = [
            self.read(name).select(F.lit(name).alias("table")) for name in names
        ]
        counts = (
            union_all(tagged_dfs).groupBy("table").count().collect()
            if tagged_dfs
            else []
        )
        return dict.fromkeys(names, 0) | dict(counts)

    def logged(self, *tables: str) -> Store:
        """Log the row counts of the named tables and return the store."""
        logger.info("Rows in %s: %s", self.path, self.row_counts(*tables))
        return self

    def report(self) -> dict[str, Any]:
        """Return a job summary with the store's path, version, row counts and notes."""
        return {
            "path": self.path,
            "version": self.version,
            "rows": self.row_counts(),
            **self.notes,
        }

    def _table(self, name: str) -> _TableMetadata:
        if name not in self.tables:
            raise InputError(f"{self.path} holds no table '{name}'")
        return self.tables[name]

    def _apply(self, change: TableChange) -> _TableMetadata:
        name = change.table
        table = self.tables.get(change.table)
        if table is None or isinstance(change, Replace):
            table = _TableMetadata(
                {}, [], [], list(change.order), in_buckets=bool(change.order)
            )
        table = replace(table, schema=change.rows.schema.jsonValue())
        if isinstance(change, Upsert):
            functions = change.functions if isinstance(change, Accumulate) else None
            table = replace(table, upsert_keys=list(change.keys), functions=functions)
        is_sorted = table.in_buckets and isinstance(change, Replace)
        rows = change.rows.orderBy(*table.order) if is_sorted else change.rows
        table = self._extended(name, table, rows, change.compression)
        staged_folder = table.folders[-1]
        # The data size, and therefore the bucket count, is only known after the rows are written.
        if table.in_buckets and self._size([staged_folder]) > buckets.get_bucket_bytes(
            self.spark
        ):
            table = self._merged(name, table, len(table.folders) - 1, is_sorted)
        if isinstance(change, Append) and change.final:
            table = replace(table, settled=len(table.folders))
        elif len(table.folders) - table.settled > 1 + MAX_PENDING_FOLDERS:
            table = self._compacted(name, table)
        if staged_folder not in table.folders:
            files.remove(self.spark, f"{self.path}/{staged_folder}")
        return table

    def _compacted(self, name: str, table: _TableMetadata) -> _TableMetadata:
        """Compact the newest folders. Sizes fall geometrically, so a row is rewritten O(log n) times."""
        sizes = [self._size([folder]) for folder in table.folders[table.settled :]]
        while len(sizes) > 2 and sum(sizes[1:]) < sizes[0] * MAX_PENDING_SHARE:
            del sizes[0]
        merged = self._merged(name, table, len(table.folders) - len(sizes))
        is_final = sum(sizes) >= SETTLED_BYTES and not (
            table.upsert_keys or table.order
        )
        return replace(merged, settled=len(merged.folders)) if is_final else merged

    def _merged(
        self, name: str, table: _TableMetadata, first: int, is_sorted: bool = False
    ) -> _TableMetadata:
        base_table = replace(table, folders=table.folders[:first])
        folders_to_merge = table.folders[first:]
        rows = self._content(replace(table, folders=folders_to_merge))
        if not table.in_buckets:
            return self._extended(name, base_table, rows.hint("rebalance"))
        ids = self._scan(table, slice(first, None), None).select(table.order[0])
        return self._extended(
            name,
            base_table,
            buckets.assign_buckets(rows, ids, self._size(folders_to_merge), is_sorted),
        )

    def _extended(
        self,
        name: str,
        table: _TableMetadata,
        rows: DataFrame,
        compression: str | None = None,
    ) -> _TableMetadata:
        folder = self.new_folder(name)
        if table.in_buckets:
            buckets.write(rows, f"{self.path}/{folder}", table.order)
        else:
            rows.write.parquet(f"{self.path}/{folder}", compression=compression)
        return replace(table, folders=[*table.folders, folder])

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            files.size(self.spark, f"{self.path}/{folder}") for folder in folders
        )

    def _scan(
        self,
        table: _TableMetadata,
        folder_slice: slice,
        lookup_keys: LookupKeys | None,
        *extra_columns: Column,
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        paths = tuple(f"{self.path}/{folder}" for folder in table.folders[folder_slice])
        if not table.in_buckets:
            return (
                self.spark.read.schema(schema)
                .parquet(*paths)
                .select("*", *extra_columns)
            )
        if paths not in self._listed:
            self._listed[paths] = buckets.scan_folders(self.spark, paths, schema)
        rows = self._listed[paths].select("*", *extra_columns)
        return buckets.narrowed(rows, table.order[0], lookup_keys)

    def _content(
        self, table: _TableMetadata, lookup_keys: LookupKeys | None = None
    ) -> DataFrame:
        """Scan a table, merging on read. Only upserts are ranked; the base rows are anti-joined."""
        keys = table.upsert_keys
        if not keys or len(table.folders) == 1:
            return self._scan(table, slice(None), lookup_keys)
        if table.functions:
            aggregates = (
                F.expr(f"{func}({name}) AS {name}")
                for name, func in table.functions.items()
            )
            return (
                self._scan(table, slice(None), lookup_keys)
                .groupBy(*keys)
                .agg(*aggregates)
            )
        version = F.regexp_extract("_metadata.file_path", r".*/v(\d+)-", 1).cast(
            "bigint"
        )
        upserts = self._scan(
            table, slice(1, None), lookup_keys, version.alias("_version")
        )
        version_rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("_version"))
        )
        latest_upserts = (
            upserts.withColumn("_age", version_rank)
            .filter("_age = 1")
            .drop("_version", "_age")
        )
        base_rows = self._scan(table, slice(1), lookup_keys)
        return latest_upserts.unionByName(
            base_rows.join(upserts.select(*keys), keys, "left_anti")
        )


def _find_latest_version(spark: SparkSession, path: str) -> int:
    """Find the latest version by exponential search. Versions have no gaps, so no listing is needed."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _version_file_path(path, version))

    upper_bound = next(2**n for n in count() if is_missing(2**n))
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def _version_file_path(path: str, version: int) -> str:
    return f"{path}/_versions/{version:09d}.json"
