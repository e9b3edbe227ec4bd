"""A Parquet layout that supports point lookups by id without a full table scan.

Rows are range-partitioned into buckets by id, then sorted by id and written in small pages. A
lookup is a plain filter: Spark prunes partitions and Parquet's page indexes skip pages. It reads
about one page per id, regardless of table size.

    <folder>/from_id=<min_id>/to_id=<max_id>/part-*.parquet
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.functions.columns import is_in_longs, typed_literal, union_all
from cartcast.operators.skew import estimated_bytes
from cartcast.session import PUSHED_IDS

# Approximate maximum size of a bucket.
BUCKET_BYTES_SETTING = "spark.cartcast.bucketBytes"
DEFAULT_BUCKET_BYTES = 2**26

# More ids than this make the query plan too large, so they are joined with the full table instead.
MAX_IDS = 10_000

_BUCKET_COLUMNS = ("from_id", "to_id")
_LEAST_ID, _GREATEST_ID = -(2**63), 2**63 - 1
_SAMPLES_PER_BUCKET = 20

# Number of id-filtered scans that cost about as much as a full scan of one bucket.
_SCANS_PER_BUCKET = 16

# Keep single-page reads cheap: no dictionary to load, and a small page index per row group.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 200,
    "parquet.block.row.count.limit": 100_000,
    "parquet.enable.dictionary": False,
}


class LookupKeys:
    """Lookup ids from the single-column DataFrame ``rows``, collected lazily and cached."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows

    @cached_property
    def ids(self) -> list[int] | None:
        """The sorted distinct ids, or None if there are too many to push down as a filter."""
        id_rows = self._rows.dropna().distinct().limit(MAX_IDS + 1).collect()
        return sorted(row[0] for row in id_rows) if len(id_rows) <= MAX_IDS else None


def get_bucket_bytes(spark: SparkSession) -> int:
    """Return the size in bytes at which a folder is split into multiple buckets."""
    return int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))


def assign_buckets(
    rows: DataFrame, ids: DataFrame, size: int, is_sorted: bool
) -> DataFrame:
    """Assign ``size`` bytes of rows to range buckets, with boundaries sampled from ``ids``.

    Sorted input needs no shuffle. A bucket skewed by a hot key, such as a crawler's id, is split
    across multiple tasks.
    """
    num_buckets = size // get_bucket_bytes(rows.sparkSession) + 1
    if num_buckets == 1:
        return rows.repartition(1)
    fraction = min(1.0, num_buckets * _SAMPLES_PER_BUCKET / max(ids.count(), 1))
    sampled_ids = sorted(
        row[0] for row in ids.sample(fraction, seed=0).dropna().collect()
    ) or [_LEAST_ID]
    starts = sorted(
        {
            _LEAST_ID,
            *(
                sampled_ids[len(sampled_ids) * n // num_buckets]
                for n in range(1, num_buckets)
            ),
        }
    )
    lower_bounds = typed_literal(starts, "array<bigint>")
    upper_bounds = typed_literal(
        [start - 1 for start in starts[1:]] + [_GREATEST_ID], "array<bigint>"
    )
    bucketed = rows.withColumn(
        "_bucket", _binary_search_floor(F.col(*ids.columns), lower_bounds, len(starts))
    )
    clustered = bucketed if is_sorted else bucketed.hint("rebalance", "_bucket")
    bound_columns = (
        F.get(bounds, "_bucket") for bounds in (lower_bounds, upper_bounds)
    )
    return clustered.withColumns(dict(zip(_BUCKET_COLUMNS, bound_columns))).drop(
        "_bucket"
    )


def write(rows: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Write Parquet files sorted by the ``order`` columns, the first of which is the id.

    Rows without bucket columns from ``assign_buckets`` go to a single bucket, with no shuffle.
    """
    if _BUCKET_COLUMNS[0] in rows.columns:
        writer = rows.sortWithinPartitions(*_BUCKET_COLUMNS, *order).write.partitionBy(
            *_BUCKET_COLUMNS
        )
    else:
        writer = rows.sortWithinPartitions(*order).write
        folder = f"{folder}/from_id={_LEAST_ID}/to_id={_GREATEST_ID}"
    writer.options(**_SMALL_PAGE_OPTIONS).parquet(folder)


def scan_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read ``folders`` as a single partitioned table, for use with ``narrowed``."""
    reader = spark.read.schema(
        StructType(list(schema)).add("from_id", "long").add("to_id", "long")
    )
    return reader.option("ignoreInvalidPartitionPaths", True).parquet(*folders)


def narrowed(
    table: DataFrame, id_column: str, lookup_keys: LookupKeys | None
) -> DataFrame:
    """Prune a ``scan_folders`` table to ``lookup_keys``. Rows with other ids may still be returned.

    Parquet only pushes down short IN lists, so the ids are batched and each batch scans its own
    range of buckets. Falls back to a full scan if the table is small for the number of ids.
    """
    if lookup_keys is None:
        return table.drop(*_BUCKET_COLUMNS)
    max_scans = (
        _SCANS_PER_BUCKET
        * estimated_bytes(table)
        // get_bucket_bytes(table.sparkSession)
    )
    if (
        not max_scans
        or lookup_keys.ids is None
        or len(lookup_keys.ids) > max_scans * PUSHED_IDS
    ):
        return table.drop(*_BUCKET_COLUMNS)
    scans, (from_id, to_id) = [table.filter(F.lit(False))], map(F.col, _BUCKET_COLUMNS)
    for start in range(0, len(lookup_keys.ids), PUSHED_IDS):
        ids = lookup_keys.ids[start : start + PUSHED_IDS]
        overlaps_range = (to_id >= ids[0]) & (from_id <= ids[-1])
        contains_any_id = F.exists(
            typed_literal(ids, "array<bigint>"), lambda x: x.between(from_id, to_id)
        )
        scans.append(
            table.filter(overlaps_range & contains_any_id & is_in_longs(id_column, ids))
        )
    return union_all(scans).drop(*_BUCKET_COLUMNS)


def _binary_search_floor(value: Column, sorted_array: Column, length: int) -> Column:
    """Return the index of the last element of ``sorted_array`` that is at most ``value``."""

    def step(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + stride) <= value, index + stride
        ).otherwise(index)

    strides = [2**bit for bit in reversed(range(length.bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), step)
