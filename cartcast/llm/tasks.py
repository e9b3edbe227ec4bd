"""Helpers for running vectorised code in Spark tasks, using slices to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast.functions.columns import ColumnOrName
from cartcast.scratch import suspend_scratch_scope, create_scratch_folder
from cartcast.sources.files import resolve_hadoop_path

# Sized so that the arrays derived from one slice of text fit in a core's CPU cache.
SLICE_BYTES = 2**19

# Both the JVM and the Python worker hold each batch, and Spark's default limit far exceeds a slice.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20

# Parquet options for rows that are large, incompressible blocks. Small row groups keep files
# splittable across readers and limit each reader's memory use.
BLOCK_TABLE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

# A batch's column values in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence[Any]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def with_computed_columns(
    df: DataFrame,
    column: ColumnOrName,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``column``.

    Input columns with the same names are replaced. Only ``column`` is sent to Python, and a
    downstream filter on the new columns does not recompute them.
    """
    _prepare_session(df.sparkSession)
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_size):
                yield _to_record_batch(
                    func(batch_slice), arrow_schema
                ).to_struct_array()

    result_col = unique_column_name(df, "computed")
    return (
        df.withColumn(result_col, F.arrow_udf(process_batches, struct_type)(column))
        .drop(*struct_type.names)
        .select("*", F.inline(F.array(result_col)))
        .drop(result_col)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the resulting rows."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must bound the group size."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(process_group, schema)


def filter_by_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    condition: str,
) -> DataFrame:
    """Return the original rows that satisfy ``condition`` after ``transform`` adds its columns.

    Only ``input_cols`` are exposed to ``transform`` as top-level columns, and the original row is
    preserved in a struct, so added columns cannot overwrite existing ones with the same name.
    """
    wrapped_df = df.select(*input_cols, F.struct("*").alias("whole_row"))
    return transform(wrapped_df).where(condition).select("whole_row.*")


def compute_histogram(
    df: DataFrame, bin_func: Callable[[pa.Array], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count the bin indices that ``bin_func`` returns for the single column of ``df``.

    Each task emits at most ``num_bins`` counts, which Spark sums before collecting to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            for batch_slice in iter_slices(batch[0]):
                counts += np.bincount(bin_func(batch_slice), minlength=num_bins)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = map_partitions(df, count_partition, "bin long, n long")
    totals = partial_counts_df.groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(num_bins, np.int64)
    counts[totals["bin"].to_numpy()] = totals["n"].to_numpy()
    return counts


def iter_slices(values: pa.Array, slice_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split ``values`` into consecutive slices of about ``slice_size`` bytes or list elements.

    Values are never split, so a slice can exceed ``slice_size`` by up to one value.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (sizes.cumsum() - sizes) // slice_size
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (values[start:end] for start, end in pairwise(bounds))


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that each hold about ``target_bytes`` of ``column``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        start = 0
        for values in iter_slices(batch[column], max(target_bytes // 8, 1)):
            buffer.append(batch.slice(start, len(values)))
            start = start + len(values)
            buffered_bytes = buffered_bytes + values.nbytes
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def batch_rows(
    rows: Iterable[tuple], target_bytes: int = 4 * SLICE_BYTES
) -> Iterator[Columns]:
    """Group rows into columnar batches of about ``target_bytes``.

    Only the last field of each row is measured, as it is assumed to be the large one.
    """
    batch, buffered_bytes = [], 0
    for row in rows:
        batch.append(row)
        buffered_bytes += len(row[-1])
        if buffered_bytes >= target_bytes:
            yield list(zip(*batch))
            batch, buffered_bytes = [], 0
    if batch:
        yield list(zip(*batch))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and ship this package to the executors.
    A package running from an archive was already shipped with the job, so it is skipped.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        if package_dir.is_dir() and spark.sparkContext not in _shipped_contexts:
            spark.sparkContext.addPyFile(_stage_package_archive(spark, package_dir))
            _shipped_contexts.add(spark.sparkContext)


def _stage_package_archive(spark: SparkSession, package_dir: Path) -> str:
    archive = BytesIO()
    with ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    with suspend_scratch_scope():
        path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-modules.zip"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toString()
