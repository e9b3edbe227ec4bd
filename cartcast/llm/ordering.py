"""Row numbering and ordering that never moves a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.columns import typed_literal
from cartcast.llm.tasks import unique_column_name
from cartcast.session import get_shuffle_partitions

# Each group is ranked in this many independent hash buckets. The count is fixed regardless of
# cluster size so that ranks never depend on the session.
_NUM_HASH_RANGES = 1024

# Caps the ids collected to compute range boundaries at about a million (8 MB).
_MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 32

_MIN_ID = -(2**63)


def with_rank(
    df: DataFrame, group_col: str, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a gapless, zero-based row number within each group, ordered by a hash of ``key_cols``.

    Each hash bucket of a group is numbered independently, then offset by the sizes of the preceding
    buckets. Rows with equal ``key_cols`` get consecutive numbers. ``group_col`` must not be null.
    ``df`` is scanned twice, so it must be deterministic.
    """
    key_hash = F.xxhash64(*key_cols)
    bucket, size, offset, local_rank = (
        unique_column_name(df, x) for x in ("piece", "n", "before", "within")
    )
    bucketed = df.withColumn(bucket, F.pmod(key_hash, F.lit(_NUM_HASH_RANGES)))
    running_total = F.sum(size).over(Window.partitionBy(group_col).orderBy(bucket))
    offsets = (
        bucketed.groupBy(group_col, bucket)
        .agg(F.count("*").alias(size))
        .select(group_col, bucket, (running_total - F.col(size)).alias(offset))
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, bucket).orderBy(key_hash, *key_cols)
    )
    return (
        bucketed.withColumn(local_rank, row_number)
        .join(offsets, [group_col, bucket])
        .withColumn(output_col, F.col(offset) + F.col(local_rank) - 1)
        .drop(bucket, offset, local_rank)
    )


def id_sort_key() -> Column:
    """Return ``doc_id`` as a non-null sort key. Null ids sort first."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MIN_ID))


def sample_id_boundaries(docs: DataFrame, ranges_per_partition: int = 1) -> list[int]:
    """Return ascending document ids that split the rows into ranges of roughly equal size.

    Only the id column is read. The sample affects partitioning only, never results.
    """
    num_ranges = min(
        ranges_per_partition * get_shuffle_partitions(docs.sparkSession), _MAX_RANGES
    )
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sampled_ids = sorted(
        docs.select(id_sort_key()).sample(fraction, seed=0).toArrow()[0].to_pylist()
    )
    return sorted(
        {
            sampled_ids[len(sampled_ids) * n // num_ranges]
            for n in range(1, num_ranges)
            if sampled_ids
        }
    )


def with_id_range(
    docs: DataFrame, boundaries: Sequence[int], output_col: str
) -> DataFrame:
    """Add each row's range index: the number of ``boundaries`` at or below its id (binary search)."""
    docs = docs.withColumn(output_col, F.lit(0))
    for stride in (2**bit for bit in reversed(range(len(boundaries).bit_length()))):
        midpoints = typed_literal(
            list(boundaries[stride - 1 :: 2 * stride]), "array<bigint>"
        )
        next_bit = F.when(id_sort_key() >= F.get(midpoints, output_col), 1).otherwise(0)
        docs = docs.withColumn(output_col, 2 * F.col(output_col) + next_bit)
    return docs
