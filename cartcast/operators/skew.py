"""Skew-aware running aggregates, lookup joins and top-N operators.

Clickstreams always have hot keys: a best seller, a crawler, one huge file. A plain window or join
sends each of them to a single task. These operators detect hot keys from a small sample and split
them into slices of about one task's size. Sampling only affects how the work is partitioned;
results are exact regardless of the sample.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from math import ceil
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.columns import ColumnOrName, is_in_longs, typed_literal
from cartcast.session import get_shuffle_partitions

# Minimum number of rows per slice when splitting a hot key.
MIN_SLICE_ROWS_SETTING = "spark.cartcast.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16

# Caps the sample (a million narrow rows) and all broadcasts here, regardless of input size.
MAX_SLICES = 65_536

# Maximum number of rows whose keys are used to prefilter a table: two ids each, 16 MB in total.
_MAX_PREFILTER_KEYS = 1_000_000

# Bloom filter sizing: the target keys per 64-bit word, and the ratio above which the filter is
# ineffective. The number of words is capped at _MAX_PREFILTER_KEYS.
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 40

# With 200-byte paths, this many files take about 64 MB.
MAX_BROADCAST_FILES = 250_000

# Lower bound on the compressed size of a row with a unique id. Used to skip counting tiny inputs.
_MIN_BYTES_PER_ROW = 2

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20

# At this size, processing the input on one core is faster than repartitioning it.
_TINY_INPUT_BYTES = 2**19

# The keys of this much compressed input fit in a hash table of about 100 MB.
_GROUPED_BYTES_PER_TASK = 2**24

_MERGE_WITH_CARRY = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression ``value`` over the preceding rows with the same ``keys``.

    With ``later``, it covers the following rows instead. The current row is always excluded. For
    an empty frame, sum is 0 and max and min are null. ``rising`` declares that the non-null values
    are non-decreasing in the sort order, which avoids an extra sort for a forward-looking min.
    """

    name: str
    keys: tuple[str, ...]
    function: Literal["sum", "max", "min"]
    value: str
    later: bool = False
    rising: bool = False

    def over(self, value: str, keys: Sequence[str], order: Sequence[str]) -> str:
        """Build the SQL window expression."""
        partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
        if self.later and self.rising and self.function == "min":
            return f"lead({value}) IGNORE NULLS OVER ({partition_by} ORDER BY {', '.join(order)})"
        # Reverse the sort to look ahead, since Spark recomputes a forward frame for every row.
        order_by = ", ".join(
            f"{column} {'DESC' if self.later else 'ASC'}" for column in order
        )
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"{self.function}({value}) OVER ({partition_by} ORDER BY {order_by} {frame})"


class Lookup(NamedTuple):
    """A lookup table to join on ``keys``, with one row or a bounded number of rows per key."""

    table: DataFrame
    keys: tuple[str, ...]
    how: str = "left"


def with_running_aggregates(
    rows: DataFrame, order: Sequence[str], aggregates: Sequence[RunningAggregate]
) -> DataFrame:
    """Add a column for each running aggregate, with rows sorted by ``order``.

    Key and order columns must not be null, and ties in ``order`` are broken arbitrarily. A hot
    key's rows are split into contiguous slices; each slice is windowed independently and then
    merged with the carry, the aggregate of the slices before it (after it, with ``later``). Like a
    plain window, this costs one shuffle per key set. Where a key set extends the first, only the
    rows of hot keys are reshuffled. ``rows`` is scanned several times, so it should be cheap to
    compute or materialized.
    """
    aggs_by_keys: dict[tuple[str, ...], list[RunningAggregate]] = defaultdict(list)
    for agg in aggregates:
        aggs_by_keys[agg.keys].append(agg)
    sample = _Sample.draw(rows, list(aggs_by_keys), _place(rows, order))

    def apply_plain_window(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        window_exprs = (
            _merged(a, a.over(a.value, keys, order), "NULL") for a in aggs_by_keys[keys]
        )
        return df.selectExpr("*", *window_exprs)

    def apply_sliced_window(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        if boundaries := sample.cuts(keys):
            return _running_aggregates_by_slice(
                df, rows, order, aggs_by_keys[keys], boundaries
            )
        return apply_plain_window(df, keys)

    result, key_sets = rows, list(aggs_by_keys)
    nested_keys = list(takewhile(lambda keys: set(key_sets[0]) <= set(keys), key_sets))
    if len(nested_keys) > 1 and (
        hot_keys := sample.slices_of_heavy_keys(nested_keys[0])
    ):
        is_hot, key_sets = (
            _key_hash_in(nested_keys[0], hot_keys),
            key_sets[len(nested_keys) :],
        )
        non_hot_df = reduce(apply_plain_window, nested_keys, rows.filter(~is_hot))
        result = non_hot_df.unionByName(
            reduce(apply_sliced_window, nested_keys, rows.filter(is_hot))
        )
    return reduce(apply_sliced_window, key_sets, result)


def is_hot_key(rows: DataFrame, *keys: str) -> Column:
    """Return a predicate that is true where a row's key has too many ``rows`` for one task."""
    return _key_hash_in(keys, _Sample.draw(rows, [keys]).slices_of_heavy_keys(keys))


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on the columns of ``keys_df``, broadcasting it if it has few keys."""
    keys_df = keys_df.distinct()
    if keys_df.count() <= _MAX_PREFILTER_KEYS:
        return rows.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return with_lookups(rows, Lookup(keys_df, tuple(keys_df.columns), "left_semi"))


def with_lookups(
    rows: DataFrame, *lookups: Lookup, selective: bool = False
) -> DataFrame:
    """Join ``rows`` with each lookup table, salting the join keys that are hot in ``rows``.

    Only the lookup rows of hot keys are replicated. A table under the session's broadcast
    threshold needs neither salting nor a sample of ``rows``. If ``rows`` is small instead, as in a
    micro-batch, a large table is prefiltered to its keys, so the table is scanned but not
    shuffled. Set ``selective`` when even a large ``rows`` matches only part of each table; a Bloom
    filter on its keys then drops the rest before the shuffle.

    The salt is a hash of the whole row, so unlike a random salt it is deterministic across task
    retries. ``rows`` should therefore include a column that distinguishes duplicates. All join
    keys must be columns of ``rows``.
    """
    large_lookups: dict[tuple[str, ...], list[Lookup]] = defaultdict(list)
    result = rows
    for lookup in lookups:
        if _under_broadcast_threshold(lookup.table):
            result = _join_lookup(result, lookup)
        else:
            large_lookups[lookup.keys].append(lookup)

    sample = _Sample.draw(rows, list(large_lookups))
    is_small_input = (
        bool(large_lookups)
        and sample.total <= _MAX_PREFILTER_KEYS
        and _under_broadcast_threshold(rows)
    )
    for keys, group in large_lookups.items():
        if is_small_input:
            keys_df = rows.select(*keys).distinct()
            group = [
                x._replace(table=x.table.join(keys_df, list(keys), "left_semi"))
                for x in group
            ]
        elif selective and 0 < sample.total <= _MAX_KEYS_PER_WORD * _MAX_PREFILTER_KEYS:
            group = [
                x._replace(table=_apply_bloom_filter(x, rows, sample.total))
                for x in group
            ]
        if slice_counts := sample.slices_of_heavy_keys(keys):
            result = _join_salted(
                result, group, _slice_count(keys, slice_counts), rows.columns
            )
        else:
            result = reduce(_join_lookup, group, result)
    return result


def with_file_lookup(rows: DataFrame, lookup: Lookup) -> DataFrame:
    """Join a lookup table that has one narrow row per input file or file split.

    Shuffling the file contents would cost far more than broadcasting such a table, even above the
    session's threshold. The table is therefore counted and broadcast if it has at most
    ``MAX_BROADCAST_FILES`` rows. Larger tables fall back to ``with_lookups``.
    """
    if (
        not _under_broadcast_threshold(lookup.table)
        and lookup.table.count() <= MAX_BROADCAST_FILES
    ):
        return _join_lookup(rows, lookup._replace(table=F.broadcast(lookup.table)))
    return with_lookups(rows, lookup)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based rank in ``rank_col``.

    Up to its window group limit threshold, Spark applies the limit in each task before the
    shuffle, so few rows of a hot key are shuffled. For larger limits, a first pass over salted
    groups has the same effect.
    """
    spark = rows.sparkSession

    def rank_and_limit(df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")

    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.expr(_hash_sql(rows.columns)), F.lit(get_shuffle_partitions(spark))
        )
        rows = rank_and_limit(rows, *keys, salt)
    return rank_and_limit(rows, *keys)


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys`` at full parallelism before a fan-out step.

    Adaptive query execution sizes partitions by their input, which yields far too few of them for
    a step that multiplies rows.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(rows) // _TINY_INPUT_BYTES,
    )
    return rows.repartition(min(num_partitions, get_shuffle_partitions(spark)), *keys)


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` so partition size stays bounded as the input grows. Assumes no hot keys.

    Before a ``groupBy``, this also avoids a map-side aggregation that would combine few rows.
    """
    spark = rows.sparkSession
    size_bytes = _input_bytes(rows)
    is_size_known = (
        size_bytes < spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    num_partitions = (
        size_bytes // _GROUPED_BYTES_PER_TASK
        if is_size_known
        else get_shuffle_partitions(spark)
    )
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition an input with too few splits to use every core, before expensive parsing.

    Large, tiny and streaming inputs are returned unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or not _TINY_INPUT_BYTES < _input_bytes(rows) < num_cores * _MIN_SPLIT_BYTES
    ):
        return rows
    return rows.repartition(num_cores)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@dataclass(frozen=True)
class _Sample:
    """A random sample of rows: their hashes per key set and their sort values (``places``).

    ``total`` is the input's row count, or 0 if the input was too small to be worth counting.
    """

    total: int
    hashes: dict[tuple[str, ...], list[int]]
    places: list[tuple]
    rows_per_slice: int

    @classmethod
    def draw(
        cls,
        rows: DataFrame,
        key_sets: Sequence[tuple[str, ...]],
        sort_exprs: Sequence[str] = (),
    ) -> "_Sample":
        spark = rows.sparkSession
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        should_count = (
            key_sets
            and estimated_bytes(rows) >= 2 * min_slice_rows * _MIN_BYTES_PER_ROW
        )
        row_count = rows.count() if should_count else 0
        target_slices = min(
            SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES
        )
        num_slices = min(row_count // min_slice_rows, target_slices)
        if num_slices < 2:
            return cls(row_count, {keys: [] for keys in key_sets}, [], 1)
        fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / row_count)
        projected_df = rows.selectExpr(*map(_hash_sql, key_sets), *sort_exprs)
        sampled_rows = projected_df.sample(fraction, seed=0).collect()
        hashes = {
            keys: [row[i] for row in sampled_rows] for i, keys in enumerate(key_sets)
        }
        sort_values = [row[len(key_sets) :] for row in sampled_rows]
        return cls(
            row_count,
            hashes,
            sort_values,
            min(SAMPLES_PER_SLICE, ceil(row_count / num_slices)),
        )

    def slices_of_heavy_keys(self, keys: tuple[str, ...]) -> dict[int, int]:
        """Map each hot key's hash to the number of slices it needs, most frequent key first."""
        counts = Counter(self.hashes[keys]).most_common()
        return {
            key: ceil(n / self.rows_per_slice)
            for key, n in counts
            if n > self.rows_per_slice
        }

    def cuts(self, keys: tuple[str, ...]) -> list[tuple]:
        """Return the sorted slice boundaries of hot keys as (key hash, *sort values) tuples."""
        points_by_key = defaultdict(list)
        for key, sort_values in zip(self.hashes[keys], self.places):
            points_by_key[key].append((key, *sort_values))
        step = self.rows_per_slice
        return sorted(
            point
            for points in points_by_key.values()
            for point in sorted(points)[step::step]
        )


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in columns) or 0})"


def _place(rows: DataFrame, order: Sequence[str]) -> list[str]:
    """Return the sort columns as SQL expressions whose values survive a JSON round trip."""
    dtypes = dict(rows.dtypes)
    return [
        f"unix_micros({name})" if dtypes[name] == "timestamp" else name
        for name in order
    ]


def _key_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return is_in_longs(_hash_sql(keys), hashes)


def _slice_count(keys: Sequence[str], slice_counts: dict[int, int]) -> Column:
    """Return the number of slices for each row's key, or 1 if the key is not hot."""
    count_map = F.map_from_arrays(
        typed_literal(list(slice_counts), "array<bigint>"),
        typed_literal(list(slice_counts.values()), "array<bigint>"),
    )
    return F.when(
        _key_hash_in(keys, slice_counts), count_map[F.expr(_hash_sql(keys))]
    ).otherwise(1)


def _join_lookup(rows: DataFrame, lookup: Lookup) -> DataFrame:
    return rows.join(lookup.table, list(lookup.keys), lookup.how)


def _apply_bloom_filter(lookup: Lookup, rows: DataFrame, row_count: int) -> DataFrame:
    """Prefilter the lookup table with a Bloom filter on the join keys of ``rows``. Each key sets
    three bits in one word, so the filter is a table of words that is small enough to broadcast.
    """
    dtypes = dict(lookup.table.dtypes)
    keys_df = rows.select(
        *(F.col(key).try_cast(dtypes[key]).alias(key) for key in lookup.keys)
    )
    key_hash = _hash_sql(lookup.keys)
    num_words = min(row_count // _KEYS_PER_WORD + 1, _MAX_PREFILTER_KEYS)
    word_index = f"pmod(shiftright({key_hash}, 18), {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(F.expr(word_index).alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND (_bits | {bitmask}) = _bits")
    return lookup.table.join(F.broadcast(bloom_df), might_contain, "left_semi")


def _join_salted(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    num_salts: Column,
    hash_cols: Sequence[str],
) -> DataFrame:
    """Join lookups that have the same keys using a shared salt, so ``rows`` is shuffled once."""
    salt = F.when(num_salts > 1, F.pmod(F.hash(*hash_cols), num_salts)).otherwise(0)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_lookups = [
        Lookup(table.withColumn("_salt", exploded_salts), (*keys, "_salt"), how)
        for table, keys, how in lookups
    ]
    return reduce(_join_lookup, salted_lookups, rows.withColumn("_salt", salt)).drop(
        "_salt"
    )


def _with_slice_id(
    rows: DataFrame,
    keys: Sequence[str],
    sort_exprs: Sequence[str],
    boundaries: Sequence[tuple],
) -> DataFrame:
    """Add ``_slice``: the number of boundaries at or before the row for hot keys, otherwise 0.

    Uses a binary search with one projection per step, which keeps it in generated code. Each step
    embeds only the boundaries that it can reach.
    """
    fields = {f"c{i}": expr for i, expr in enumerate((_hash_sql(keys), *sort_exprs))}
    point = F.expr(
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"
    )
    is_hot = _key_hash_in(keys, {boundary[0] for boundary in boundaries})
    rows = rows.withColumns({"_point": F.when(is_hot, point), "_slice": F.lit(0)})
    points_type = f"array<{rows.schema['_point'].dataType.simpleString()}>"
    for stride in (2**bit for bit in reversed(range(len(boundaries).bit_length()))):
        pivots = [
            dict(zip(fields, boundary))
            for boundary in boundaries[stride - 1 :: 2 * stride]
        ]
        at_or_after_pivot = F.col("_point") >= F.get(
            typed_literal(pivots, points_type), "_slice"
        )
        rows = rows.withColumn(
            "_slice", F.expr("2 * _slice") + F.when(at_or_after_pivot, 1).otherwise(0)
        )
    return rows.drop("_point")


def _running_aggregates_by_slice(
    df: DataFrame,
    source_df: DataFrame,
    order: Sequence[str],
    aggregates: Sequence[RunningAggregate],
    boundaries: Sequence[tuple],
) -> DataFrame:
    """Aggregate ``df`` within each slice, then merge in the carry computed from ``source_df``."""
    keys = aggregates[0].keys
    sort_exprs = _place(source_df, order)
    slice_keys = [*keys, "_slice"]
    hot_df = source_df.filter(
        _key_hash_in(keys, {boundary[0] for boundary in boundaries})
    )
    carry_df = (
        _with_slice_id(hot_df, keys, sort_exprs, boundaries)
        .groupBy(*slice_keys)
        .agg(*(F.expr(f"{a.function}({a.value}) AS {a.name}") for a in aggregates))
        .selectExpr(
            *slice_keys,
            *(
                f"{a.over(a.name, keys, ['_slice'])} AS _carry_{a.name}"
                for a in aggregates
            ),
        )
    )
    windowed_df = _with_slice_id(df, keys, sort_exprs, boundaries).selectExpr(
        "*",
        *(
            f"{a.over(a.value, slice_keys, order)} AS _within_{a.name}"
            for a in aggregates
        ),
    )
    merged_cols = (
        F.expr(_merged(a, f"_within_{a.name}", f"_carry_{a.name}")) for a in aggregates
    )
    # Safe to broadcast: the carry has one row per hot-key slice, at most about 2 * MAX_SLICES.
    return windowed_df.join(F.broadcast(carry_df), slice_keys, "left").select(
        *df.columns, *merged_cols
    )


def _merged(agg: RunningAggregate, window_expr: str, carry_expr: str) -> str:
    return f"{_MERGE_WITH_CARRY[agg.function].format(window_expr, carry_expr)} AS {agg.name}"


def _input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the plan's leaves. Unlike ``estimated_bytes``, joins do not inflate this."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def _under_broadcast_threshold(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()
