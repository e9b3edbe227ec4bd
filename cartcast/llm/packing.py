"""Packing of tokenized documents into fixed-length sequences with little padding.

A document is split only if it is longer than a sequence. Spark counts the pieces by length, a
linear program over that histogram decides how often to use each pattern of lengths, and a piece's
rank within its length class determines its sequence. Only the histogram is collected to the driver.
"""

import logging
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.functions.columns import create_literal_df
from cartcast.llm.cutting_stock import PIVOTS_PER_SIZE, solve_cutting_stock
from cartcast.llm.ordering import with_rank
from cartcast.llm.tasks import unique_column_name
from cartcast.scratch import materialize

logger = logging.getLogger(__name__)

_ID_BYTES = 4


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split the ``ids`` from ``with_token_ids`` into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the piece's ``ids``; other columns
    are dropped. Rows without tokens produce no pieces. Rows with a null or duplicate ``doc_id`` are
    split like any other.
    """
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(capacity).cast("long")
    )
    first_byte = (F.col("start") * _ID_BYTES + 1).cast("int")
    return (
        tokenized.filter(F.col("n_tokens") > 0)
        .select("doc_id", "n_tokens", "ids", F.explode(starts).alias("start"))
        .select(
            "doc_id",
            "start",
            F.least(F.col("n_tokens") - F.col("start"), F.lit(capacity)).alias(
                "length"
            ),
            F.col("n_tokens").alias("doc_tokens"),
            F.substring("ids", first_byte, capacity * _ID_BYTES).alias("ids"),
        )
    )


def pack(
    pieces: DataFrame,
    capacity: int,
    length_classes: int = 256,
    pivots_per_class: float = PIVOTS_PER_SIZE,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both zero-based and gapless.

    For planning, lengths are rounded up to one of ``length_classes`` equal steps of the capacity,
    which wastes half a step per piece on average. Pieces within a class are ranked by a hash of
    ``doc_id``, ``start`` and ``length``, so the result does not depend on partitioning; pieces
    that match on all three are interchangeable, and each gets its own slot. Pieces with a null or
    zero length are dropped, and a piece longer than the capacity raises ``InputError``. Other
    columns are preserved, except that existing output columns are replaced. Empty input returns
    no rows.

    Setting ``length_classes`` to the capacity plans with exact lengths. The number of classes, not
    the data volume, bounds the broadcast slot table and the linear program, which needs 16 bytes
    times the class count squared: 64 MB for 2,048. The planned sequence count is logged with the
    lower bound for these classes, as a warning if the solver hit its pivot limit. Pass
    ``math.inf`` as ``pivots_per_class`` to remove the limit.
    """
    if min(capacity, length_classes) < 1:
        raise ValueError("Packing needs a capacity and at least one length class")
    num_classes = min(length_classes, capacity)
    size_col, rank_col, slots_col = (
        unique_column_name(pieces, name) for name in ("size_class", "rank", "places")
    )
    size_class = F.expr(
        f"(bigint(length) * {num_classes} + {capacity - 1}) DIV {capacity}"
    )
    bucketed = materialize(
        pieces.filter(F.col("length") > 0).withColumn(size_col, size_class)
    )
    demand = dict(
        bucketed.groupBy(F.least(size_col, F.lit(num_classes + 1))).count().collect()
    )
    if num_classes + 1 in demand:
        raise InputError(
            f"{demand[num_classes + 1]} pieces are longer than {capacity} tokens"
        )

    plan = solve_cutting_stock(demand, num_classes, pivots_per_class)
    level = logging.WARNING if plan.was_cut_short else logging.INFO
    logger.log(
        level,
        "Planned %d sequences; at least %d are needed",
        plan.bins,
        plan.fewest_bins,
    )
    schema = "size long, first_rank long, end_rank long, first_sequence long, per_sequence long"
    rank_ranges = create_literal_df(
        pieces.sparkSession, _assign_rank_ranges(plan.patterns), schema
    )
    rank_range = F.col(slots_col)
    join_condition = (
        (F.col(size_col) == rank_range["size"])
        & (F.col(rank_col) >= rank_range["first_rank"])
        & (F.col(rank_col) < rank_range["end_rank"])
    )
    sequence_id = rank_range["first_sequence"] + F.expr(
        f"({rank_col} - {slots_col}.first_rank) DIV {slots_col}.per_sequence"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc(size_col), rank_col
    )
    return (
        with_rank(bucketed, size_col, ("doc_id", "start", "length"), rank_col)
        .join(
            F.broadcast(rank_ranges.select(F.struct("*").alias(slots_col))),
            join_condition,
        )
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
        .drop(size_col, rank_col, slots_col)
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, its ``pieces`` (``offset``,
    ``doc_id``, ``start``, ``length``) for attention masks, and ``ids``.

    The ids are padded to the capacity unless the token count is a power of two, since such
    sequences can be batched with others of the same length.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
        F.rpad(concatenated_ids, _padded_length(capacity) * _ID_BYTES, padding).alias(
            "ids"
        ),
    )


def _padded_length(capacity: int) -> Column:
    return (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )


def _assign_rank_ranges(
    pattern_counts: Mapping[tuple[int, ...], int],
) -> list[dict[str, int]]:
    """For each pattern and each size in it, return the range of ranks that fills those slots."""
    rank_ranges = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, num_sequences in pattern_counts.items():
        for size, per_sequence in Counter(pattern).items():
            first_rank = next_rank[size]
            next_rank[size] += num_sequences * per_sequence
            rank_ranges.append(
                {
                    "size": size,
                    "first_rank": first_rank,
                    "end_rank": next_rank[size],
                    "first_sequence": first_sequence,
                    "per_sequence": per_sequence,
                }
            )
        first_sequence += num_sequences
    return rank_ranges
