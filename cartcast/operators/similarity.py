"""Item-to-item co-occurrence and Jaccard similarity, used as additional candidate sources."""

from collections.abc import Callable, Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.skew import (
    Lookup,
    RunningAggregate,
    is_hot_key,
    top_n_per_key,
    with_lookups,
    with_running_aggregates,
)
from cartcast.schemas import PAIR_KEYS
from cartcast.scratch import materialize

# Users with more items than this are heavy users: too unselective to be a join key on their own.
_BUSY_REACH = 32

# Number of shared heavy users needed to generate a candidate pair.
_MIN_SHARED_HEAVY_USERS = 3

# Items with the same signature are joined in salted blocks of about this size, one task per block.
_BLOCK_SIZE = 256

# Target number of co-occurrences counted per task, equivalent to roughly 50 MB of input lists.
_COOCCURRENCES_PER_TASK = 5_000_000

_NEIGHBOURS_SCHEMA = (
    "item_id bigint, neighbour_rank int, neighbour_id bigint, shared_users bigint"
)


def cooccurring_items(recent: DataFrame, limit: int = 20) -> DataFrame:
    """Return each item's top ``limit`` neighbours by co-occurrence in users' ``recent_items``.

    Recent lists have a fixed maximum length, so both the work and the number of tasks grow linearly
    with the number of users. Each list is shuffled to each of its items, whose neighbours are then
    counted and ranked in a single partition. Hot items are pre-aggregated map-side to avoid skew.
    """
    lists = materialize(
        recent.select(F.col("recent_items").cast("array<bigint>").alias("items"))
    )
    exploded = lists.filter("size(items) > 1").select(
        F.explode("items").alias("item_id"), "items"
    )
    is_hot_item = is_hot_key(exploded, "item_id")
    num_pairs = lists.selectExpr(
        "coalesce(sum(bigint(size(items)) * size(items)), 0)"
    ).first()[0]
    parallelism = recent.sparkSession.sparkContext.defaultParallelism
    regular_neighbours = (
        exploded.filter(~is_hot_item)
        .repartition(max(parallelism, num_pairs // _COOCCURRENCES_PER_TASK), "item_id")
        .sortWithinPartitions("item_id")
        .mapInArrow(_make_top_neighbours_fn(limit), _NEIGHBOURS_SCHEMA)
    )
    hot_counts = (
        exploded.filter(is_hot_item)
        .select("item_id", F.explode("items").alias("neighbour_id"))
        .filter("item_id != neighbour_id")
        .groupBy("item_id", "neighbour_id")
        .agg(F.count("*").alias("shared_users"))
    )
    order_by = [F.desc("shared_users"), "neighbour_id"]
    hot_neighbours = top_n_per_key(
        hot_counts, ["item_id"], order_by, limit, "neighbour_rank"
    )
    return regular_neighbours.unionByName(hot_neighbours)


def suggest_neighbours(
    recent_lists: DataFrame, neighbours: DataFrame, limit: int
) -> DataFrame:
    """Return up to ``limit`` ``cooccurring_items`` for each row's ``recent_items``.
    ``suggestion_rank`` orders them by total shared users, then by item id."""
    keys = [name for name in recent_lists.columns if name != "recent_items"]
    exploded = recent_lists.select(*keys, F.explode("recent_items").alias("item_id"))
    scores = (
        with_lookups(exploded, Lookup(neighbours, ("item_id",), "inner"))
        .groupBy(*keys, F.col("neighbour_id").alias("item_id"))
        .agg(F.sum("shared_users").alias("votes"))
    )
    ranked = top_n_per_key(
        scores, keys, [F.desc("votes"), "item_id"], limit, "suggestion_rank"
    )
    return ranked.drop("votes")


def similar_items(
    events: DataFrame, threshold: float = 0.3, min_audience: int = 5
) -> DataFrame:
    """Return item pairs whose audiences have a Jaccard ``similarity`` of at least ``threshold``.

    The result is exact: ``candidate_pairs`` has no false negatives, and each candidate is verified.
    MinHash would perform worse here, because all items a crawler visits land in the same buckets.
    """
    min_jaccard = Fraction(str(threshold))
    audiences = build_audiences(events, min_audience)
    candidates = materialize(candidate_pairs(audiences, min_jaccard, min_audience))

    # Semi-join the smaller audience against the larger, so no audience is collected into an array.
    probes = with_lookups(
        audiences.select(*PAIR_KEYS), Lookup(candidates, ("item_id",), "inner")
    )
    other_audiences = audiences.selectExpr("user_id", "item_id AS other_id")
    return (
        probes.join(other_audiences, ["user_id", "other_id"], "left_semi")
        .groupBy("item_id", "other_id", "both_sizes")
        .agg(F.count("*").alias("shared_users"))
        .filter(_jaccard_threshold_sql("shared_users", "both_sizes", min_jaccard))
        .selectExpr(
            "least(item_id, other_id) AS item_id",
            "greatest(item_id, other_id) AS neighbour_id",
            "shared_users",
            "shared_users / (both_sizes - shared_users) AS similarity",
        )
    )


def build_audiences(events: DataFrame, min_audience: int) -> DataFrame:
    """Return the distinct user-item pairs of items with at least ``min_audience`` users.

    Adds ``size`` (the item's user count) and ``reach`` (the user's item count).
    """
    pairs = materialize(events.select(*PAIR_KEYS).distinct())
    audience_sizes = pairs.groupBy("item_id").agg(F.count("*").alias("size"))
    user_reach = pairs.groupBy("user_id").agg(F.count("*").alias("reach"))
    eligible_items = Lookup(
        audience_sizes.filter(F.col("size") >= min_audience), ("item_id",), "inner"
    )
    return materialize(
        with_lookups(pairs, eligible_items, Lookup(user_reach, ("user_id",)))
    )


def candidate_pairs(
    audiences: DataFrame, min_jaccard: Fraction, min_audience: int
) -> DataFrame:
    """Generate the item pairs that could reach ``min_jaccard`` from ``build_audiences`` output.

    ``item_id`` is the item with the smaller audience. A qualifying pair either shares a selective
    user, whose few items are cheap to self-join, or shares so many heavy users that several of them
    fall into the same group, which rarely happens by chance.
    """
    is_heavy_user = F.col("reach") > _BUSY_REACH
    prefix_pairs = _prefix_filter_candidates(
        audiences.filter(~is_heavy_user), min_jaccard, min_audience
    )
    pigeonhole_pairs = _pigeonhole_candidates(
        audiences.filter(is_heavy_user), min_jaccard, min_audience
    )
    return (
        prefix_pairs.unionByName(pigeonhole_pairs)
        .filter("size < other.size OR (size = other.size AND item_id < other.item_id)")
        .filter(
            _jaccard_threshold_sql(
                "least(rest, other.rest)", "size + other.size", min_jaccard
            )
        )
        .selectExpr(
            "item_id", "other.item_id AS other_id", "size + other.size AS both_sizes"
        )
        .distinct()
    )


def _prefix_filter_candidates(
    selective: DataFrame, min_jaccard: Fraction, min_audience: int
) -> DataFrame:
    """Generate candidate pairs by prefix filtering (Xiao et al., 2008).

    Audiences are ordered by ascending user reach. Starting at the first user two items share, the
    suffix length (``rest``) of both audiences must be large enough to reach the threshold.
    """
    preceding_count = RunningAggregate("earlier_users", ("item_id",), "sum", "1")
    prefixes = materialize(
        with_running_aggregates(selective, ["reach", "user_id"], [preceding_count])
        .selectExpr(
            "user_id AS signature", "item_id", "size", "size - earlier_users AS rest"
        )
        .filter(_prefix_filter_sql(min_jaccard, min_audience))
    )
    return _join_on_signature(prefixes.withColumn("blocks", F.lit(1)), min_jaccard)


def _pigeonhole_candidates(
    heavy: DataFrame, min_jaccard: Fraction, min_audience: int
) -> DataFrame:
    """Generate candidate pairs by pigeonholing (Wang et al., "Local similarity search", 2016).

    Heavy users are assigned round-robin to few enough groups that a qualifying pair must share
    ``subset_size`` users within one group. An item's signatures are the user subsets of that size
    within each group. The expected group size is the same for every audience, and the larger
    audience of a pair determines the number of groups.
    """
    subset_size = min(
        _MIN_SHARED_HEAVY_USERS,
        ceil(2 * min_audience * min_jaccard / (1 + min_jaccard)),
    )
    numerator, denominator = min_jaccard.as_integer_ratio()

    def level_sql(min_overlap: str) -> str:
        return f"length(bin(greatest(({min_overlap} - 1) div {max(subset_size - 1, 1)}, 1))) - 1"

    min_level = level_sql(f"(size * {numerator} + {denominator - 1}) div {denominator}")
    item_levels = (
        heavy.groupBy("item_id", "size")
        .agg(F.count("*").alias("rest"))
        .filter(_prefix_filter_sql(min_jaccard, min_audience))
        .selectExpr(
            "item_id", "rest", f"sequence({min_level}, {level_sql('rest')}) AS levels"
        )
    )
    lookups = Lookup(item_levels, ("item_id",), "inner"), Lookup(
        _rank_users_by_reach(heavy), ("user_id",)
    )
    groups = (
        with_lookups(heavy, *lookups)
        .withColumn("level", F.explode("levels"))
        .groupBy(
            "item_id", "size", "rest", "level", F.expr("turn % shiftleft(1L, level)")
        )
        .agg(F.sort_array(F.collect_list("user_id")).alias("users"))
        .selectExpr("item_id", "size", "rest", "users", "bigint(level) AS signature")
    )
    signatures = materialize(_explode_subset_signatures(groups, subset_size))
    block_counts = (
        signatures.groupBy("signature")
        .count()
        .filter("count > 1")
        .select("signature", F.ceil(F.col("count") / _BLOCK_SIZE).alias("blocks"))
    )
    shared_signatures = with_lookups(
        signatures, Lookup(block_counts, ("signature",), "inner")
    )
    return _join_on_signature(materialize(shared_signatures), min_jaccard)


def _rank_users_by_reach(audiences: DataFrame) -> DataFrame:
    """Rank users by reach, so round-robin assignment spreads the heaviest users across groups."""
    users = audiences.select(
        "user_id", "reach", F.xxhash64("user_id").alias("lot")
    ).distinct()
    ranked = with_running_aggregates(
        materialize(users), ["reach", "lot"], [RunningAggregate("turn", (), "sum", "1")]
    )
    return ranked.select("user_id", "turn")


def _explode_subset_signatures(groups: DataFrame, size: int) -> DataFrame:
    """Emit one row per ``size``-element subset of ``users``, hashed into ``signature``."""
    for _ in range(size):
        groups = (
            groups.select("*", F.posexplode("users"))
            .withColumn("signature", F.xxhash64("signature", "col"))
            .withColumn("users", F.expr("slice(users, pos + 2, size(users))"))
            .drop("pos", "col")
        )
    return groups.drop("users")


def _join_on_signature(signatures: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Self-join on signature, matching each possible smaller item of a pair to every ``other``."""
    smaller = signatures.filter(
        _jaccard_threshold_sql("rest", "2 * size", min_jaccard)
    ).withColumn("block", F.pmod(F.xxhash64("item_id"), "blocks"))
    larger = signatures.selectExpr(
        "signature",
        "struct(item_id, size, rest) AS other",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    return smaller.join(larger, ["signature", "block"]).select(
        "item_id", "size", "rest", "other"
    )


def _prefix_filter_sql(min_jaccard: Fraction, min_audience: int) -> str:
    """Build a SQL predicate for whether an overlap of ``rest`` users would meet the threshold
    against the smallest audience that could match."""
    min_other_size = f"greatest({min_audience}, size * {min_jaccard.numerator} div {min_jaccard.denominator})"
    return _jaccard_threshold_sql("rest", f"size + {min_other_size}", min_jaccard)


def _jaccard_threshold_sql(overlap: str, size_sum: str, min_jaccard: Fraction) -> str:
    """Build SQL for overlap / (size_sum - overlap) >= min_jaccard in exact integer arithmetic."""
    numerator, denominator = min_jaccard.as_integer_ratio()
    return f"({overlap}) * {numerator + denominator} >= ({size_sum}) * {numerator}"


def _make_top_neighbours_fn(
    limit: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that ranks each item's neighbours from lists sorted by
    ``item_id``. Only the counts for a batch's last item are carried over to the next batch.
    """

    def sum_by_pair(
        item: np.ndarray, neighbour: np.ndarray, shared_users: np.ndarray
    ) -> np.ndarray:
        neighbour_ids, neighbour_idx = np.unique(neighbour, return_inverse=True)
        pair_keys, pair_idx = np.unique(
            item.searchsorted(item) * len(neighbour_ids) + neighbour_idx,
            return_inverse=True,
        )
        item_idx, neighbour_idx = np.divmod(pair_keys, len(neighbour_ids))
        return np.stack(
            [
                item[item_idx],
                neighbour_ids[neighbour_idx],
                np.bincount(pair_idx, shared_users).astype(np.int64),
            ]
        )

    def rank_neighbours(counts: np.ndarray) -> pa.RecordBatch:
        item, neighbour, shared_users = counts[:, counts[0] != counts[1]]
        rank = np.arange(len(item)) - item.searchsorted(item) + 1
        top_idx = np.lexsort((-shared_users, item))[rank <= limit]
        columns = [
            item[top_idx],
            rank[rank <= limit].astype(np.int32),
            neighbour[top_idx],
            shared_users[top_idx],
        ]
        return pa.record_batch(columns, names=_NEIGHBOURS_SCHEMA.split()[::2])

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.empty((3, 0), np.int64)
        for batch in batches:
            item = (
                batch["item_id"]
                .to_numpy()
                .repeat(batch["items"].value_lengths().to_numpy())
            )
            cooccurrences = [
                item,
                batch["items"].flatten().to_numpy(),
                np.ones_like(item),
            ]
            counts = sum_by_pair(*np.hstack([pending, np.stack(cooccurrences)]))
            complete, pending = np.hsplit(counts, [counts[0].searchsorted(item[-1])])
            yield rank_neighbours(complete)
        yield rank_neighbours(pending)

    return rank_partition
