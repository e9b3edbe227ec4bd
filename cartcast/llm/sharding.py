"""Placing rows in shards by descending a weighted tree of regions, racks and shards.

At each level every child of the node reached draws an exponential waiting time from a hash of the
row's key and the child's own path, at a rate equal to its weight; the earliest wins. So a child is
chosen in proportion to its weight, and a draw never depends on a sibling: when weights change,
rows move only into or out of the subtrees whose weights changed (the straw draws of Weil et al.,
"CRUSH", 2006). Everything here is a built-in expression.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import isfinite
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import typed_literal
from cartcast.llm.ordering import with_rank
from cartcast.llm.tasks import unique_column_name

LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A leaf of the tree. Rack numbers count within a region; shard numbers are global."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The shards and where they stand. A rack or region weighs as much as its shards together."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [leaf.weight for leaf in self.shards]
        if not all(isfinite(weight) and weight >= 0 for weight in weights) or not any(
            weights
        ):
            raise ValueError(
                "Weights must be finite and not negative, and one must be positive"
            )
        if len({leaf.shard for leaf in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must be unique")

    @classmethod
    def uniform(
        cls, count: int, rack_size: int = 4, racks_per_region: int = 2
    ) -> "ShardTree":
        """Shards 0 to ``count - 1`` of equal weight, which fill racks and regions in order."""
        places = (
            divmod(shard // rack_size, racks_per_region) for shard in range(count)
        )
        return cls(tuple(Shard(*place, shard) for shard, place in enumerate(places)))

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """The tree with one more shard, in a new region, so that rows move only into that shard.

        A shard put into an existing rack would instead draw rows into its whole region.
        """
        region = max(leaf.region for leaf in self.shards) + 1
        shard = max(leaf.shard for leaf in self.shards) + 1
        return ShardTree((*self.shards, Shard(region, 0, shard, weight)))

    def weights(self, depth: int) -> dict[tuple[int, ...], float]:
        """The weight of each node at ``depth`` that can receive rows, by its path."""
        totals: dict[tuple[int, ...], float] = defaultdict(float)
        for leaf in sorted(self.shards):
            if leaf.weight:
                totals[leaf[:depth]] += leaf.weight
        return totals


def with_shard(
    rows: DataFrame, tree: ShardTree, key: str = "doc_id", prefix: str = ""
) -> DataFrame:
    """Add the integers ``region``, ``rack`` and ``shard``, each name preceded by ``prefix``.

    The key and the tree alone decide, without a shuffle. Repeated keys share a shard, as do all
    null keys; a tied draw goes to the lower number. Other columns may hold anything and are kept,
    except that those with the new names are replaced. An empty table stays empty.
    """
    node = unique_column_name(rows, "node")
    trail = unique_column_name(rows, "trail")
    rows = rows.withColumns(
        {node: F.lit(0), trail: F.xxhash64(F.col(key).cast("string"))}
    )
    for depth, level in enumerate(LEVELS, start=1):
        numbers = typed_literal(
            [path[-1] for path in tree.weights(depth)], "array<int>"
        )
        rows = (
            rows.withColumn(
                node, _select_child_by_hash(tree, depth, F.col(node), F.col(trail))
            )
            .withColumn(prefix + level, F.get(numbers, node))
            .withColumn(trail, F.xxhash64(trail, prefix + level))
        )
    return rows.drop(node, trail)


def with_slot(placed: DataFrame, identity: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``slot``, the row's place in its shard: gapless from 0, in a fixed pseudo-random order.

    No task sees a whole shard. Rows that agree in ``identity``, nulls included, get neighbouring
    slots. An existing ``slot`` is replaced.
    """
    return with_rank(placed, "shard", identity, "slot")


def write_shards(
    rows: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write the rows to a new folder, as Parquet files under ``region=R/rack=K/shard=S``."""
    with_shard(rows, tree, key).hint("rebalance", "shard").write.partitionBy(
        *LEVELS
    ).parquet(path)


def _select_child_by_hash(
    tree: ShardTree, depth: int, parent: Column, trail: Column
) -> Column:
    """The position, among the nodes at ``depth``, of the parent's child that draws earliest."""
    families = defaultdict(list)
    for position, (path, weight) in enumerate(tree.weights(depth).items()):
        families[path[:-1]].append(
            {"position": position, "number": path[-1], "weight": weight}
        )
    draws = []
    for nth in range(max(map(len, families.values()))):
        # A small family lets its last child draw again, with the same outcome.
        nth_children = [
            family[min(nth, len(family) - 1)] for family in families.values()
        ]
        table = typed_literal(
            nth_children, "array<struct<position: int, number: int, weight: double>>"
        )
        child = F.get(table, parent)
        uniform = (
            F.shiftrightunsigned(F.xxhash64(trail, child["number"]), 11) + 1
        ) / 2.0**53
        wait = -F.log(uniform) / child["weight"]
        draws.append(F.struct(wait.alias("wait"), child["position"].alias("position")))
    return F.array_min(F.array(*draws))["position"]
