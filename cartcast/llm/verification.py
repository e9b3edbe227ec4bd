"""Verify candidate sets by exact Jaccard similarity, block by block, without enumerating pairs.

Each set is assigned to one size-bounded *cell*, together with its most frequent candidates. Two
cells are compared if a node of the forest has members in both. As a result, each pair is evaluated
once no matter how many trees proposed it, and a large group is spread over many tasks. A comparison
outputs only each set's link count and enough links to preserve connectivity.

Very close duplicates skip pairwise comparison. Jaccard distance is a metric, so all sets within
half the maximum distance of a common core form a *clique*, whose links only need to be counted.

When only connectivity is needed, most comparisons between looser duplicates are skipped as well. In
a large *hub group* of cells that share nodes, each cell is first compared with at most three
others. The resulting components are treated like cliques, and only the remaining sets are compared
with all the rest.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.columns import union_all
from cartcast.llm.arrays import from_lists, segment_ids, run_start_mask, segment_sums
from cartcast.llm.components import find_component_roots
from cartcast.llm.shingles import shingle_set_digest
from cartcast.llm.tasks import BLOCK_TABLE_OPTIONS, Columns, batch_rows, map_partitions
from cartcast.operators.skew import Lookup, with_lookups
from cartcast.scratch import materialize

# Approximate per-cell limits on the number of shingles (2 MB) and the number of sets.
MAX_CELL_SHINGLES = 2**18
MAX_CELL_SETS = 512

# Up to this many cells, comparing all pairs is cheaper than a first pass followed by rebucketing.
_SMALL_GROUP_CELLS = 16

_SHINGLES_PER_MATMUL = 4096

# Prevents floating-point rounding from admitting a set that lies exactly on a clique's boundary.
_CLIQUE_MARGIN = 1e-9

# A cell's id is its minimum unit. ``block`` is its serialized sets, ``weight`` their size in bytes.
_CELL_SCHEMA = "cell long, clique string, units array<long>, copies array<long>, weight long, block binary"


class _Cell(NamedTuple):
    units: np.ndarray
    copies: np.ndarray
    bounds: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, sets: pa.StructArray) -> "_Cell":
        units, copies, shingle_lists = sets.flatten()
        shingles, bounds = from_lists(shingle_lists)
        return cls(units.to_numpy(), copies.to_numpy(), bounds, shingles)

    @classmethod
    def from_block(cls, block: pa.BinaryScalar) -> "_Cell":
        (count,), payload = np.split(np.frombuffer(block.as_py(), np.int64), [1])
        return cls(*np.split(payload, [count, 2 * count, 3 * count + 1]))

    def as_row(self, clique: str | None) -> tuple:
        """Serialize the cell to a row matching ``_CELL_SCHEMA``."""
        block = np.concatenate([[len(self.units)], *self]).tobytes()
        return self.units.min(), clique, self.units, self.copies, len(block), block

    def incidence(self, targets: np.ndarray) -> np.ndarray:
        """Return the set-by-shingle incidence matrix for ``targets``, which must be sorted."""
        in_range = np.flatnonzero(
            (self.shingles >= targets[0]) & (self.shingles <= targets[-1])
        )
        columns = np.searchsorted(targets, self.shingles[in_range])
        is_match = targets[columns] == self.shingles[in_range]
        matrix = np.zeros((len(self.units), len(targets)), np.float32)
        matrix[segment_ids(self.bounds)[in_range[is_match]], columns[is_match]] = 1
        return matrix

    def around_core(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the core (shingles in a majority of sets) and each set's Jaccard similarity to it."""
        distinct, inverse, counts = np.unique(
            self.shingles, return_inverse=True, return_counts=True
        )
        in_core = 2 * counts > len(self.units)
        overlap = segment_sums(in_core[inverse], self.bounds)
        return distinct[in_core], overlap / (
            np.diff(self.bounds) + in_core.sum() - overlap
        )


def verify_links(
    sets: DataFrame,
    members: DataFrame,
    threshold: float,
    cell_sets: int = MAX_CELL_SETS,
) -> DataFrame:
    """Compare the ``sets`` (``unit``, ``copies``, ``n_shingles``, ``shingles``) that share a node
    in ``members``.

    Returns one row per ``unit`` for each comparison or clique in which it has links. Within that
    comparison or clique, ``n_links`` is the number of documents it is linked to and ``anchor`` is
    the minimum unit it is connected to.
    """
    cells = _build_cells(sets, _assign_buckets(sets, members, cell_sets), threshold)
    return _compute_all_links(cells, _cell_node_membership(cells, members), threshold)


def find_connecting_links(
    sets: DataFrame,
    members: DataFrame,
    threshold: float,
    cell_sets: int = MAX_CELL_SETS,
) -> DataFrame:
    """Return rows that connect the same candidates as ``verify_links``, without exact link counts.

    ``n_links`` only indicates whether any links exist. The cost of a connected group of loose
    duplicates is linear in its size.
    """
    buckets = materialize(_assign_buckets(sets, members, cell_sets))
    cells = _build_cells(sets, buckets, threshold)
    membership = _cell_node_membership(cells, members)
    hub_groups = materialize(_group_cells_by_hub(membership))
    if hub_groups.isEmpty():
        return _compute_all_links(cells, membership, threshold)
    grouped_cells = cells.join(hub_groups, "cell", "left_semi")
    tree_links = _compared(
        _join_cell_blocks(_binary_tree_cell_pairs(hub_groups), grouped_cells), threshold
    )
    edges = union_all([tree_links, materialize(_clique_links(grouped_cells))]).select(
        "unit", "anchor"
    )
    to_rebucket = buckets.join(
        grouped_cells.selectExpr("explode(units) AS unit"), "unit", "left_semi"
    )
    rebuilt_cells = _build_cells(
        sets,
        _rebucket_by_component(to_rebucket, find_component_roots(edges)),
        threshold,
    )
    cells = union_all([cells.join(hub_groups, "cell", "left_anti"), rebuilt_cells])
    return _compute_all_links(cells, _cell_node_membership(cells, members), threshold)


def _compute_all_links(
    cells: DataFrame, present: DataFrame, threshold: float
) -> DataFrame:
    cross_cell = _join_cell_blocks(_meetings(present), cells)
    within_cell = cells.filter("clique IS NULL")
    pairwise_links = _compared(union_all([cross_cell, within_cell]), threshold)
    return union_all([pairwise_links, materialize(_clique_links(cells))])


def _assign_buckets(sets: DataFrame, members: DataFrame, cell_sets: int) -> DataFrame:
    """Assign each set a bucket (``home``), the minimum leader of its nodes.

    ``weight`` is how much of a cell's capacity the set uses.
    """
    weight = F.greatest("n_shingles", F.lit(MAX_CELL_SHINGLES // cell_sets)).alias(
        "weight"
    )
    buckets = members.groupBy("unit").agg(F.min("leader").alias("home"))
    return buckets.join(sets.select("unit", weight), "unit").withColumn(
        "is_connected", F.lit(False)
    )


def _rebucket_by_component(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Move each connected component that exceeds a cell's capacity into its own bucket."""
    with_roots = buckets.join(roots.toDF("unit", "root"), "unit", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "unit")).drop("is_connected")
    )
    components = with_roots.groupBy("root").agg(
        (F.sum("weight") > MAX_CELL_SHINGLES).alias("is_connected")
    )
    return with_lookups(with_roots, Lookup(components, ("root",))).selectExpr(
        "unit", "if(is_connected, root, home) AS home", "weight", "is_connected"
    )


def _build_cells(sets: DataFrame, buckets: DataFrame, threshold: float) -> DataFrame:
    """Pack each bucket's sets into a cell, hash-partitioning oversized buckets into several."""
    bucket_keys = ["home", "is_connected"]
    cell_counts = buckets.groupBy(bucket_keys).agg(
        F.ceil(F.sum("weight") / MAX_CELL_SHINGLES).alias("n_cells")
    )
    grouped = (
        buckets.join(cell_counts, bucket_keys)
        .join(sets, "unit")
        .groupBy(*bucket_keys, "n_cells", F.pmod(F.xxhash64("unit"), "n_cells"))
        .agg(F.collect_list(F.struct("unit", "copies", "shingles")).alias("sets"))
        .selectExpr(
            "sets",
            "n_cells > 1 AS is_dealt_out",
            "if(is_connected, home, NULL) AS root",
        )
    )
    cells = map_partitions(
        grouped, lambda x: batch_rows(_generate_cell_rows(x, threshold)), _CELL_SCHEMA
    )
    return materialize(cells, **BLOCK_TABLE_OPTIONS)


def _generate_cell_rows(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[tuple]:
    """Yield cell rows, extracting the clique from each part of a split bucket into its own cell.

    The parts are random samples, so they nearly always have the same core and thus the same clique.
    """
    for sets, is_split, root in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        cell = _Cell.of(sets.values)
        if root.is_valid or not is_split.as_py():
            yield cell.as_row(f"component {root}" if root.is_valid else None)
            continue
        core, similarity = cell.around_core()
        in_clique = similarity >= (1 + threshold) / 2 + _CLIQUE_MARGIN
        for mask, clique in (in_clique, shingle_set_digest(core).hex()), (
            ~in_clique,
            None,
        ):
            if mask.any():
                yield _Cell.of(sets.values.filter(mask)).as_row(clique)


def _cell_node_membership(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Map each cell (``own``) to the nodes it has members in. A clique's cells share one ``side``."""
    unit_cells = cells.selectExpr(
        "explode(units) AS unit",
        "nvl(clique, string(cell)) AS side",
        "struct(weight, cell) AS own",
    )
    return materialize(
        members.join(unit_cells, "unit").select("node", "side", "own").distinct()
    )


def _meetings(present: DataFrame) -> DataFrame:
    """Return the pairs of cells that share a node but not a clique.

    The smaller cell is the ``guest``, because the guest is replicated for every pair. Pairs within
    a clique are never generated, even as intermediate join output.
    """
    return (
        present.join(
            present.selectExpr("node", "side AS other_side").distinct(), "node"
        )
        .filter("side < other_side")
        .join(present.toDF("node", "other_side", "other"), ["node", "other_side"])
        .selectExpr(
            "greatest(own, other).cell AS cell", "least(own, other).cell AS guest"
        )
        .distinct()
    )


def _group_cells_by_hub(present: DataFrame) -> DataFrame:
    """Group cells by ``hub``, the largest cell they share a node with, and keep the large groups.

    ``place`` is a cell's rank within its group, largest first. The window functions only process
    one narrow row per cell.
    """
    hubs = present.groupBy("node").agg(F.max("own").alias("hub"))
    hub_window = Window.partitionBy("hub")
    return (
        present.join(hubs, "node")
        .groupBy("own", "side")
        .agg(F.max("hub")["cell"].alias("hub"))
        .withColumn("place", F.row_number().over(hub_window.orderBy(F.desc("own"))))
        .withColumn("nth_side", F.dense_rank().over(hub_window.orderBy("side")))
        .withColumn("sides", F.max("nth_side").over(hub_window))
        .filter(F.col("sides") > _SMALL_GROUP_CELLS)
        .select("own.cell", "side", "hub", "place")
    )


def _binary_tree_cell_pairs(hub_groups: DataFrame) -> DataFrame:
    """Pair each hub group's cells along a binary tree, so each is replicated at most three times."""
    children = hub_groups.selectExpr(
        "cell AS guest", "side AS other_side", "hub", "place DIV 2 AS place"
    )
    return (
        hub_groups.join(children, ["hub", "place"])
        .filter("side != other_side")
        .select("cell", "guest")
    )


def _join_cell_blocks(cell_pairs: DataFrame, cells: DataFrame) -> DataFrame:
    guest_blocks = cells.selectExpr("cell AS guest", "block AS guest_block")
    return cell_pairs.join(guest_blocks, "guest").join(cells, "cell")


def _compared(comparisons: DataFrame, threshold: float) -> DataFrame:
    """Find the links between each ``block`` and its ``guest_block``, or within it if that is null."""
    blocks = comparisons.select("block", "guest_block")
    schema = "unit long, n_links long, anchor long"
    return materialize(
        map_partitions(blocks, partial(_compare_cell_batches, threshold), schema)
    )


def _clique_links(cells: DataFrame) -> DataFrame:
    units = cells.filter("clique IS NOT NULL").selectExpr(
        "clique", "inline(arrays_zip(units, copies)) AS (unit, copies)"
    )
    totals = units.groupBy("clique").agg(
        F.sum("copies").alias("total"), F.min("unit").alias("anchor")
    )
    with_totals = with_lookups(units, Lookup(totals, ("clique",)))
    return with_totals.selectExpr("unit", "total - copies AS n_links", "anchor")


def _compare_cell_batches(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        results = []
        for block, guest_block in zip(*batch.columns):
            cell = _Cell.from_block(block)
            other = _Cell.from_block(guest_block) if guest_block.is_valid else cell
            results.append(_compare_cells(cell, other, threshold))
        if results:
            yield [np.concatenate(column) for column in zip(*results)]


def _compare_cells(
    left: _Cell, right: _Cell, threshold: float
) -> tuple[np.ndarray, ...]:
    cells = [left] if left is right else [left, right]
    sorted_shingles = np.sort(np.concatenate([cell.shingles for cell in cells]))
    duplicates = sorted_shingles[~run_start_mask(sorted_shingles)]
    shared = duplicates[run_start_mask(duplicates)]
    overlap = np.zeros((len(left.units), len(right.units)))
    for start in range(0, len(shared), _SHINGLES_PER_MATMUL):
        matrices = [
            cell.incidence(shared[start : start + _SHINGLES_PER_MATMUL])
            for cell in cells
        ]
        overlap += matrices[0] @ matrices[-1].T
    union = np.diff(left.bounds)[:, None] + np.diff(right.bounds) - overlap
    is_link = (overlap / union >= threshold) & (left.units[:, None] != right.units)

    left_anchors, right_anchors = _find_component_anchors(
        is_link, left.units, right.units
    )
    if left is right:
        links = left.units, is_link @ left.copies, left_anchors
    else:
        left_links = left.units, is_link @ right.copies, left_anchors
        right_links = right.units, left.copies @ is_link, right_anchors
        links = tuple(map(np.concatenate, zip(left_links, right_links)))
    return tuple(column[links[1] > 0] for column in links)


def _find_component_anchors(
    is_link: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Label each row and column with the minimum id in its component, using label propagation."""
    while True:
        rows = np.minimum(rows, np.where(is_link, columns, rows[:, None]).min(axis=1))
        new_columns = np.minimum(
            columns, np.where(is_link, rows[:, None], columns).min(axis=0)
        )
        if np.array_equal(new_columns, columns):
            return rows, columns
        columns = new_columns
