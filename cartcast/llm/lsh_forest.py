"""An LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005), stored as sorted tables.

Each tree labels a set with a string of MinHash digits. Sorted by label, a tree's rows form a
prefix trie in which a node is a run of rows sharing a prefix. Sets with Jaccard similarity ``s``
share ``d`` digits with probability ``s**d``, so a shorter prefix raises recall but also adds false
positives. Prefixes are shortened globally until a pair at the threshold reaches the target recall,
and then further wherever the trie is sparse enough that doing so adds few candidates.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.arrays import GOLDEN_RATIO_64, mix64
from cartcast.operators.skew import Lookup, with_lookups

# A label is a 64-bit integer: a hash of the digits that must always match (the branch), followed
# by this many optional digits. A branch therefore has at most 65,536 leaves, whatever its row count.
_OPTIONAL_DIGITS = 2
_DIGIT_BITS = 8

# Shingles are hashed in batches of this size to bound memory use on very long texts.
_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class LshForest:
    """Finds pairs with similarity of at least ``threshold`` with probability ``target_recall`` or
    higher; recall rises with similarity. Nodes with at most ``sparse_node_rows`` rows are sparse.
    """

    threshold: float = 0.8
    target_recall: float = 0.9999
    trees: int = 32
    max_depth: int = 16
    sparse_node_rows: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must lie above 0 and at most at 1")
        if self.recall(1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.target_recall}"
            )

    def recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares ``depth`` digits in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    @cached_property
    def depths(self) -> range:
        """The prefix lengths in use. The last is the longest that reaches the target recall."""
        max_prefix = self.max_depth
        while self.recall(max_prefix) < self.target_recall:
            max_prefix -= 1
        return range(max(1, max_prefix - _OPTIONAL_DIGITS), max_prefix + 1)

    def labels(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the label of each shingle set in each tree."""
        min_prefix = self.depths[0]
        max_prefix = self.depths[-1]
        seeds = np.arange(1, self.trees * max_prefix + 1, dtype=np.uint64)
        multipliers = mix64(seeds * GOLDEN_RATIO_64).astype(np.uint32) | 1
        signatures = np.full(
            (len(shingle_sets), len(multipliers)), 2**32 - 1, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            odd_hashes = shingles.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _SHINGLES_PER_STEP):
                permuted = odd_hashes[start : start + _SHINGLES_PER_STEP] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        digits = mix64(signatures.astype(np.uint64)).reshape(
            len(shingle_sets), self.trees, max_prefix
        )
        labels = mix64(digits[:, :, :min_prefix].sum(axis=2))
        for depth in range(min_prefix, max_prefix):
            labels = labels << _DIGIT_BITS | digits[:, :, depth] >> (64 - _DIGIT_BITS)
        return labels.view(np.int64)

    def shared_branches(self, labels_df: DataFrame) -> DataFrame:
        """Explode each ``unit``'s ``labels`` into ``unit``, ``tree``, ``label``, ``branch_rows``,
        keeping only branches with more than one row. This filters out most sets."""
        tree_rows = labels_df.select(
            "unit", F.posexplode("labels").alias("tree", "label")
        )
        tree_rows = tree_rows.withColumn("branch", self._prefix(self.depths[0]))
        branch_sizes = tree_rows.groupBy("tree", "branch").agg(
            F.count("*").alias("branch_rows")
        )
        shared_lookup = Lookup(
            branch_sizes.filter("branch_rows > 1"), ("tree", "branch"), "inner"
        )
        return with_lookups(tree_rows, shared_lookup).drop("branch")

    def nodes(self, tree_rows: DataFrame) -> DataFrame:
        """Assign each ``unit`` its terminal ``node`` per tree, with the node's minimum unit as
        ``leader``. Units in the same node are candidate pairs; singleton nodes are dropped.
        """
        leaves = (
            tree_rows.groupBy("tree", "label")
            .agg(F.count("*").alias("n"), F.min("unit").alias("unit"))
            .withColumn("branch", self._prefix(self.depths[0]))
        )
        nodes_by_depth = []
        for depth in self.depths:
            branch_window = Window.partitionBy("tree", "branch").orderBy(
                self._prefix(depth)
            )
            subtree_window = branch_window.rangeBetween(
                Window.currentRow, Window.currentRow
            )
            size = F.sum("n").over(subtree_window)
            node = F.struct(
                F.xxhash64("tree", F.lit(depth), self._prefix(depth)).alias("node"),
                size.alias("size"),
                F.min("unit").over(subtree_window).alias("leader"),
            )
            is_deepest = depth == self.depths[-1]
            nodes_by_depth.append(
                node if is_deepest else F.when(size <= self.sparse_node_rows, node)
            )
        assigned = leaves.select(
            "tree", "label", F.coalesce(*nodes_by_depth).alias("stop")
        )
        shared_nodes = assigned.filter("stop.size > 1").select(
            "tree", "label", "stop.node", "stop.leader"
        )
        members = with_lookups(
            tree_rows, Lookup(shared_nodes, ("tree", "label"), "inner")
        )
        return members.select("unit", "node", "leader")

    def _prefix(self, depth: int) -> Column:
        return F.shiftright("label", _DIGIT_BITS * (self.depths[-1] - depth))
