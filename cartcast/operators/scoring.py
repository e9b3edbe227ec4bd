"""Scoring rows with a boosted-tree model.

A model is a list of trees and a tree a list of nodes, the root first. A split goes to its left
node when the feature is below the threshold, else to its right; a leaf has no feature. The margin
is the sum of the leaves reached, and the purchase probability is its logistic function.

Trees are not walked. Each feature's value selects a bit mask of the leaves that it allows, and the
one bit per tree that is in all seven masks is the leaf reached (Lucchese et al., "QuickScorer",
2015). This runs over Arrow batches: a real model has too many nodes to compile as expressions.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, reduce
from operator import iand
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.errors import InputError
from cartcast.schemas import FEATURES

# So many rows meet so many words of mask at a time, which keeps both in a core's cache.
_ROWS_PER_STEP = 240
_WORDS_PER_BLOCK = 64


class TreeModel:
    """A named model. ``trees`` is an Arrow list array with one list of nodes per tree."""

    def __init__(self, name: str, trees: pa.ListArray) -> None:
        self.name = name
        self.trees = trees
        self._nodes = _Nodes.of(name, trees)

    def first(self, n_trees: int, name: str) -> "TreeModel":
        """The model of the first ``n_trees``, under a new name."""
        return TreeModel(name, self.trees[:n_trees])

    @cached_property
    def margins(self) -> Callable[[Sequence[pa.Array]], np.ndarray]:
        """A function from the seven feature columns to the margins. Null counts as not below.

        It closes over plain arrays only, so executors do not need this package.
        """
        blocks = list(_build_bitmask_blocks(*self._nodes.leaves()))

        def margins(columns: Sequence[pa.Array]) -> np.ndarray:
            features = [column.to_numpy(zero_copy_only=False) for column in columns]
            totals = np.zeros(len(features[0]))
            for edges, masks, values in blocks:
                spans = [
                    own.searchsorted(x, "right") for own, x in zip(edges, features)
                ]
                reached = np.empty((len(totals), len(values)), np.uint8)
                for first in range(0, len(totals), _ROWS_PER_STEP):
                    rows = slice(first, first + _ROWS_PER_STEP)
                    allowed = (
                        own.take(span[rows], axis=0) for own, span in zip(masks, spans)
                    )
                    np.bitwise_count(reduce(iand, allowed) - 1, out=reached[rows])
                for of_word, bits in zip(values, reached.T):
                    totals += of_word.take(bits)
            return totals

        return margins


def sigmoid(margin: Column) -> Column:
    """The logistic function."""
    return 1.0 / (1.0 + F.exp(-margin))


def with_proba(rows: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``proba``, the model's purchase probability for the row's seven features."""
    return rows.select("*", sigmoid(_predict_margin(model)).alias("proba"))


def score_with_models(rows: DataFrame, models: Iterable[TreeModel]) -> DataFrame:
    """Every row once per model, with ``model_name``, ``margin`` and ``proba``, in one pass."""
    margins = [
        F.struct(
            F.lit(model.name).alias("model_name"),
            _predict_margin(model).alias("margin"),
        )
        for model in models
    ]
    return (
        rows.withColumn("margins", F.array(*margins))
        .select(*rows.columns, F.inline_outer("margins"))
        .withColumn("proba", sigmoid(F.col("margin")))
    )


def top_k_per_list(candidates: DataFrame, model: TreeModel, top_k: Column) -> DataFrame:
    """Each list's ``top_k`` likeliest candidates, with ``proba`` and ``item_rank`` in place of
    their features. Ties keep list order.

    A list is a run of rows whose ``candidate_pos`` counts up from 1, as exploding an array leaves
    them. It is ranked where it lies, with no shuffle, and only its best rows leave Python.
    """
    margins = model.margins
    carried = candidates.drop(*FEATURES).schema
    schema = (
        StructType(list(carried)).add("proba", "double").add("item_rank", "integer")
    )

    def best(lists: pa.RecordBatch) -> pa.RecordBatch:
        place = lists["candidate_pos"].to_numpy()
        if ((place != 1) & (np.diff(place, prepend=0) != 1)).any():
            raise ValueError("The candidates of a list must follow each other in order")
        with np.errstate(over="ignore"):
            proba = 1 / (1 + np.exp(-margins(lists.select(FEATURES).columns)))
        is_kept = place <= lists["_top_k"].to_numpy()
        winners = np.lexsort((-proba, (place == 1).cumsum()))[is_kept]
        kept = lists.select(carried.names).take(winners).columns
        return pa.record_batch(
            [*kept, proba[winners], place[is_kept]], names=schema.names
        )

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*unfinished, batch])
            last_start = max(len(rows) - rows["candidate_pos"][-1].as_py(), 0)
            unfinished = [rows[last_start:]]
            yield best(rows[:last_start])
        yield from map(best, unfinished)

    sent = candidates.select(*carried.names, *_feature_inputs(), top_k.alias("_top_k"))
    return sent.mapInArrow(rank, schema)


def _feature_inputs() -> list[Column]:
    return [F.col(name).cast("double") for name in FEATURES]


def _predict_margin(model: TreeModel) -> Column:
    margins = model.margins

    def margin(*columns: pa.Array) -> pa.Array:
        return pa.array(margins(columns))

    return F.arrow_udf(margin, "double")(*_feature_inputs())


class _Nodes(NamedTuple):
    """All nodes of a model, tree after tree. A leaf has the feature -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, name: str, trees: pa.ListArray) -> "_Nodes":
        """Flatten the trees, refusing any that could not be walked from the root to a leaf."""
        sizes = trees.value_lengths().fill_null(0).to_numpy().astype(np.intp)
        if not len(sizes) or not sizes.all():
            raise InputError(f"Model '{name}' has no trees, or an empty one")
        ends = sizes.cumsum()
        roots = ends - sizes
        nodes = trees.flatten()

        def field(column: str, missing: float) -> np.ndarray:
            return pc.struct_field(nodes, column).fill_null(missing).to_numpy()

        names = pc.struct_field(nodes, "feature")
        is_leaf = names.is_null().to_numpy(zero_copy_only=False)
        feature = pc.index_in(names, pa.array(FEATURES)).fill_null(-1).to_numpy()
        threshold = field("threshold", np.nan)
        value = field("leaf_value", np.nan)
        children = np.stack(
            [field("left_node", 0), field("right_node", 0)]
        ) + roots.repeat(sizes)

        leads_on = (children > np.arange(len(nodes))) & (children < ends.repeat(sizes))
        is_split = (feature >= 0) & ~np.isnan(threshold) & leads_on.all(axis=0)
        if not np.where(is_leaf, np.isfinite(value), is_split).all():
            raise InputError(f"Model '{name}' has a malformed node")
        return cls(roots, feature, threshold, children, value)

    def leaves(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each reachable leaf's tree, its value, and its box: per feature, the least value that
        reaches it and the least that is too great, or NaN if none is."""
        node, found = self.roots, []
        boxes = np.tile([-np.inf, np.nan], (len(node), len(FEATURES), 1))
        while len(node):
            is_leaf = self.feature[node] < 0
            found.append((node[is_leaf], boxes[is_leaf]))
            node = node[~is_leaf]
            left = boxes[~is_leaf]
            right = boxes[~is_leaf]
            tested = np.arange(len(node)), self.feature[node]
            left[*tested, 1] = np.fmin(left[*tested, 1], self.threshold[node])
            right[*tested, 0] = np.maximum(right[*tested, 0], self.threshold[node])
            node = self.children[:, node].ravel()
            boxes = np.concatenate([left, right])
            is_empty = (boxes[..., 0] >= boxes[..., 1]).any(axis=1)
            node, boxes = node[~is_empty], boxes[~is_empty]
        node, boxes = map(np.concatenate, zip(*found))
        order = node.argsort()
        tree = self.roots.searchsorted(node[order], "right") - 1
        return tree, self.value[node[order]], boxes[order]


def _build_bitmask_blocks(
    tree: np.ndarray, value: np.ndarray, boxes: np.ndarray
) -> Iterator[tuple]:
    """Give each leaf a bit in one of its tree's words. For each block of words, yield the features'
    edges and masks, and the value of each bit, followed by 0 for a word in which none is left.
    """
    sizes = np.bincount(tree)
    bits = next((width for width in (8, 16, 32) if sizes.max() <= width), 64)
    words = -(-sizes // bits)
    word, bit = np.divmod(np.arange(len(tree)) - (sizes.cumsum() - sizes)[tree], bits)
    word += (words.cumsum() - words)[tree]
    values = np.zeros((words.sum(), bits + 1))
    placed = np.zeros((words.sum(), bits, *boxes.shape[1:]))
    values[word, bit], placed[word, bit] = value, boxes
    for first in range(0, len(values), _WORDS_PER_BLOCK):
        block = slice(first, first + _WORDS_PER_BLOCK)
        edges, masks = zip(
            *(_build_bitmask_table(placed[block, :, n]) for n in range(len(FEATURES)))
        )
        yield edges, masks, values[block]


def _build_bitmask_table(limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A feature's distinct limits, and for each span between them the leaves that it allows."""
    edges = np.unique(limits[~np.isnan(limits)])
    starts = np.append(-np.inf, edges)[:, None, None]
    allows = (starts >= limits[..., 0]) & ~(starts >= limits[..., 1])
    packed = np.ascontiguousarray(np.packbits(allows, axis=2, bitorder="little"))
    return edges, packed.view(f"<u{packed.shape[2]}")[..., 0]
