"""Self-join a corpus on the Jaccard similarity of word shingles.

1. Documents with identical shingle sets collapse into one *unit*, so exact duplicates add no work.
2. An LSH forest generates candidate units. Shingles are materialized only for those candidates.
3. Oversized branches, such as those of documents quoting the same passage, are pruned of units that
   share too few shingles to match any other unit in the branch.
4. The remaining candidates are verified exactly. Matching pairs (*links*) are then clustered into
   connected components.

There are no false positives, and false negatives occur only at the forest's low miss rate. Candidates
are never capped. Cost is linear in corpus size, even with many exact or near-exact duplicates of one
text. Counting links is quadratic only within groups of looser duplicates, where any pair may or may
not match. Deduplication does not need those counts, so ``scout_crowds`` can keep it linear.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import lengths_to_bounds, to_lists
from cartcast.llm.components import find_component_roots
from cartcast.llm.id_filter import build_id_bloom_filter
from cartcast.llm.lsh_forest import LshForest
from cartcast.llm.shingles import shingle_set_digest, compute_shingle_sets
from cartcast.llm.tasks import Columns, unique_column_name, with_computed_columns
from cartcast.llm.verification import MAX_CELL_SETS, find_connecting_links, verify_links
from cartcast.operators.skew import Lookup, top_n_per_key, with_lookups
from cartcast.scratch import materialize


@dataclass(frozen=True)
class JaccardJoinSettings:
    """Join settings. ``width`` is words per shingle; ``forest`` sets the threshold and target recall.

    The other fields only tune performance. A branch with more than ``crowded_rows`` rows is oversized,
    and comparisons run in blocks of up to about ``cell_sets`` by ``cell_sets`` sets. ``scout_crowds``
    deduplicates a connected group of loose duplicates in linear time, at the cost of an extra pass.
    """

    width: int = 5
    forest: LshForest = LshForest()
    crowded_rows: int = 32
    cell_sets: int = MAX_CELL_SETS
    scout_crowds: bool = False


class _DuplicateClusters(NamedTuple):
    """``documents`` maps each ``doc_id`` to a ``digest``. ``units`` maps each digest to ``n_links``,
    its ``first`` document, and ``head``, the first document of its cluster."""

    documents: DataFrame
    units: DataFrame


def cluster_near_duplicates(
    docs: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` (the minimum id in its connected
    component) and ``n_links`` (the number of other documents that meet the similarity threshold).

    Full texts are compared, and the threshold is inclusive. A text shorter than one shingle matches
    only texts with the same words, so null and blank texts are duplicates of each other. Repeated
    rows also count as duplicates, and all are returned. ``class_id`` is null only if the cluster has
    no non-null id. Other columns are ignored. Empty input produces empty output.
    """
    documents, units = _build_clusters(docs, settings, verify_links)
    clusters = units.select("digest", F.col("head.doc_id").alias("class_id"), "n_links")
    return with_lookups(documents, Lookup(clusters, ("digest",))).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardJoinSettings = JaccardJoinSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``cluster_near_duplicates`` cluster: the row
    with the minimum id. Ties between different texts with that id are broken by text hash.

    Only rows that may have a duplicate are shuffled; the rest pass straight through from the scan.
    """
    find_links = find_connecting_links if settings.scout_crowds else verify_links
    documents, units = _build_clusters(docs, settings, find_links)
    key_col = unique_column_name(docs, "text_key")
    units = materialize(units)
    linked_digests = Lookup(
        units.filter("n_links > 0").select("digest"), ("digest",), "left_semi"
    )
    bloom_filter = build_id_bloom_filter(
        materialize(with_lookups(documents, linked_digests).select("doc_id"))
    )
    canonical_keys = units.filter("first = head").select(
        F.col("head.text_key").alias(key_col)
    )
    deduplicated = _deduplicate_by_text(bloom_filter(docs, True), key_col).join(
        canonical_keys, key_col, "left_semi"
    )
    return bloom_filter(docs, False).union(deduplicated.drop(key_col))


def _build_clusters(
    docs: DataFrame, settings: JaccardJoinSettings, find_links: Callable[..., DataFrame]
) -> _DuplicateClusters:
    docs = docs.select("doc_id", "text")
    forest = settings.forest
    signatures = materialize(_compute_signatures(docs, settings))
    units = materialize(_group_by_digest(signatures))
    branches = materialize(forest.shared_branches(units))
    shingle_sets = materialize(
        _build_candidate_shingle_sets(docs, units, branches, settings)
    )
    members = materialize(
        forest.nodes(
            materialize(_prune_oversized_branches(branches, shingle_sets, settings))
        )
    )
    links = find_links(shingle_sets, members, forest.threshold, settings.cell_sets)

    linked_units = (
        links.groupBy("unit")
        .agg(F.sum("n_links").alias("n_links"))
        .join(
            find_component_roots(links.select("unit", "anchor")).toDF("unit", "root"),
            "unit",
            "left",
        )
        .join(units.select("unit", "first"), "unit")
        .withColumn("root", F.coalesce("root", "unit"))
    )
    canonical_docs = linked_units.groupBy("root").agg(F.min("first").alias("head"))
    clustered_units = units.join(
        linked_units.drop("first").join(canonical_docs, "root"), "unit", "left"
    ).select(
        "digest",
        "first",
        F.coalesce("head", "first").alias("head"),
        (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
    )
    return _DuplicateClusters(signatures.select("doc_id", "digest"), clustered_units)


def _text_hash() -> Column:
    return F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)


def _deduplicate_by_text(docs: DataFrame, key_col: str) -> DataFrame:
    """Keep the row with the minimum id for each text. Each task shuffles only one row per text."""
    keyed = docs.withColumn(key_col, _text_hash())
    rank_col = unique_column_name(keyed, "place")
    return top_n_per_key(
        keyed, [key_col], [F.asc_nulls_last("doc_id")], 1, rank_col
    ).drop(rank_col)


def _compute_signatures(docs: DataFrame, settings: JaccardJoinSettings) -> DataFrame:
    def compute_batch_signatures(texts: pa.Array) -> Columns:
        sets = compute_shingle_sets(texts, settings.width)
        labels = settings.forest.labels(sets)
        bounds = np.arange(len(sets) + 1) * settings.forest.trees
        return (
            list(map(shingle_set_digest, sets)),
            list(map(len, sets)),
            to_lists(labels.ravel(), bounds),
        )

    schema = "digest binary, n_shingles long, labels array<long>"
    keyed = docs.withColumn("text_key", _text_hash())
    return with_computed_columns(keyed, "text", compute_batch_signatures, schema).drop(
        "text"
    )


def _group_by_digest(signatures: DataFrame) -> DataFrame:
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_key"
    )
    return (
        signatures.groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            *(F.first(name).alias(name) for name in ("n_shingles", "labels")),
        )
        .withColumn("unit", F.monotonically_increasing_id())
    )


def _build_candidate_shingle_sets(
    docs: DataFrame,
    units: DataFrame,
    branches: DataFrame,
    settings: JaccardJoinSettings,
) -> DataFrame:
    """Return the shingles of units in shared branches. ``crowded`` flags those in an oversized one."""

    def compute_batch_shingles(texts: pa.Array) -> Columns:
        sets = compute_shingle_sets(texts, settings.width)
        bounds = lengths_to_bounds(np.array(list(map(len, sets))))
        return [to_lists(np.concatenate(sets).view(np.int64), bounds)]

    in_oversized_branch = F.max("branch_rows") > settings.crowded_rows
    candidates = materialize(
        branches.groupBy("unit")
        .agg(in_oversized_branch.alias("crowded"))
        .join(units.select("unit", "copies", "n_shingles", "first.*"), "unit")
    )
    prefiltered = build_id_bloom_filter(candidates)(docs, True)
    texts = (
        _deduplicate_by_text(prefiltered, "text_key")
        .drop("doc_id")
        .join(candidates, "text_key")
    )
    shingled = with_computed_columns(
        texts, "text", compute_batch_shingles, "shingles array<long>"
    )
    return shingled.select("unit", "copies", "n_shingles", "crowded", "shingles")


def _prune_oversized_branches(
    branches: DataFrame, shingle_sets: DataFrame, settings: JaccardJoinSettings
) -> DataFrame:
    """Remove units from oversized branches if they share too few shingles to reach the threshold.

    No links are lost: both endpoints of a link in an oversized branch are among the units counted here.
    """
    isolated_units = (
        shingle_sets.filter("crowded")
        .select("unit", "n_shingles", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(x).alias(x) for x in ("unit", "n_shingles")),
        )
        .filter("holders = 1")
        .groupBy("unit", "n_shingles")
        .agg(
            ((F.col("n_shingles") - F.count("*")) / F.col("n_shingles")).alias("shared")
        )
        .filter(F.col("shared") < settings.forest.threshold)
        .select(F.col("unit").alias("loner"))
    )
    should_prune = (F.col("unit") == F.col("loner")) & (
        F.col("branch_rows") > settings.crowded_rows
    )
    return branches.join(isolated_units, should_prune, "left_anti").drop("branch_rows")
