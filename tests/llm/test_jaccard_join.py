"""Tests for LSH forest near-duplicate clustering, checked against an all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cartcast.llm import components, verification
from cartcast.llm.components import find_component_roots
from cartcast.llm.id_filter import build_id_bloom_filter
from cartcast.llm.jaccard_join import (
    JaccardJoinSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cartcast.llm.lsh_forest import LshForest
from tests.builders import collect_by_key, make_df, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)


def brute_force_classes(texts, threshold=0.8):
    tokenized = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    shingle_sets = [
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    adjacency = [
        [n for n, b in enumerate(shingle_sets) if len(a & b) / len(a | b) >= threshold]
        for a in shingle_sets
    ]
    cluster_ids, previous = list(range(len(texts))), None
    while cluster_ids != previous:
        cluster_ids, previous = [
            min(cluster_ids[n] for n in neighbours) for neighbours in adjacency
        ], cluster_ids
    return {
        n: (cluster_ids[n], len(neighbours) - 1)
        for n, neighbours in enumerate(adjacency)
    }


def make_near_duplicate_corpus():
    """Build exact duplicates, many near duplicates, a transitive chain, and texts sharing only a passage."""
    rng = random.Random(1)
    base = words("north", 120, 1)
    long_text = words("south", 400, 2)
    texts = [base] * 30
    for n in range(60):
        texts.append(list(base))
        for position in rng.sample(range(len(base)), 1 + n % 3):
            texts[-1][position] = f"edit{n}"
    texts += [long_text[start : start + 150] for start in range(0, 250, 10)]
    texts += [words("east", 60, 3) + words("west", 15 + n, n) for n in range(50)]
    unique_words = [f"w{n}" for n in range(55)]
    texts += [unique_words[:44], unique_words[:54], unique_words[11:]]
    rng.shuffle(texts)
    return [*EDGE_CASE_TEXTS, *map(" ".join, texts), "\n\t".join(base)]


@pytest.mark.parametrize(
    "settings",
    [
        JaccardJoinSettings(),
        JaccardJoinSettings(
            forest=LshForest(threshold=0.6), crowded_rows=4, cell_sets=8
        ),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, settings, request):
    if settings != JaccardJoinSettings():
        request.getfixturevalue("as_on_a_cluster")
    texts = make_near_duplicate_corpus()
    clusters_df = cluster_near_duplicates(documents(spark, texts), settings)
    expected = brute_force_classes(texts, settings.forest.threshold)
    assert collect_by_key(clusters_df, "doc_id", "class_id", "n_links") == expected


def test_large_clique_is_counted_without_comparing_cells(spark, monkeypatch):
    def spy_cell_pairs(cells_df):
        cell_pair_dfs.append(original(cells_df))
        return cell_pair_dfs[-1]

    cell_pair_dfs = []
    original = verification._meetings
    monkeypatch.setattr(verification, "_meetings", spy_cell_pairs)
    base = [f"w{n}" for n in range(200)]
    texts = [
        " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]])
        for n in range(3_000)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts + texts[:5]), JaccardJoinSettings(cell_sets=64)
    )
    assert Counter(collect_rows(clusters_df, "class_id", "n_links")) == {
        (0, 3_004): 3_005
    }
    assert cell_pair_dfs[0].isEmpty()


def make_loose_duplicates(count, prefix="w", edits=(2, 2, 2, 3)):
    """Build variants too far from their base text to form a clique; each matches only some others."""
    rng, texts = random.Random(prefix), []
    for n in range(count):
        tokens = [f"{prefix}{position}" for position in range(170)]
        for position in rng.sample(range(len(tokens)), edits[n % len(edits)]):
            tokens[position] = f"{prefix}-edit{n}-{position}"
        texts.append(" ".join(tokens))
    return texts


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of cell pairs compared in each verification step."""

    def spy_compare(pairs_df, threshold):
        counts.append(pairs_df.count())
        return original(pairs_df, threshold)

    counts, original = [], verification._compared
    monkeypatch.setattr(verification, "_compared", spy_compare)
    return counts


def test_deduplication_with_scout_crowds_matches_brute_force(
    spark, as_on_a_cluster, comparisons
):
    texts = (
        make_loose_duplicates(300)
        + make_loose_duplicates(300, "v", (1, 2, 3, 4, 5))
        + make_near_duplicate_corpus()
    )
    settings = JaccardJoinSettings(cell_sets=8, scout_crowds=True)
    deduplicated_df = drop_near_duplicates(documents(spark, texts), settings)
    expected_ids = {cluster_id for cluster_id, _ in brute_force_classes(texts).values()}
    assert sorted(collect_rows(deduplicated_df, "doc_id")) == sorted(zip(expected_ids))
    assert len(comparisons) == 2 and len(expected_ids & set(range(600))) > 20


def test_dropping_loose_duplicates_needs_few_comparisons_per_cell(spark, comparisons):
    texts = make_loose_duplicates(6_400, edits=[2])
    num_cells = 100
    settings = JaccardJoinSettings(cell_sets=64, scout_crowds=True)
    deduplicated_df = drop_near_duplicates(documents(spark, texts), settings)
    assert collect_rows(deduplicated_df, "doc_id") == [(0,)]
    assert num_cells <= sum(comparisons) <= 3 * num_cells


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    text = " ".join(words("north", 100, 1))
    rows = [
        (None, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (5, "other"),
        (None, "lone"),
    ]
    rows += [(7, None), (6, " ")]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA),
        "text_key digest unit place class_id first",
    )
    expected_clusters = [
        (None, 5, 2),
        (5, 5, 2),
        (5, 5, 2),
        (5, 5, 0),
        (None, None, 0),
        (7, 6, 1),
        (6, 6, 1),
    ]
    assert Counter(collect_rows(cluster_near_duplicates(docs_df))) == Counter(
        expected_clusters
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_rows = [(5, f"{text} more"), (5, "other"), (None, "lone"), (6, " ")]
    actual = collect_rows(deduplicated_df, "doc_id", "text", "text_key", "place")
    assert Counter(actual) == Counter((*row, "mine", "mine") for row in expected_rows)


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("target", [0.9, 0.9999])
def test_prefix_depth_is_largest_that_meets_target_recall_at_threshold(target):
    forest = LshForest(target_recall=target)
    rng = np.random.default_rng(1)
    assert (
        forest.recall(forest.depths[-1])
        >= target
        > forest.recall(forest.depths[-1] + 1)
    )
    unions = rng.integers(0, 2**64, (2_000, 100), np.uint64)
    collisions = forest.labels(list(unions[:, :90])) == forest.labels(
        list(unions[:, 10:])
    )
    assert collisions.any(axis=1).mean() == pytest.approx(
        forest.recall(forest.depths[-1]), abs=0.02
    )
    assert collisions.mean() == pytest.approx(0.8 ** forest.depths[-1], abs=0.01)


def test_unreachable_target_recall_raises():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(trees=2)


@pytest.mark.parametrize("edges_at_once", [6, 1_000])
def test_connected_components_of_shuffled_chain_and_star(
    spark, configure, monkeypatch, edges_at_once
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_at_once // 2)
    monkeypatch.setattr(components, "_BATCHES_AT_ONCE", 2)
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    roots = collect_by_key(
        find_component_roots(make_df(spark, edges, "a long, b long")), "node", "root"
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 500], 200
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = with_conflicting_columns(
        spark.range(-5_000, 5_000).selectExpr("nullif(id, 0) AS doc_id"), "passes"
    )
    members_df = docs_df.filter("doc_id IS NULL OR doc_id % 10 = 0")
    apply_filter = build_id_bloom_filter(members_df)
    matched, unmatched = (
        set(collect_rows(apply_filter(docs_df, is_match))) for is_match in (True, False)
    )
    assert set(collect_rows(members_df)) <= matched and len(matched) < 1_200
    assert matched ^ unmatched == set(collect_rows(docs_df))
