"""Tests for ball-tree BM25 search, checked against brute-force scoring."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cartcast.llm import lexical_search
from cartcast.llm.arrays import SparseRows, lengths_to_bounds
from cartcast.llm.ball_tree import BallTree, TopKCollector, SparseQuery
from cartcast.llm.lexical_search import Bm25Params, search
from tests.builders import make_df, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)

QUERIES_SCHEMA = "query_id long, text string"


def terms(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in tokens]


def reference_bm25_ranking(docs, queries, top_k=10, k1=8, b=75):
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)

    def bm25_score(counts, text):
        length_norm = 100 - b + b * counts.total() * len(term_counts) // total_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(term_counts) + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms(text)
            if term in counts
        )

    rows = Counter()
    for query_id, text in set(queries):
        hits = [
            (doc_id, score)
            for doc_id, counts in term_counts
            if (score := bm25_score(counts, text))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows.update((query_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1))
    return rows


def make_clustered_vectors(seed, num_rows=700, num_features=60):
    """Return clustered vectors, including duplicates and a zero vector, and their ball tree."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(10**6, size=(12, num_features)) * (
        rng.random((12, num_features)) < 0.2
    )
    noise = rng.integers(10**5, size=(num_rows, num_features)) * (
        rng.random((num_rows, num_features)) < 0.1
    )
    dense = (centres[rng.integers(12, size=num_rows)] + noise).astype(np.int32)
    dense[:40], dense[40] = dense[0], 0
    bounds = lengths_to_bounds(np.count_nonzero(dense, axis=1))
    return dense, BallTree(
        SparseRows(dense.nonzero()[1], dense[dense > 0], bounds), np.arange(num_rows)
    )


def random_query(rng, num_features=60):
    columns = np.sort(
        rng.choice(num_features, rng.integers(1, num_features), replace=False)
    )
    return SparseQuery(columns, rng.integers(10**9, size=len(columns)))


@pytest.mark.parametrize("seed", range(3))
def test_ball_tree_returns_exact_top_k_and_prunes_most_vectors(seed):
    (dense, tree), rng, num_scored = (
        make_clustered_vectors(seed),
        np.random.default_rng(seed),
        0,
    )
    for _ in range(50):
        query = random_query(rng)
        collector = TopKCollector(5)
        tree.search(query, collector)
        scores = (dense[:, query.columns] @ query.weights).tolist()
        expected = sorted(enumerate(scores), key=lambda hit: (-hit[1], hit[0]))[:5]
        assert collector.hits == [hit for hit in expected if hit[1]]
        num_scored += collector.scored
    assert num_scored < 0.4 * 50 * len(dense)


def test_node_upper_bounds_are_valid_and_tightened_by_radii():
    (dense, tree), rng, num_tightened = (
        make_clustered_vectors(7),
        np.random.default_rng(7),
        0,
    )
    for _ in range(30):
        query = random_query(rng)
        projected = dense[:, query.columns]
        stack = [(tree, query)]
        while stack:
            node, parent_query = stack.pop()
            node_query = node.narrowed(parent_query)
            bounds = node.bounds(node_query).tolist() if node.children else []
            for child, bound in zip(node.children, bounds):
                assert bound >= int((projected[child.keys] @ query.weights).max())
                num_tightened += (
                    bound < projected[child.keys].max(axis=0) @ query.weights
                )
                stack.append((child, node_query))
    assert num_tightened


def test_tokenization_is_independent_of_slice_size(monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 50)
    texts = [*EDGE_CASE_TEXTS[:-1], "A_b-C{d}`É~@[z]09:/"]
    batches = lexical_search.iter_terms(pa.array(texts))
    actual = [
        pair
        for indices, batch in batches
        for pair in zip(indices.tolist(), batch.to_pylist())
    ]
    assert actual == [
        (index, term) for index, text in enumerate(texts) for term in terms(text)
    ]


@pytest.fixture(scope="module")
def docs():
    texts = [prose("north", 10 + 7 * n % 200, n) for n in range(150)] + EDGE_CASE_TEXTS
    rows = list(enumerate(texts + 80 * [texts[3]], start=-5))
    return [*rows, rows[9], (None, texts[20]), (2**63 - 1, texts[20])]


def test_ranking_matches_brute_force_on_edge_case_rows(spark, docs, as_on_a_cluster):
    queries = [(n, prose("north", 12, f"q{n}")) for n in range(8)]
    queries += [
        *enumerate([*EDGE_CASE_TEXTS, docs[3][1], docs[9][1], "unheard of"], 100)
    ]
    queries += [queries[0], (1, "ONE"), (None, docs[20][1])]
    conflicting_names = "rank score length terms counts query computed"
    corpus_df = with_conflicting_columns(
        make_df(spark, docs, DOCUMENTS_SCHEMA).repartition(3), conflicting_names
    )
    results_df = search(
        corpus_df,
        with_conflicting_columns(
            make_df(spark, queries, QUERIES_SCHEMA), f"{conflicting_names} doc_id"
        ),
    )
    assert Counter(collect_rows(results_df)) == reference_bm25_ranking(docs, queries)


def test_ranking_with_batched_queries_and_custom_bm25_params(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_BYTES", 150)
    queries = [(n, prose("north", 15, n)) for n in range(4)]
    results_df = search(
        make_df(spark, docs, DOCUMENTS_SCHEMA),
        make_df(spark, queries, QUERIES_SCHEMA),
        3,
        Bm25Params(12, 100),
    )
    assert Counter(collect_rows(results_df)) == reference_bm25_ranking(
        docs, queries, 3, 12, 100
    )


@pytest.mark.parametrize(
    "corpus, asked",
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a"), (2, None)], [(1, "?")])],
)
def test_no_matches_returns_empty_result_with_expected_columns(spark, corpus, asked):
    results_df = search(
        make_df(spark, corpus, DOCUMENTS_SCHEMA), make_df(spark, asked, QUERIES_SCHEMA)
    )
    assert (
        results_df.columns == ["query_id", "rank", "doc_id", "score"]
        and results_df.isEmpty()
    )
