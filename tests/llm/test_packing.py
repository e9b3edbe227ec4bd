"""Tests for sequence packing with cutting-stock patterns."""

import math
import random
from array import array
from collections import Counter, defaultdict

import pytest

from cartcast.errors import InputError
from cartcast.llm.cutting_stock import solve_cutting_stock
from cartcast.llm.packing import assemble_sequences, split_into_pieces, pack
from tests.builders import make_df, collect_rows
from tests.llm.corpus import with_conflicting_columns

CAPACITY, PADDING = 64, 2**32 - 1


def make_tokenized_docs(spark, lengths):
    """Build documents with consecutive token IDs starting at the doc_id (0 if null)."""
    rows = [
        (n, size, array("I", range(n or 0, (n or 0) + size)).tobytes())
        for n, size in lengths
    ]
    return make_df(spark, rows, "doc_id long, n_tokens long, ids binary")


def count_bins_used(demand, capacity, *pivots_per_size):
    plan = solve_cutting_stock(demand, capacity, *pivots_per_size)
    packed_counts = Counter()
    for pattern, num_bins in plan.patterns.items():
        assert sum(pattern) <= capacity
        for size in pattern:
            packed_counts[size] += num_bins
    assert packed_counts == demand
    return sum(plan.patterns.values())


def fewest_bins(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    size, *remaining = sizes
    candidate_loads = {
        (*loads[:n], load + size, *loads[n + 1 :]) for n, load in enumerate((*loads, 0))
    }
    return min(
        fewest_bins(remaining, capacity, x)
        for x in candidate_loads
        if max(x) <= capacity
    )


def test_solver_is_optimal_on_first_fit_decreasing_worst_case():
    scale = 10**11
    demand = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert count_bins_used(demand, 100) == 9 * scale


@pytest.mark.parametrize("seed", range(10))
def test_small_plans_are_within_one_bin_of_brute_force(seed):
    sizes = random.Random(seed).choices(range(3, 21), k=9)
    assert count_bins_used(Counter(sizes), 20) <= fewest_bins(sizes, 20) + 1
    for pivots in 0, 0.3, math.inf:
        assert solve_cutting_stock(
            Counter(sizes), 20, pivots
        ).fewest_bins <= fewest_bins(sizes, 20)


def test_exhausted_pivot_budget_returns_feasible_plan_and_logs_optimality_gap(
    spark, caplog
):
    demand = {40: 50, 24: 50}
    assert count_bins_used(demand, CAPACITY, 0) == 75
    assert solve_cutting_stock(demand, CAPACITY, math.inf) == (
        {(40, 24): 50},
        50,
        False,
    )
    pieces_df = split_into_pieces(
        make_tokenized_docs(spark, enumerate(Counter(demand).elements())), CAPACITY
    )
    assert pack(pieces_df, CAPACITY, pivots_per_class=0).count() == 100
    assert "Planned 75 sequences; at least 50 are needed" in caplog.messages


def test_exact_lengths_need_fewer_sequences_than_rounded_lengths(spark):
    sizes = [size for short in range(701, 1_001, 10) for size in (short, 2_048 - short)]
    pieces_df = split_into_pieces(make_tokenized_docs(spark, enumerate(sizes)), 2_048)
    exact, rounded = (
        set(collect_rows(pack(pieces_df, 2_048, n), "sequence_id"))
        for n in (2_048, 256)
    )
    assert len(exact) == 30 < len(rounded)


def test_wide_length_distribution_packs_near_lower_bound():
    demand = {size: 1 + 10**6 // (size + 20) ** 2 for size in range(1, 129)}
    lower_bound = math.ceil(sum(size * count for size, count in demand.items()) / 128)
    assert count_bins_used(demand, 128) <= lower_bound * 1.001 + 1


@pytest.mark.parametrize("length_classes", [64, 24])
def test_every_token_is_packed_exactly_once_including_edge_case_rows(
    spark, length_classes
):
    rng = random.Random(1)
    lengths = [(1_000 * n, 1 + int(rng.expovariate(1 / 30))) for n in range(1, 300)]
    lengths += [
        (None, 9),
        (1, 0),
        (2, CAPACITY),
        (3, 40 * CAPACITY + 1),
        *[(4, 21)] * 150,
    ]
    pieces_df = split_into_pieces(
        with_conflicting_columns(make_tokenized_docs(spark, lengths), "start length"),
        CAPACITY,
    )
    conflicting_df = with_conflicting_columns(
        pieces_df, "rank size size_class places offset sequence_id n piece"
    )
    packed_df = pack(conflicting_df, CAPACITY, length_classes)
    sequences = sorted(collect_rows(assemble_sequences(packed_df, CAPACITY, PADDING)))
    assert [row[0] for row in sequences] == list(range(len(sequences)))
    assert sum(size for _, size in lengths) > 0.93 * CAPACITY * len(sequences)

    tokens_by_doc = defaultdict(list)
    for _, n_tokens, pieces, id_bytes in sequences:
        ids, offset = list(array("I", id_bytes)), 0
        for piece in pieces:
            assert (piece["offset"], ids[offset]) == (
                offset,
                (piece["doc_id"] or 0) + piece["start"],
            )
            tokens_by_doc[piece["doc_id"]] += ids[offset : offset + piece["length"]]
            offset += piece["length"]
        assert offset == n_tokens <= CAPACITY and set(ids[offset:]) <= {PADDING}
    for (doc_id, size), copies in Counter(lengths).items():
        expected_ids = range(doc_id or 0, (doc_id or 0) + size)
        assert Counter(tokens_by_doc[doc_id]) == dict.fromkeys(expected_ids, copies)

    placement_cols = ("doc_id", "start", "sequence_id", "offset", "rank")
    repacked_df = pack(conflicting_df.repartition(5), CAPACITY, length_classes)
    assert Counter(collect_rows(repacked_df, *placement_cols)) == Counter(
        collect_rows(packed_df, *placement_cols)
    )


@pytest.mark.parametrize("length, padded", [(16, 16), (17, CAPACITY)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, length, padded):
    packed_df = pack(
        split_into_pieces(make_tokenized_docs(spark, [(1, length)]), CAPACITY), CAPACITY
    )
    ((ids,),) = collect_rows(assemble_sequences(packed_df, CAPACITY, PADDING), "ids")
    assert len(ids) == 4 * padded


def test_empty_input_returns_empty_and_oversized_piece_raises(spark):
    assert pack(
        split_into_pieces(make_tokenized_docs(spark, []), CAPACITY), CAPACITY
    ).isEmpty()
    with pytest.raises(InputError, match="longer than 8"):
        pack(split_into_pieces(make_tokenized_docs(spark, [(1, 9)]), CAPACITY), 8)
