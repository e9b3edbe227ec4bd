"""Tests for document fingerprints based on locally consistent parsing."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import fingerprints
from cartcast.llm.arrays import from_binary
from cartcast.llm.fingerprints import (
    compute_fingerprints,
    fingerprint_similarity,
    parse,
    phrase_spans,
    with_fingerprint,
)
from tests.builders import collect_by_key, make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    measure_peak_bytes,
    prose,
    with_conflicting_columns,
)


def parse_levels(text):
    return list(parse(*from_binary(pa.array([text]))))


def reference_phrase_starts(symbols):
    runs = [
        next(run)
        for _, run in itertools.groupby(enumerate(symbols), key=lambda x: x[1])
    ]
    colours = [symbol for _, symbol in runs]
    for _ in range(4):
        next_colours = [colours[0] & 1]
        for previous, current in itertools.pairwise(colours):
            diff_bit = next(bit for bit in range(64) if (previous ^ current) >> bit & 1)
            next_colours.append(2 * diff_bit + (current >> diff_bit & 1))
        colours = next_colours
    interior = range(1, len(runs) - 1)
    return [
        0,
        *(runs[n][0] for n in interior if colours[n - 1] < colours[n] > colours[n + 1]),
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(st.text("ab é\n", min_size=1, max_size=300))
def test_each_level_matches_reference_deterministic_coin_tossing(text):
    symbols = list(text.encode())
    starts = range(len(symbols))
    for level in parse_levels(text):
        assert level.starts.tolist() == [
            starts[n] for n in reference_phrase_starts(symbols)
        ]
        assert level.ends.tolist() == [*level.starts[1:], len(text.encode())]
        symbols, starts = level.names.tolist(), level.starts
    assert len(symbols) == 1


@pytest.mark.parametrize("offset", [1, 2, 3, 50, 1_001])
def test_interior_phrase_hashes_are_shift_invariant(offset):
    passage = prose("south", 2_000, 1)
    prefix = prose("south", 400, 2)[:offset]
    embedded_levels = parse_levels(prefix + passage + prose("south", 100, 3))
    for standalone, embedded in zip(parse_levels(passage)[:5], embedded_levels):
        margin = 12 * 3 ** (standalone.level - 1)
        is_interior = (standalone.starts > margin) & (
            standalone.ends < len(passage) - margin
        )
        expected = set(
            zip(standalone.starts[is_interior] + offset, standalone.names[is_interior])
        )
        assert expected and expected <= set(zip(embedded.starts, embedded.names))


def test_similarity_approximates_jaccard_of_phrase_hashes(spark):
    base = prose("north", 1_200, 1)
    other = prose("east", 1_200, 2)
    texts = [
        base[: len(base) * quarters // 4] + other[len(other) * quarters // 4 :]
        for quarters in range(5)
    ]
    hash_sets = [
        set(np.concatenate([level.names for level in parse_levels(x)[1:]]))
        for x in texts
    ]
    signatures = compute_fingerprints(pa.array(texts))
    pairs_df = make_df(
        spark,
        [(signature, signatures[-1]) for signature in [*signatures, None]],
        "own string, base string",
    )
    *estimates, null_estimate = (
        value
        for (value,) in collect_rows(
            pairs_df.select(fingerprint_similarity("own", "base"))
        )
    )
    exact = [
        len(hashes & hash_sets[-1]) / len(hashes | hash_sets[-1])
        for hashes in hash_sets
    ]
    assert estimates == pytest.approx(exact, abs=0.15) and estimates == sorted(
        estimates
    )
    assert (estimates[-1], null_estimate) == (1, None)


def test_only_equal_texts_have_equal_fingerprints(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + "!"]
    docs_df = with_conflicting_columns(documents(spark, texts), "fingerprint computed")
    actual = collect_by_key(
        with_fingerprint(docs_df).filter("computed = 'mine'"), "doc_id", "fingerprint"
    )
    assert actual == {
        n: compute_fingerprints(pa.array([text or ""]))[0]
        for n, text in enumerate(texts)
    }
    assert len(set(actual.values())) == len({text or "" for text in texts})
    assert max(map(len, actual.values())) < 600
    assert with_fingerprint(documents(spark, [])).isEmpty()


def test_spans_with_matching_hashes_locate_shared_passage(spark):
    passage = prose("east", 200, 1)
    texts = [passage + prose("north", 90, 2), None, prose("south", 70, 3) + passage]
    phrases_by_doc = [{}, {}, {}]
    for doc_id, _, phrase_hash, start, end in collect_rows(
        phrase_spans(documents(spark, texts))
    ):
        phrases_by_doc[doc_id][phrase_hash] = texts[doc_id].encode()[start:end]
    shared_hashes = phrases_by_doc[0].keys() & phrases_by_doc[2].keys()
    assert len(shared_hashes) > 10 and not phrases_by_doc[1]
    assert all(
        phrases_by_doc[0][h] == phrases_by_doc[2][h] in passage.encode()
        for h in shared_hashes
    )


@pytest.mark.parametrize("window", [1, 7, 500])
def test_fingerprints_are_independent_of_window_size(monkeypatch, window):
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS[:-2],
            prose("east", 150, 1),
            "ab" * 99 + "c" * 99 + "abc" * 99,
        ]
    )
    expected = compute_fingerprints(texts)
    monkeypatch.setattr(fingerprints, "WINDOW", window)
    assert compute_fingerprints(texts) == expected


def test_peak_memory_is_bounded_for_50_mb_text():
    texts = pa.array([prose("east", 10_000, 1) * 480])
    assert (
        texts.nbytes > 50e6
        and measure_peak_bytes(lambda: compute_fingerprints(texts)) < 100e6
    )
