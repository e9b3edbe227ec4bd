"""Tests for prefix-free parsing and collocations, checked against brute-force phrase counts."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import phrase_counts
from cartcast.llm.collocations import CollocationSettings, find_collocations
from cartcast.llm.prefix_free import build_chunk_dictionary, parse
from tests.builders import make_df, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)


def reference_phrase_counts(texts, max_words=4):
    counts = Counter()
    for text in texts:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                counts.update(
                    tuple(words[n : n + size]) for n in range(len(words) - size + 1)
                )
    return counts


def reference_collocations(docs, limits):
    rows = []
    for lang in {lang or "und" for _, _, lang in docs}:
        texts = [text for _, text, doc_lang in docs if (doc_lang or "und") == lang]
        freq = reference_phrase_counts(texts, limits.max_words)
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            x for x, count in freq.items() if len(x) > 1 and count >= limits.min_count
        }
        subsumed = {
            x[i:j]
            for x in candidates
            for i in range(len(x))
            for j in range(i + 2, len(x) + 1)
            if j - i < len(x)
            and 100 * freq[x] >= limits.absorbed_percent * freq[x[i:j]]
        }
        scored = []
        for x in candidates - subsumed:
            score, k = min(
                (2_000_000 * freq[x] // (freq[x[:k]] + freq[x[k:]]), k)
                for k in range(1, len(x))
            )
            scored.append((-score, -freq[x], b" ".join(x), freq[x[:k]], freq[x[k:]]))
        for rank, (score, count, phrase, *split_counts) in enumerate(sorted(scored), 1):
            if rank <= limits.per_language:
                rows.append(
                    (
                        lang,
                        rank,
                        phrase.decode(),
                        -count,
                        *split_counts,
                        total_words,
                        -score,
                    )
                )
    return sorted(rows)


def split_into_chunks(texts, period, step=2**20):
    batches = parse(pa.array(texts, pa.string()), 3, period, step)
    return [chunk for batch in batches for chunk in zip(*batch)]


def count_owned_phrases(chunks):
    counts = Counter()
    for _, content, overlap in chunks:
        words = re.findall(rb"[^ \n]+[ \n]", content)
        for start in range(len(words) - overlap):
            window = (
                b"".join(words[start : start + 4])
                .split(b"\n")[0]
                .rstrip(b" ")
                .split(b" ")
            )
            counts.update(tuple(window[: size + 1]) for size in range(len(window)))
    return counts


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé  \t.\r\0", max_size=80), max_size=5),
    st.integers(1, 6),
)
def test_each_phrase_is_counted_once_regardless_of_step_size(texts, period):
    chunks = split_into_chunks(texts, period)
    assert count_owned_phrases(chunks) == reference_phrase_counts(texts)
    assert split_into_chunks(texts, period, step=7) == chunks


def test_chunk_size_is_bounded_for_periodic_text():
    chunks = split_into_chunks(EDGE_CASE_TEXTS, 2**40, step=10_000)
    assert max(len(content) for _, content, _ in chunks) < 6_000
    assert count_owned_phrases(chunks) == reference_phrase_counts(EDGE_CASE_TEXTS)


def test_chunk_dictionary_deduplicates_shared_passage_at_any_offset(spark):
    passage = prose("north", 3_000, "shared")
    docs = [(n, f"{prose('north', n, n)} {passage}", "north") for n in range(20)]
    entries = collect_rows(
        build_chunk_dictionary(make_df(spark, docs, DOCUMENTS_SCHEMA), 3),
        "chunk",
        "frequency",
    )
    assert sum(len(chunk) for chunk, _ in entries) < 2 * len(passage.encode())
    assert max(frequency for _, frequency in entries) == 20


@pytest.fixture(scope="module")
def docs():
    rows = [
        (n, prose("north", 300, n % 70), ["a", "b", None, "und"][n % 4])
        for n in range(90)
    ]
    rows += [(None, text, "a") for text in 3 * EDGE_CASE_TEXTS]
    rows += 300 * [(1, "New York City hall; new york.\tÉ é, z é", "b")]
    return rows + 75 * [(2, "York City", "b")] + 76 * [(3, "city hall", "b")]


@pytest.mark.parametrize(
    "limits",
    [CollocationSettings(min_count=3), CollocationSettings(290, 3, 50, 4, period=2)],
)
def test_collocations_match_brute_force(
    spark, docs, limits, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(phrase_counts, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(phrase_counts, "SHARD_BYTES", 30_000)
    corpus_df = with_conflicting_columns(
        make_df(spark, docs, DOCUMENTS_SCHEMA),
        "chunk phrase count rank score frequency",
    )
    actual = sorted(collect_rows(find_collocations(corpus_df.repartition(3), limits)))
    assert actual and actual == reference_collocations(docs, limits)


def test_counts_stay_exact_beyond_double_precision(spark):
    schema = "lang string, chunk binary, overlap int, frequency long"
    dictionary_df = make_df(
        spark, [("a", b"x y\n", 0, 2**60), ("a", b"x\ny\n", 0, 1)], schema
    )
    counts_df = phrase_counts.count_frequent_phrases(dictionary_df, 4, 30)
    expected = {"": 2**61 + 2, "x": 2**60 + 1, "y": 2**60 + 1, "x y": 2**60}
    assert dict(collect_rows(counts_df, "phrase", "count")) == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "said only once", "a")]])
def test_returns_empty_when_no_phrase_is_frequent(spark, rows):
    assert find_collocations(make_df(spark, rows, DOCUMENTS_SCHEMA)).isEmpty()
