"""Tests for entropy-coded token files. All block corruption is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.errors import InputError
from cartcast.llm.queries import BYTE_TOKENIZER
from cartcast.llm.rans import FrequencyTable
from cartcast.llm.token_files import Block, read_token_files, write_token_files
from cartcast.llm.tokenization import TokenizerFile
from cartcast.sources import files
from tests.builders import make_df, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

ROWS = [
    (None, "no id"),
    (-(2**63), "least"),
    *enumerate(EDGE_CASE_TEXTS),
    *((100 + 7 * n, prose("east", 40, n)) for n in range(60)),
    *[(2**62, "twice")] * 2,
]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.read(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens")
    docs = with_conflicting_columns(
        make_df(spark, ROWS[::-1], DOCUMENTS_SCHEMA), "ids n_tokens part start"
    )
    write_token_files(
        docs.repartition(3), str(path), tokenizer, end_id=0, block_tokens=500
    )
    return path


@pytest.fixture(scope="module")
def expected(tokenizer):
    hf_tokenizer = tokenizer.load()
    rows = []
    start = 0
    for doc_id, text in ROWS:
        ids = [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        rows.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return rows


def in_order(df):
    return sorted(collect_rows(df), key=lambda row: row[1])


@settings(deadline=None, derandomize=True, database=None, max_examples=40)
@given(
    st.lists(st.integers(0, 40), max_size=60),
    st.integers(1, 70),
    st.integers(0, 10**12),
)
def test_rans_round_trip_with_skewed_frequencies(pattern, repeats, unused_symbol_count):
    symbols = np.array(pattern * repeats, np.int64)
    table = FrequencyTable.from_counts(
        np.append(np.bincount(symbols, minlength=41), unused_symbol_count)
    )
    assert (
        table.decode(*table.encode(symbols), len(symbols)).tolist() == symbols.tolist()
    )


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(1).zipf(1.3, 200_000) % 50_000
    counts = np.bincount(symbols)
    states, words = FrequencyTable.from_counts(counts).encode(symbols)
    entropy_bits = -np.log2(counts[symbols] / len(symbols)).sum()
    assert len(states) > 1 and 8 * (states.nbytes + words.nbytes) < 1.03 * entropy_bits


def test_round_trip_matches_reference_tokenizer_in_doc_id_order(
    spark, folder, expected
):
    assert in_order(read_token_files(spark, str(folder))) == expected
    parts = [pq.read_table(file) for file in sorted(folder.glob("blocks/part-*"))]
    blocks = pa.concat_tables(parts).to_pydict()
    assert len(parts) > 1 and len(blocks["block"]) > 10
    assert blocks["first_token"] == [0, *blocks["end_token"][:-1]]


def test_token_range_returns_overlapping_documents(spark, folder, expected):
    token_range = expected[30][1] + 1, expected[34][1]
    assert (
        in_order(read_token_files(spark, str(folder), token_range)) == expected[30:34]
    )


def test_detects_corrupt_block_and_mismatched_frequency_table(spark, folder):
    table = FrequencyTable(
        files.read_json(spark, f"{folder}/manifest.json")["frequencies"]
    )
    encoded = pq.read_table(folder / "blocks")["block"][-2].as_py()
    assert Block.decode(encoded, table).encode(table) == encoded
    for offset in range(0, len(encoded), 7):
        with pytest.raises(InputError, match="checksum"):
            Block.decode(
                encoded[:offset] + bytes([encoded[offset] ^ 4]) + encoded[offset + 1 :],
                table,
            )
    with pytest.raises(InputError):
        Block.decode(encoded, FrequencyTable(np.roll(table.frequencies, 1)))


def test_empty_corpus_round_trips_and_incomplete_output_raises(
    spark, tokenizer, tmp_path
):
    with pytest.raises(InputError, match="no finished token folder"):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), str(tmp_path), tokenizer, end_id=0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
