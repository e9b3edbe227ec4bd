"""Tests for the corpus pipeline stages, using synthetic documents with known defects and edge cases."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartcast.llm.queries import SEQUENCE_TOKENS, TABLE_SCHEMAS, read_table
from cartcast.scratch import materialize
from tests.builders import make_arrow_table, collect_rows
from tests.llm.corpus import make_junk_text, prose, with_conflicting_columns

CLEAN_DOCS = [
    (n, prose(lang, 40 + n, n), lang) for n, lang in enumerate(["north", "south"] * 50)
]
CLEAN_DOCS += [
    (100, prose("south", 9_000, 100), None),
    (None, prose("north", 70, 101), "north"),
]
UNKNOWN_LANGUAGE_DOCS = [
    (200, prose("west", 300, 1)),
    (201, None, "north"),
    (202, ""),
    (203, "12 34"),
]
LOW_QUALITY_DOCS = [
    (300 + n, make_junk_text("north", 50, n), "north") for n in range(40)
]
LOW_QUALITY_DOCS += [
    (340, prose("south", 19, 1), "south"),
    (341, prose("south", 30, 2) * 5, "south"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[3],
    (401, *CLEAN_DOCS[4][1:]),
    (402, CLEAN_DOCS[100][1] + " mile", "south"),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(row[0], 1) for row in CLEAN_DOCS[:70]] + [
        (row[0], 0) for row in LOW_QUALITY_DOCS[:30]
    ]
    for name, rows in (
        "documents",
        DUPLICATE_DOCS + LOW_QUALITY_DOCS + UNKNOWN_LANGUAGE_DOCS + CLEAN_DOCS,
    ), ("labels", labels):
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def test_each_filter_drops_expected_rows_and_preserves_columns(spark, data_dir):
    conflicting_names = "score rejected kept n_words whole_row text_key label computed"
    docs_df = original_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents"), conflicting_names
    )
    expected_by_stage = [
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS,
        CLEAN_DOCS + DUPLICATE_DOCS,
        CLEAN_DOCS,
    ]
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes
        assert Counter(collect_rows(docs_df, "doc_id", "text")) == Counter(
            row[:2] for row in expected
        )
        assert set(collect_rows(docs_df)) <= set(collect_rows(original_df))


def test_end_to_end_run_packs_exactly_the_clean_documents(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir).toArrow().to_pylist()
    tokens_by_doc = Counter()
    tokens_by_sequence = Counter()
    for piece in pieces:
        tokens_by_doc[piece["doc_id"]] += piece["length"]
        tokens_by_sequence[piece["sequence_id"]] += piece["length"]
    assert tokens_by_doc == {piece["doc_id"]: piece["doc_tokens"] for piece in pieces}
    assert set(tokens_by_doc) == {row[0] for row in CLEAN_DOCS}
    assert max(tokens_by_sequence.values()) == SEQUENCE_TOKENS


def test_every_stage_handles_empty_input(spark, data_dir):
    empty_df = materialize(read_table(spark, data_dir, "documents").limit(0))
    assert all(
        stage(spark, empty_df, data_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
