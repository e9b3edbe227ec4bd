"""End-to-end corpus query tests, checked against SQL, the tokenizers library or held-out rows."""

import hashlib
import html
import re
import zlib
from array import array

import duckdb
import pyarrow.parquet as pq
import pytest

from cartcast.llm import definitions, queries
from cartcast.llm.tokenization import TokenizerFile
from cartcast.sources.dataset import table_path
from tests.builders import collect_by_key
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def corpus(medium_data):
    return pq.read_table(table_path(medium_data, "documents")).sort_by("doc_id")


@pytest.fixture(scope="module")
def texts(corpus):
    return dict(
        zip(corpus["doc_id"].to_pylist(), corpus["text"].fill_null("").to_pylist())
    )


@pytest.fixture(scope="module")
def labels(medium_data):
    return pq.read_table(table_path(medium_data, "labels")).to_pandas()


@pytest.fixture
def run(spark, medium_data):
    return lambda query: query(spark, medium_data).toArrow()


def evaluate(sql, corpus, **extra_tables):
    with duckdb.connect() as conn:
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.register("documents", corpus).sql(sql).to_arrow_table()


def reference_token_ids(tokenizer_name, texts):
    hf_tokenizer = TokenizerFile.read(tokenizer_name).load()
    encodings = hf_tokenizer.encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_shard_documents(run, texts):
    rows = run(queries.shard_documents).to_pandas().sort_values("doc_id")
    assert list(rows["size"]) == [len(text.encode()) + 8 for text in texts.values()]
    assert list(rows.text_crc32) == [
        zlib.crc32(text.encode()) for text in texts.values()
    ]
    assert set(rows.shard) == set(range(24))
    assert set(rows.grown_shard[rows.grown_shard != rows.shard]) == {24}
    assert all(
        sorted(group.slot) == list(range(len(group)))
        for _, group in rows.groupby("shard")
    )


def test_score_quality(run, texts, labels):
    rows = run(queries.score_quality).to_pandas().sort_values("doc_id")
    assert list(rows.held_out) == list(map(is_held_out, texts))
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.7)).all()
    )
    held_out = rows[rows.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).mean() > 0.9


def test_apply_quality_rules(run, corpus, labels):
    actual = run(queries.apply_quality_rules)
    expected = evaluate(definitions.BASE_STATISTICS_SQL, corpus)
    assert_same_rows(actual.select(expected.column_names), expected)
    rows = actual.to_pandas()
    assert not (rows.kept & rows.base_failed).any()
    held_out = rows[rows.doc_id.map(is_held_out) & ~rows.base_failed].merge(labels)
    assert (held_out.kept == held_out.quality).mean() > 0.9


def test_identify_languages(run, corpus):
    rows = run(queries.identify_languages).to_pandas().merge(corpus.to_pandas())
    assert len(rows) == len(corpus) and rows.score.between(0, 1).all()
    held_out = rows[rows.held_out & (rows.lang_pred != "und")].dropna(subset="lang")
    assert (held_out.lang_pred == held_out.lang).mean() > 0.95


def test_find_near_duplicates(run, corpus):
    expected = evaluate(definitions.NEAR_DUPLICATE_CLUSTERS_SQL, corpus)
    assert_same_rows(run(queries.find_near_duplicates), expected)


def test_token_file_round_trip(spark, medium_data, texts):
    expected, start = {}, 0
    for doc_id, ids in reference_token_ids(queries.BYTE_TOKENIZER, texts).items():
        expected[doc_id] = (start, len(ids) + 1, zlib.crc32(array("I", [*ids, 0])))
        start += len(ids) + 1
    result_df = queries.token_file_round_trip(spark, medium_data)
    assert (
        collect_by_key(result_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_bpe_round_trip(spark, medium_data, texts):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    digests_df = queries.bpe_round_trip(spark, medium_data)
    assert collect_by_key(
        digests_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    ) == {
        doc_id: (len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in reference_token_ids(queries.BYTE_TOKENIZER, texts).items()
    }


def test_pack_documents(run, texts):
    ids_by_doc = {
        doc_id: [*ids, 1]
        for doc_id, ids in reference_token_ids(queries.WORD_TOKENIZER, texts).items()
    }
    chunks = run(queries.pack_documents).to_pandas()
    for chunk in chunks.itertuples():
        ids = ids_by_doc[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            array("I", ids[chunk.start :][: chunk.length])
        )
        assert chunk.doc_tokens == len(ids)
    for group_col, offset_col in ("doc_id", "start"), ("sequence_id", "offset"):
        ordered = chunks.sort_values(offset_col)
        assert (
            ordered.groupby(group_col).length.cumsum()
            == ordered[offset_col] + ordered.length
        ).all()
    sequence_lengths = chunks.groupby("sequence_id").length.sum()
    assert sequence_lengths.sum() == sum(map(len, ids_by_doc.values()))
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.99 * 2048


def test_search_benchmark_items(run, corpus, medium_data):
    items = pq.read_table(table_path(medium_data, "benchmark"))
    expected = evaluate(definitions.BM25_TOP_K_SQL, corpus, benchmark=items)
    assert_same_rows(run(queries.search_benchmark_items), expected)


def test_mine_collocations(run, corpus):
    assert_same_rows(
        run(queries.mine_collocations), evaluate(definitions.COLLOCATIONS_SQL, corpus)
    )


def test_extract_main_texts_returns_article_text(run, medium_data):
    def extract_article_text(page):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in fragments))
        )

    pages = (
        pq.read_table(table_path(medium_data, "pages"))
        .to_pandas()
        .sort_values("page_id")
    )
    actual = run(queries.extract_main_texts).to_pandas().sort_values("page_id")
    assert list(actual.text) == list(map(extract_article_text, pages.html))
    assert list(actual.n_chars) == list(map(len, actual.text)) and list(
        actual.url
    ) == list(pages.url)
