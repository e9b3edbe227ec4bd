"""Exact BM25 ranking of all documents for a set of queries, using integer arithmetic.

A single scan reduces each text to its length and its term frequencies for the query terms; other
terms cannot affect a score. Once the corpus statistics are known, each task weights the vectors in
its partition, indexes them in ball trees, and runs every query against those trees. Only each
task's top-k hits are shuffled, so frequent terms and duplicate documents do not cause skew.

A term is a run of ASCII letters, ASCII digits and any non-ASCII characters. Only A to Z are
lower-cased.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import union_all
from cartcast.llm.arrays import (
    SparseRows,
    lengths_to_bounds,
    from_binary,
    segment_ids,
    to_binary,
)
from cartcast.llm.ball_tree import BallTree, TopKCollector, SparseQuery
from cartcast.llm.tasks import (
    SLICE_BYTES,
    Columns,
    compute_histogram,
    batch_rows,
    map_partitions,
    rebatch,
    with_computed_columns,
)
from cartcast.llm.words import translate_texts
from cartcast.operators.skew import top_n_per_key
from cartcast.scratch import materialize

# Size of the query text sent to every task. Larger query sets take one scan per block of this size.
QUERY_BLOCK_BYTES = 4 * 2**20

# Size of the vectors per tree: about half a million term counts, which keeps a tree near 50 MB.
TREE_BYTES = 2 * 2**20

# Maps each byte to its normalized form, or to 0 if it is a term delimiter.
_TERM_TRANSLATION_TABLE = bytes(
    n if n > 0x7F or chr(n).isalnum() else 0 for n in range(256)
).lower()

_HITS_SCHEMA = "query int, query_id long, doc_id long, score long"


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters in fixed point: ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie from 0 to 100 percent"
            )

    @staticmethod
    def term_weights(doc_freqs: np.ndarray, documents: int) -> np.ndarray:
        """Return the inverse document frequency of each term, in thousandths."""
        ratios = (
            (2 * documents + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def impacts(
        self,
        counts: SparseRows,
        doc_lengths: Iterable[int],
        documents: int,
        total_terms: int,
    ) -> SparseRows:
        """Return the saturated term frequencies, in millionths, given the corpus totals."""
        b = self.b_percent
        tf = counts.values.astype(np.int64)
        norms = np.array(
            [100 - b + b * n * documents // total_terms for n in doc_lengths], np.int64
        )
        damping = self.k1_tenths * norms.repeat(np.diff(counts.bounds))
        return counts._replace(
            values=(10**9 * tf // (1000 * tf + damping)).astype(np.int32)
        )


def search(
    docs: DataFrame,
    queries: DataFrame,
    top_k: int = 10,
    bm25: Bm25Params = Bm25Params(),
) -> DataFrame:
    """Return each query's ``top_k`` positive-scoring documents: ``query_id, rank, doc_id, score``.

    ``queries`` has an integer ``query_id`` and a ``text``; repeated query terms count every time.
    Ties are broken by ascending ``doc_id``, nulls last. A null or empty text has no terms, so it
    never matches, as a query or as a document. Very long texts are processed in windows without
    truncation. ``docs`` is not deduplicated. Duplicate queries are answered once, while different
    texts that share an id are answered separately. Other columns are ignored, and empty input
    returns no rows.
    """
    if top_k < 1:
        raise ValueError("A search returns at least one document per query")
    corpus = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    valid_queries = queries.selectExpr("bigint(query_id)", "binary(text)").filter(
        "text IS NOT NULL"
    )
    query_blocks = batch_rows(
        valid_queries.distinct().toLocalIterator(), QUERY_BLOCK_BYTES
    )
    results = [
        _search_block(corpus, ids, texts, top_k, bm25) for ids, texts in query_blocks
    ]
    empty_df = docs.sparkSession.createDataFrame([], f"{_HITS_SCHEMA}, rank int")
    return union_all(results or [empty_df]).select(
        "query_id", "rank", "doc_id", "score"
    )


def iter_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Tokenize ``texts`` and yield bounded batches of terms, with each term's text index."""
    data, text_bounds = translate_texts(texts, _TERM_TRANSLATION_TABLE)
    start = 0
    while start < len(data):
        end = data.find(0, start + SLICE_BYTES) + 1 or len(data)
        window = np.frombuffer(data, np.uint8, end - start, start)
        in_term = window != 0
        starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
        text_indices = segment_ids(np.searchsorted(starts, text_bounds - start))
        yield text_indices, to_binary(window[in_term], lengths_to_bounds(ends - starts))
        start = end


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, SparseRows]:
    """Return each text's length in terms and its term frequencies over ``vocabulary``."""
    lengths = np.zeros(len(texts), np.int64)
    packed_keys = []
    term_bits = len(vocabulary).bit_length()
    for text_indices, terms in iter_terms(texts):
        lengths += np.bincount(text_indices, minlength=len(texts))
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        packed_keys.append(((text_indices << term_bits) + term_ids)[term_ids >= 0])
    return lengths, SparseRows.counting(
        np.concatenate(packed_keys), term_bits, len(texts)
    )


def _search_block(
    docs: DataFrame,
    query_ids: Sequence[int],
    query_texts: Sequence[bytes],
    top_k: int,
    bm25: Bm25Params,
) -> DataFrame:
    query_array = pa.array(query_texts, pa.binary())
    vocabulary = pa.concat_arrays(
        [terms for _, terms in iter_terms(query_array)]
    ).unique()
    vectors = _build_term_vectors(docs, vocabulary)
    num_docs, total_terms = vectors.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()
    doc_freqs = compute_histogram(
        vectors.select("terms"),
        lambda encoded: from_binary(encoded, np.int32)[0],
        len(vocabulary),
    )
    idf = bm25.term_weights(doc_freqs, num_docs)
    _, query_counts = _count_terms(query_array, vocabulary)
    queries = [
        SparseQuery(term_ids, tf * idf[term_ids])
        for term_ids, tf in query_counts.rows()
    ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        collectors = [TopKCollector(top_k) for _ in queries]
        for batch in rebatch(batches, "terms", TREE_BYTES):
            term_ids, bounds = from_binary(batch["terms"], np.int32)
            counts = SparseRows(
                term_ids, from_binary(batch["counts"], np.int32)[0], bounds
            )
            keys = [
                math.inf if key is None else key for key in batch["doc_id"].to_pylist()
            ]
            impacts = bm25.impacts(
                counts, batch["length"].to_pylist(), num_docs, total_terms
            )
            tree = BallTree(impacts, np.array(keys, object))
            for query, collector in zip(queries, collectors):
                tree.search(query, collector)
        hits = [
            (
                query_index,
                query_ids[query_index],
                None if key == math.inf else key,
                score,
            )
            for query_index, collector in enumerate(collectors)
            for key, score in collector.hits
        ]
        if hits:
            yield list(zip(*hits))

    hits = map_partitions(
        vectors.filter("length(terms) > 0"), search_partition, _HITS_SCHEMA
    )
    return top_n_per_key(
        hits, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], top_k, "rank"
    )


def _build_term_vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def vectorize(texts: pa.Array) -> Columns:
        lengths, (*arrays, bounds) = _count_terms(texts, vocabulary)
        return lengths, *(
            to_binary(values.astype(np.int32), bounds) for values in arrays
        )

    vectors = with_computed_columns(
        docs, "text", vectorize, "length long, terms binary, counts binary"
    )
    return materialize(vectors.drop("text"))
