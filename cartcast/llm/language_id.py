"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. The vectors of
each language are clustered so that different scripts and registers get their own centroids. A text
is rejected if its similarity to every centroid is too low for its length.
"""

import codecs
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.errors import InputError
from cartcast.functions.columns import typed_literal
from cartcast.llm import arrays
from cartcast.llm.arrays import SparseRows
from cartcast.llm.labelled import MAX_SAMPLE_ROWS
from cartcast.llm.tasks import (
    Columns,
    compute_histogram,
    map_groups,
    with_computed_columns,
)
from cartcast.operators.skew import repartition_for_fanout, top_n_per_key

UNDETERMINED_LANGUAGE = "und"

# The centroids are broadcast. With the default settings this allows 256 languages.
MAX_MODEL_BYTES = 512 * 2**20

# Each character produces several n-grams, so slices are smaller than usual.
_SLICE_BYTES = 2**17

# Longer texts are processed in chunks of about this size, split at whitespace where possible.
PIECE_BYTES = 2**19

_KMEANS_ITERATIONS = 8
_MIN_CLUSTER_ROWS = 10
_HASH_MULTIPLIER = np.uint32(arrays.GOLDEN_RATIO_64 >> 32)
_MARK, _LETTER = 1, 2


@dataclass(frozen=True)
class LanguageSettings:
    """Training and rejection settings for the language model.

    Document frequencies are computed over all labelled documents; centroids are fitted on at most
    ``max_rows_per_language`` per language. A text is rejected if its cosine similarity is below
    ``tolerance`` times the expected squared similarity for its language and length. Squaring lowers
    the threshold for short texts, whose similarities vary the most.
    """

    max_rows_per_language: int = 1000
    centroids_per_language: int = 4
    longest_ngram: int = 4
    hash_bits: int = 17
    tolerance: float = 0.4


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted model. ``centroids`` has one column per entry of ``languages`` and ``half_sizes``.

    A text with ``n`` distinct n-grams has an expected squared similarity of ``n / (n + half_size)``.
    """

    settings: LanguageSettings
    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    half_sizes: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's language, cosine similarity to the nearest centroid, and rejection flag."""
        vectors = _tf_idf(texts, self.idf, self.settings)
        n_ngrams = np.diff(vectors.bounds)
        if not self.languages:
            return (
                [UNDETERMINED_LANGUAGE] * len(texts),
                np.zeros(len(texts)),
                n_ngrams == 0,
            )
        similarities = _cosine_similarities(vectors, self.centroids)
        nearest = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1).astype(float)
        expected_squared_scores = n_ngrams / (n_ngrams + self.half_sizes[nearest])
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        return (
            labels.take(np.where(n_ngrams > 0, nearest, len(self.languages))),
            scores,
            scores <= self.settings.tolerance * expected_squared_scores,
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on the ``text`` of documents with a non-null ``lang``.

    Each language is sampled by smallest id hash, with one text per id, so the sample is independent
    of partitioning. Null ids are not sampled, and texts with no letters are not clustered.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    n_features = 2**settings.hash_bits
    max_languages = min(
        MAX_MODEL_BYTES // (4 * n_features * settings.centroids_per_language),
        MAX_SAMPLE_ROWS // settings.max_rows_per_language,
    )
    count_exprs = F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")
    language_counts = (
        labelled.groupBy("lang")
        .agg(*count_exprs)
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(language_counts) > max_languages:
        raise InputError(
            f"More than {max_languages} languages are too many for these settings"
        )
    n_rows = sum(x.rows for x in language_counts)
    id_counts = {x.lang: x.ids for x in language_counts}

    doc_frequencies = compute_histogram(
        labelled.select("text"),
        lambda texts: count_ngrams(texts, settings).columns,
        n_features,
    )
    idf = (1 + np.log((1 + n_rows) / (1 + doc_frequencies))).astype(np.float32)
    schema = "lang string, half_size double, centroid binary"
    vectors = _vectorize(
        _sample_per_language(labelled, id_counts, settings.max_rows_per_language),
        idf,
        settings,
    )
    clusters = map_groups(
        vectors, "lang", partial(_fit_spherical_kmeans, settings), schema
    )
    centroid_table = clusters.toArrow().sort_by("lang")
    centroids = arrays.from_binary(
        centroid_table["centroid"].combine_chunks(), np.float32
    )[0]
    return LanguageModel(
        settings,
        idf,
        centroids.reshape(-1, n_features).T.copy(),
        tuple(centroid_table["lang"].to_pylist()),
        centroid_table["half_size"].to_numpy(),
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the language nearest to the full text), ``score`` (its cosine similarity)
    and ``rejected`` (whether the score is too low for the prediction to be reliable).

    Null texts and texts with no letters get ``und``, score 0 and are rejected. A model with no
    languages predicts ``und`` for every text but rejects only those. Ties are broken by language name.
    Predictions depend only on the text, so duplicate rows get the same result. Very long texts are
    processed in chunks without truncation. Existing columns with the output names are replaced, and
    empty input produces empty output. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(
        docs, "text", lambda x: broadcast_model.value.predict(x), schema, _SLICE_BYTES
    )


def count_ngrams(texts: pa.Array, settings: LanguageSettings) -> SparseRows:
    """Count each text's hashed character n-grams, with words lowercased and padded by single spaces."""
    raw_texts = list(arrays.split(*arrays.from_binary(texts)))
    if max(map(len, raw_texts)) <= PIECE_BYTES:
        return _count_hashed_ngrams(*_normalise_code_points(raw_texts), settings)
    dense_counts = (_count_ngrams_in_chunks(text, settings) for text in raw_texts)
    columns, counts = zip(
        *((np.flatnonzero(row), row[row > 0]) for row in dense_counts)
    )
    bounds = arrays.lengths_to_bounds(np.array(list(map(len, columns))))
    return SparseRows(np.concatenate(columns), np.concatenate(counts), bounds)


def _count_ngrams_in_chunks(text: np.ndarray, settings: LanguageSettings) -> np.ndarray:
    """Count n-grams over overlapping chunks, subtracting each overlap to avoid double counting."""
    totals = np.zeros(2**settings.hash_bits, np.int64)
    has_letter = False

    def update_counts(characters: np.ndarray, sign: int) -> None:
        columns, counts, _ = _count_hashed_ngrams(
            characters, np.array([0, len(characters)]), settings
        )
        totals[columns] += sign * counts

    update_counts(overlap := np.array([ord(" ")], np.uint32), 1)
    for chunk in _pieces(text):
        code_points = np.frombuffer(chunk.lower().encode("utf-32-le"), "<u4")
        char_classes = _build_character_class_table().take(code_points)
        has_letter |= bool((char_classes == _LETTER).any())
        in_word = np.append(overlap[-1] != ord(" "), char_classes > 0)
        normalised = np.maximum(code_points * in_word[1:], ord(" "))[
            in_word[1:] | in_word[:-1]
        ]
        update_counts(overlap, -1)
        update_counts(characters := np.concatenate([overlap, normalised]), 1)
        overlap = characters[-settings.longest_ngram :]
    return totals * has_letter


def _pieces(text: np.ndarray) -> Iterator[str]:
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    start = 0
    while start < len(text):
        chunk = text[start : start + PIECE_BYTES].tobytes()
        size = max(chunk.rfind(b" "), chunk.rfind(b"\n")) + 1 or len(chunk)
        yield decoder.decode(chunk[:size])
        start += size
    yield " "


def _count_hashed_ngrams(
    characters: np.ndarray, bounds: np.ndarray, settings: LanguageSettings
) -> SparseRows:
    n_texts = len(bounds) - 1
    row_keys = arrays.row_keys(bounds, settings.hash_bits)
    keys = []
    hashes = np.zeros_like(characters)
    for offset in range(settings.longest_ngram):
        hashes = (
            (hashes ^ hashes >> 15) + np.roll(characters, -offset)
        ) * _HASH_MULTIPLIER
        keys.append(row_keys | hashes >> (32 - settings.hash_bits))
        cross_boundary_starts = (bounds[1:, None] - np.arange(1, offset + 1)).ravel()
        keys[-1][cross_boundary_starts[cross_boundary_starts >= 0]] = (
            n_texts << settings.hash_bits
        )
    return SparseRows.counting(np.concatenate(keys), settings.hash_bits, n_texts)


def _normalise_code_points(
    raw_texts: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and their bounds, collapsing everything except letters and marks
    to single spaces. Texts with no letters produce no code points."""
    padded = [
        f" {text.tobytes().decode(errors='replace').lower()} " for text in raw_texts
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    bounds = arrays.lengths_to_bounds(np.array([len(text) for text in padded]))
    char_classes = _build_character_class_table().take(code_points)
    in_word = char_classes > 0
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[bounds[:-1]] = True
    keep_mask &= (np.maximum.reduceat(char_classes, bounds[:-1]) == _LETTER).repeat(
        np.diff(bounds)
    )
    lengths = arrays.segment_sums(keep_mask, bounds, np.int32)
    return np.maximum(code_points * in_word, ord(" "))[
        keep_mask
    ], arrays.lengths_to_bounds(lengths)


@cache
def _build_character_class_table() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.zeros(len(code_points), np.uint8)
    for char_class, pattern in ((_MARK, r"\p{M}+"), (_LETTER, r"\p{L}+")):
        for match in regex.finditer(pattern, all_chars):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _tf_idf(texts: pa.Array, idf: np.ndarray, settings: LanguageSettings) -> SparseRows:
    counts = count_ngrams(texts, settings)
    return counts.normalised(
        np.sqrt(counts.values, dtype=np.float32) * idf.take(counts.columns)
    )


def _cosine_similarities(vectors: SparseRows, centroids: np.ndarray) -> np.ndarray:
    dot_products = (
        values @ centroids.take(columns, axis=0) for columns, values in vectors.rows()
    )
    return np.array(list(dot_products))


def _sample_per_language(
    labelled: DataFrame, id_counts: dict[str, int], size: int
) -> DataFrame:
    """Return the ``size`` texts per language with the smallest id hashes, with their rank in ``place``.

    Ids are prefiltered by hash before ranking, so a high-volume language does not cause task skew.
    """
    keys = ["lang", "doc_id"]
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    expected_rank = (
        hash_fraction * typed_literal(id_counts, "map<string, bigint>")[F.col("lang")]
    )
    candidate_ids = (
        labelled.select(keys)
        .dropna()
        .filter(expected_rank <= 2 * size + 100)
        .distinct()
    )
    sampled_ids = top_n_per_key(
        candidate_ids, ["lang"], [F.xxhash64("doc_id")], size, "place"
    )
    texts = repartition_for_fanout(
        labelled.join(F.broadcast(sampled_ids), keys), "doc_id"
    )
    return texts.groupBy(*keys, "place").agg(F.min("text").alias("text"))


def _vectorize(
    sample: DataFrame, idf: np.ndarray, settings: LanguageSettings
) -> DataFrame:
    broadcast_idf = sample.sparkSession.sparkContext.broadcast(idf)

    def vectorize_batch(texts: pa.Array) -> Columns:
        columns, values, bounds = _tf_idf(texts, broadcast_idf.value, settings)
        return arrays.to_binary(columns.astype(np.int32), bounds), arrays.to_binary(
            values, bounds
        )

    schema = "columns binary, values binary"
    vectors = with_computed_columns(
        sample, "text", vectorize_batch, schema, _SLICE_BYTES
    )
    return vectors.filter(F.length("columns") > 0).select(
        "lang", "place", "columns", "values"
    )


def _fit_spherical_kmeans(settings: LanguageSettings, language: pa.Table) -> Columns:
    """Run spherical k-means on one language's vectors, dropping clusters too small to be reliable."""
    language = language.sort_by("place")
    columns, bounds = arrays.from_binary(language["columns"].combine_chunks(), np.int32)
    values, _ = arrays.from_binary(language["values"].combine_chunks(), np.float32)
    vectors = SparseRows(columns, values, bounds)
    n_ngrams = np.diff(bounds)

    def compute_centroids(cluster_masks: list[np.ndarray]) -> np.ndarray:
        weights = (values * mask.repeat(n_ngrams) for mask in cluster_masks)
        totals = np.column_stack(
            [np.bincount(columns, x, 2**settings.hash_bits) for x in weights]
        )
        return (totals / np.linalg.norm(totals, axis=0)).astype(np.float32)

    # Seed each additional cluster with a long text far from the existing seeds. Skip the farthest
    # texts, which tend to be noise.
    long_rows = np.flatnonzero(n_ngrams >= np.median(n_ngrams))
    seeds = [np.arange(len(n_ngrams)) == long_rows[0]]
    while len(seeds) < settings.centroids_per_language:
        farthest_first = np.argsort(
            _cosine_similarities(vectors, compute_centroids(seeds)).max(axis=1)[
                long_rows
            ],
            kind="stable",
        )
        seeds.append(
            np.arange(len(n_ngrams)) == long_rows[farthest_first[len(long_rows) // 10]]
        )

    centroids = compute_centroids(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=1)
        cluster_sizes = np.bincount(assignments)
        valid_clusters = np.union1d(
            np.flatnonzero(cluster_sizes >= _MIN_CLUSTER_ROWS), [cluster_sizes.argmax()]
        )
        centroids = compute_centroids(
            [assignments == cluster for cluster in valid_clusters]
        )

    similarities = _cosine_similarities(vectors, centroids).max(axis=1)
    half_size = max(float(np.median(n_ngrams * (1 / similarities**2 - 1))), 1.0)
    n_centroids = centroids.shape[1]
    labels = [language["lang"][0].as_py()] * n_centroids
    return (
        labels,
        [half_size] * n_centroids,
        [centroid.tobytes() for centroid in centroids.T],
    )
