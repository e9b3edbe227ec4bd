"""Tests for nearest-centroid language identification."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cartcast.errors import InputError
from cartcast.llm import language_id
from cartcast.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    count_ngrams,
    with_language,
)
from tests.builders import collect_by_key, make_df, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    measure_peak_bytes,
    prose,
    with_conflicting_columns,
)

SMALL_SETTINGS = LanguageSettings(max_rows_per_language=50, hash_bits=15)

# One language is written in two scripts.
LANGUAGE_BY_ALPHABET = {"north": "fell", "south": "dale", "east": "dale"}


def make_labelled_docs(spark, start_id, docs_per_script):
    scripts = [*LANGUAGE_BY_ALPHABET] * docs_per_script
    rows = [
        (n, prose(x, 15 + n % 90, n), LANGUAGE_BY_ALPHABET[x])
        for n, x in enumerate(scripts, start_id)
    ]
    edge_cases = [
        (None, "ka", "fell"),
        (-1, None, "fell"),
        (-2, "123", "dale"),
        (-3, "zyx", None),
    ]
    return make_df(
        spark, rows + rows[:2] + edge_cases if start_id == 0 else rows, DOCUMENTS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(
            make_labelled_docs(spark, 0, 40), "place columns values"
        ),
        SMALL_SETTINGS,
    )


def test_predicts_language_of_held_out_texts_in_either_script(spark, model):
    predictions_df = with_language(make_labelled_docs(spark, 1_000, 30), model)
    actual = collect_rows(predictions_df, "lang", "lang_pred", "rejected")
    assert all(
        lang == predicted and not rejected for lang, predicted, rejected in actual
    )
    assert model.languages.count("dale") >= 2


def test_score_is_max_cosine_similarity(model):
    texts = pa.array([prose("north", 50, 1), prose("west", 50, 2)])
    _, scores, _ = model.predict(texts)
    for score, (columns, counts) in zip(
        scores, count_ngrams(texts, SMALL_SETTINGS).rows()
    ):
        vector = np.zeros(len(model.idf))
        vector[columns] = np.sqrt(counts) * model.idf[columns]
        cosines = [
            vector @ x / math.hypot(*vector) / math.hypot(*x) for x in model.centroids.T
        ]
        assert score == pytest.approx(max(cosines), rel=1e-4)


def test_ngrams_are_counted_over_lowercased_words():
    normalized = " ab ab çé "
    expected = Counter(
        normalized[n : n + k]
        for k in range(1, 5)
        for n in range(len(normalized) - k + 1)
    )
    (_, no_letter_counts), (_, counts) = count_ngrams(
        pa.array(["4 + 2", "Ab, 12 AB\nÇé!"]), SMALL_SETTINGS
    ).rows()
    assert (len(no_letter_counts), sorted(counts)) == (0, sorted(expected.values()))


def test_rejects_unknown_language_and_texts_without_letters(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        prose("west", 200, 1),
        prose("north", 50, 2) + prose("east", 5_000, 3),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "lang_pred score rejected computed"
    )
    actual = collect_by_key(
        with_language(docs_df, model), "doc_id", "lang_pred", "score", "rejected"
    )
    for n, text in enumerate(texts):
        if any(map(str.isalpha, text or "")):
            assert (
                actual[n][0] in LANGUAGE_BY_ALPHABET.values() and 0 <= actual[n][1] <= 1
            )
        else:
            assert actual[n] == ("und", 0, True)
    unknown_result = actual[len(texts) - 2]
    mixed_result = actual[len(texts) - 1]
    assert unknown_result[2] and mixed_result[::2] == ("dale", False)


def test_model_is_independent_of_partitioning(spark, model):
    refitted = fit_language_model(
        make_labelled_docs(spark, 0, 40).repartition(7), SMALL_SETTINGS
    )
    assert refitted.languages == model.languages and np.array_equal(
        refitted.centroids, model.centroids
    )


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = fit_language_model(documents(spark, []), SMALL_SETTINGS)
    predictions_df = with_language(documents(spark, ["word", "12"]), empty_model)
    actual = collect_by_key(predictions_df, "text", "lang_pred", "rejected")
    assert actual == {"word": ("und", False), "12": ("und", True)}
    assert with_language(documents(spark, []), empty_model).isEmpty()


def test_model_too_large_to_broadcast_raises(spark):
    with pytest.raises(InputError, match="too many"):
        fit_language_model(
            make_labelled_docs(spark, 0, 1), replace(SMALL_SETTINGS, hash_bits=26)
        )


def test_idf_and_single_centroid_match_reference(spark):
    texts = [prose("north", 20 + n, n) for n in range(15)]
    settings = replace(SMALL_SETTINGS, centroids_per_language=1)
    rows = [(n, text, "fell") for n, text in enumerate(texts)]
    model = fit_language_model(make_df(spark, rows, DOCUMENTS_SCHEMA), settings)
    ngram_counts = [
        dict(zip(*row)) for row in count_ngrams(pa.array(texts), settings).rows()
    ]
    doc_freq = Counter(ngram for counts in ngram_counts for ngram in counts)
    vector_sum = Counter()
    idf = [1 + math.log(16 / (1 + doc_freq[ngram])) for ngram in range(len(model.idf))]
    for counts in ngram_counts:
        vector = {
            ngram: math.sqrt(count) * idf[ngram] for ngram, count in counts.items()
        }
        vector_sum.update(
            {ngram: x / math.hypot(*vector.values()) for ngram, x in vector.items()}
        )
    centroid = np.array([vector_sum[ngram] for ngram in range(len(idf))]) / math.hypot(
        *vector_sum.values()
    )
    assert np.allclose(model.idf, idf) and np.allclose(
        model.centroids[:, 0], centroid, atol=1e-6
    )


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    texts = pa.array(
        [*EDGE_CASE_TEXTS[:-1], prose("east", 300, 1), "日本語" * 99, "1 " * 99 + "é"]
    )
    expected = count_ngrams(texts, SMALL_SETTINGS)
    monkeypatch.setattr(language_id, "PIECE_BYTES", 50)
    assert all(map(np.array_equal, count_ngrams(texts, SMALL_SETTINGS), expected))


def test_peak_memory_is_bounded_for_50_mb_text(model):
    texts = pa.array([prose("east", 10_000, 1) * 480])
    assert (
        texts.nbytes > 50e6 and measure_peak_bytes(lambda: model.predict(texts)) < 60e6
    )
