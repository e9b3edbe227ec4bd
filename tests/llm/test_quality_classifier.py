"""Tests for the quality classifier: logistic regression on hashed n-grams, trained with FTRL."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cartcast.llm import quality_classifier
from cartcast.llm.labelled import sample_labelled_docs
from cartcast.llm.quality_classifier import (
    FtrlSettings,
    fit_quality_model,
    ngram_features,
    with_quality_score,
)
from tests.builders import collect_by_key, make_df, logistic, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_junk_text,
    prose,
    with_conflicting_columns,
)

SMALL_SETTINGS = FtrlSettings(hash_bits=14)
LABELS_SCHEMA = "doc_id long, quality int"


def make_mixed_quality_docs(lang, base_seed):
    """Return 80 texts, where every third one is junk."""
    return [
        (prose if n % 3 else make_junk_text)(lang, 30 + n, base_seed + n)
        for n in range(80)
    ]


def fit(spark, docs, settings=SMALL_SETTINGS):
    labels = make_df(spark, [(n, int(n % 3 > 0)) for n in range(80)], LABELS_SCHEMA)
    return fit_quality_model(docs, labels, "quality", settings)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, documents(spark, make_mixed_quality_docs("north", 0)))


@pytest.mark.parametrize("lang", ["north", "south"])
def test_classifies_held_out_texts_even_with_unseen_vocabulary(spark, model, lang):
    held_out_df = documents(spark, make_mixed_quality_docs(lang, 500))
    scores = collect_by_key(with_quality_score(held_out_df, model), "doc_id", "score")
    assert all((score >= 0.7) == (doc_id % 3 > 0) for doc_id, score in scores.items())


def test_features_match_reference_word_and_shape_ngram_counts():
    def reference_ngram_counts(text):
        words = text.split()
        case_masks = (
            re.sub("[a-z]", "a", re.sub("[A-Z]", "A", f"{word} ")) for word in words
        )
        prev_words = [None, *words]
        shapes = [
            (word == prev, x[:2], x[-2])
            for word, prev, x in zip(words, prev_words, case_masks)
        ]
        counts = Counter()
        for tokens in words, shapes:
            counts.update([*tokens, *tokens[:1], *zip(tokens, tokens[1:])])
        return sorted(counts.values())

    texts = [
        "Red fish, red fish fish OK! a a ",
        "",
        prose("south", 60, 1).replace("\n", " ") + " ",
    ]
    features = ngram_features(pa.array(texts), FtrlSettings(hash_bits=22))
    for counts, (_, values) in zip(map(reference_ngram_counts, texts), features.rows()):
        assert sorted(values**2) == pytest.approx(
            [count / sum(counts) for count in counts], 1e-5
        )


def test_training_round_averages_updates_across_lanes(spark):
    def compute_update(rows):
        lanes_df = make_df(
            spark, rows, "doc_id long, text string, label double, lane int"
        )
        return quality_classifier._compute_mean_update(
            lanes_df, np.zeros((2, 2**SMALL_SETTINGS.hash_bits + 1)), SMALL_SETTINGS
        )

    rows = [
        (n, text, float(n % 3 > 0), n % 2)
        for n, text in enumerate(make_mixed_quality_docs("north", 0))
    ]
    lane_updates = [compute_update(rows[lane::2]) for lane in range(2)]
    assert (
        np.allclose(compute_update(rows), np.mean(lane_updates, axis=0), atol=1e-6)
        and lane_updates[0].any()
    )


def test_weights_match_reference_ftrl_update_rule(spark):
    text = "red fish blue fish"
    settings = replace(SMALL_SETTINGS, rounds=2)
    labels = make_df(spark, [(0, 1)], LABELS_SCHEMA)
    fitted = fit_quality_model(documents(spark, [text]), labels, "quality", settings)

    (row,) = ngram_features(pa.array([text]), settings).rows()
    features = dict(zip(*(part.tolist() for part in row))) | {
        2**settings.hash_bits: 1.0
    }
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        denominator = (settings.beta + math.sqrt(n[i])) / settings.alpha + settings.l2
        return (
            0
            if abs(z[i]) <= settings.l1
            else (math.copysign(settings.l1, z[i]) - z[i]) / denominator
        )

    for _ in range(settings.rounds * settings.passes_per_round):
        error = logistic(sum(weight(i) * x for i, x in features.items())) - 1
        for i, x in features.items():
            sigma = (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / settings.alpha
            z[i] += error * x - sigma * weight(i)
            n[i] += (error * x) ** 2
    nonzero_weights = {i: fitted.weights[i] for i in np.flatnonzero(fitted.weights)}
    assert nonzero_weights == pytest.approx({i: weight(i) for i in features}, rel=1e-5)


def test_distributed_fit_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "_LANE_BYTES", 10_000)
    docs = documents(spark, make_mixed_quality_docs("north", 0))
    baseline_model = fit(spark, docs)
    repartitioned_model = fit(spark, docs.repartition(5))
    assert np.array_equal(baseline_model.weights, repartitioned_model.weights)
    scores = baseline_model.scores(pa.array(make_mixed_quality_docs("north", 500)))
    assert list(scores >= 0.7) == [n % 3 > 0 for n in range(80)]


def test_score_uses_full_text_and_ignores_other_rows_and_columns(spark, model):
    clean_prefix = prose("north", 3_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        clean_prefix,
        f"{clean_prefix} {make_junk_text('north', 9_000, 2)}",
    ]
    scored_df = with_quality_score(
        with_conflicting_columns(documents(spark, texts), "score computed"), model
    )
    scores = collect_by_key(scored_df.filter("computed = 'mine'"), "doc_id", "score")
    expected = [model.scores(pa.array([text], pa.string()))[0] for text in texts]
    assert [scores[n] for n in range(len(texts))] == pytest.approx(expected)
    assert (
        all(0 <= score <= 1 for score in expected)
        and expected[0] == expected[1] == expected[2]
    )
    assert expected[-1] < 0.5 < expected[-2]


def test_score_is_one_half_without_training_data(spark):
    untrained_model = fit(
        spark, documents(spark, []), replace(SMALL_SETTINGS, rounds=1)
    )
    assert collect_rows(
        with_quality_score(documents(spark, ["any"]), untrained_model), "score"
    ) == [(0.5,)]
    assert with_quality_score(documents(spark, []), untrained_model).isEmpty()


def test_sample_respects_limit_and_handles_duplicate_and_invalid_labels(spark):
    docs = make_df(
        spark,
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")],
        DOCUMENTS_SCHEMA,
    )
    label_rows = [(1, 1), (1, 0), (2, 0), (3, None), (4, 7), (5, 1), (None, 1)]
    labels = make_df(spark, label_rows, LABELS_SCHEMA)
    sample_df = sample_labelled_docs(docs, labels, "quality", 10)
    assert collect_by_key(sample_df, "doc_id", "text", "label") == {
        1: ("a", 0.5),
        2: (None, 0),
    }
    assert sample_labelled_docs(docs, labels, "quality", 1).count() == 1
