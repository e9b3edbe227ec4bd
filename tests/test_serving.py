"""Tests for request validation and serving."""

import random
from collections import Counter

import pytest

from cartcast import schemas
from cartcast.functions.events import EVENT_WEIGHTS
from cartcast.operators import requests, serving
from cartcast.operators.entities import snapshots
from cartcast.operators.features import FeatureSources
from cartcast.operators.retrieval import CandidateIndex, IndexSettings
from cartcast.plans.serving import recommend_for_all_users
from cartcast.schemas import FEATURES, HISTORY_FEATURES
from tests.builders import (
    SECONDS_PER_DAY,
    MANUAL_FEATURES,
    at,
    collect_by_key,
    event_log,
    make_df,
    reference_margin,
    random_events,
    random_tree,
    collect_rows,
    make_stump,
    make_tree_model,
)
from tests.test_examples import reference_features

KNOWN_ITEM_MODEL = make_tree_model([make_stump("item_event_count_prev", 1.0, 0.0, 1.0)])


def make_requests(spark, schema, *bodies):
    rows = [
        {"request_id": request_id, "as_of": at(100), **body}
        for request_id, body in enumerate(bodies)
    ]
    return make_df(spark, rows, schema)


def lists(responses):
    items_by_request = {}
    for request_id, _, item in sorted(
        collect_rows(responses.ranked, "request_id", "item_rank", "item_id")
    ):
        items_by_request.setdefault(request_id, []).append(item)
    return items_by_request | collect_by_key(responses.failed, "request_id", "error")


@pytest.fixture
def sources(spark):
    """Feature sources with only user 5 and item 7 in live state, and user 1 and item 2 in snapshots."""
    return FeatureSources(
        live=snapshots(event_log(spark, [(5, 7, "view", 110)])),
        snapshots=snapshots(event_log(spark, [(1, 2, "view", 40)])),
    )


def test_entire_feature_vector_comes_from_first_available_source(spark, sources):
    requests_df = make_requests(
        spark,
        schemas.PREDICT_REQUESTS_SCHEMA,
        {"user_id": 1, "item_id": 7, **MANUAL_FEATURES},
        {"user_id": 1, "item_id": 3, **MANUAL_FEATURES},
        {"user_id": 8, "item_id": 9},
        {"user_id": 5, **MANUAL_FEATURES},
        {"item_id": 7, **MANUAL_FEATURES, "user_event_count_prev": None},
        {"is_addtocart": 2},
    )
    resolved_df = serving.resolve_features(requests_df, sources)
    assert collect_by_key(
        resolved_df, "request_id", "feature_source", "error", *HISTORY_FEATURES
    ) == {
        0: ("realtime", None, 0, 1, 0, -1, 0, -1),
        1: ("snapshot", None, 1, 0, 0, 60, -1, -1),
        2: ("snapshot", None, 0, 0, 0, -1, -1, -1),
        3: ("manual", None, *MANUAL_FEATURES.values()),
        4: (None, "missing_features", *[None] * 6),
        5: (None, "bad_is_addtocart", *[None] * 6),
    }
    no_snapshots_df = serving.predict(
        requests_df, KNOWN_ITEM_MODEL, FeatureSources(live=sources.live)
    )
    responses = collect_by_key(
        no_snapshots_df, "request_id", "feature_source", "model_name", "error"
    )
    assert responses[1] == ("manual", "baseline", None)
    assert responses[2] == (None, None, "store_unavailable")


def test_recommend_request_validation_reports_first_error_or_mode(spark):
    candidate = {"item_id": 1}
    cases = [
        ({"top_k": 0, "is_addtocart": 2}, "bad_top_k"),
        ({"top_k": 101}, "bad_top_k"),
        ({"is_addtocart": -1, "candidate_item_ids": []}, "bad_is_addtocart"),
        ({"candidate_item_ids": [], "candidates": []}, "bad_item_ids"),
        ({"candidate_item_ids": [1, None]}, "bad_item_ids"),
        ({"candidate_item_ids": [1] * 1_001}, "bad_item_ids"),
        ({"candidates": [candidate, None]}, "bad_candidates"),
        ({"candidates": [{**candidate, "is_addtocart": 2}]}, "bad_candidates"),
        ({"candidates": [candidate], "candidate_item_ids": [1]}, "both_lists"),
        ({}, "no_user"),
        ({"candidate_item_ids": [1]}, "missing_features"),
        (
            {"candidates": [{**candidate, **MANUAL_FEATURES}, candidate]},
            "missing_features",
        ),
        ({"candidates": [{**candidate, **MANUAL_FEATURES}]}, "candidates"),
        (
            {"user_id": 1, "top_k": 100, "candidate_item_ids": [1] * 1_000},
            "candidate_item_ids",
        ),
        ({"user_id": 1}, requests.GENERATED_MODE),
    ]
    requests_df = make_requests(
        spark, schemas.RECOMMEND_REQUESTS_SCHEMA, *(body for body, _ in cases)
    )
    validated_df = requests.validate_recommend_requests(requests_df)
    assert collect_rows(validated_df.selectExpr("nvl(error, request_mode)")) == [
        (expected,) for _, expected in cases
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_ties_keep_input_order_and_only_generated_candidates_require_index(
    spark, sources
):
    requests_df = make_requests(
        spark,
        schemas.RECOMMEND_REQUESTS_SCHEMA,
        {"user_id": 1, "top_k": 4, "candidate_item_ids": [9, 4, 7, 9, 3]},
        {"user_id": 1},
        {"user_id": 2},
    )
    recent_items_df = make_df(
        spark, [(1, [3, 2])], "user_id bigint, recent_items array<bigint>"
    )
    recent_only_responses = serving.recommend(
        requests_df, KNOWN_ITEM_MODEL, CandidateIndex(recent_items_df, []), sources
    )
    assert lists(recent_only_responses) == {0: [7, 9, 4, 9], 1: [2, 3], 2: "empty_pool"}
    no_index_responses = serving.recommend(requests_df, KNOWN_ITEM_MODEL, None, sources)
    assert lists(no_index_responses) == {0: [7, 9, 4, 9], 1: "no_index", 2: "no_index"}


def test_unresolvable_candidate_fails_entire_request(spark, sources):
    live = {"item_id": 7}
    manual = {"item_id": 4, **MANUAL_FEATURES}
    unresolvable = {"item_id": 3}
    requests_df = make_requests(
        spark,
        schemas.RECOMMEND_REQUESTS_SCHEMA,
        {"user_id": 1, "candidates": [live, manual]},
        {"user_id": 1, "top_k": 1, "candidates": [live, manual, unresolvable]},
    )
    responses = serving.recommend(
        requests_df, KNOWN_ITEM_MODEL, None, FeatureSources(sources.live)
    )
    assert lists(responses) == {0: [7, 4], 1: "store_unavailable"}


def test_parse_candidate_text_trims_whitespace_and_rejects_invalid_input(spark):
    cases = {
        "\u00a0+01,,\t-2\n,1\u2003, ": ([1, -2, 1], None),
        "1,2 3": (None, "not_an_integer"),
        "1,9223372036854775808": (None, "not_an_integer"),
        " , ": (None, "empty"),
        None: (None, "empty"),
    }
    forms_df = make_df(
        spark, [(0, 0, text) for text in cases], schemas.CANDIDATE_FORMS_SCHEMA
    )
    assert collect_rows(
        requests.parse_candidate_text(forms_df), "item_ids", "error"
    ) == [*cases.values()]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_recommend_for_all_users_matches_brute_force_when_all_limits_are_reached(
    spark, tmp_path
):
    rng = random.Random(4)
    events = random_events(250, seed=8)
    trees = [random_tree(rng, 4) for _ in range(6)]
    settings = IndexSettings(
        popular_days=5,
        max_recent_items=3,
        max_popular_items=6,
        pool_multiplier=2,
        min_pool_size=0,
    )
    as_of = max(event[3] for event in events)
    weights = Counter()
    for _, item, event_type, ts in events:
        if ts >= as_of - 5 * SECONDS_PER_DAY:
            weights[item] += EVENT_WEIGHTS.get(event_type, 1)
    popular_items = sorted(weights, key=lambda item: (-weights[item], item))[:6]

    def compute_margin(user, item):
        features = (0, *reference_features(events, user, item, as_of))
        return reference_margin(trees, dict(zip(FEATURES, features)))

    expected = []
    events_desc = sorted(events, key=lambda event: event[3])[::-1]
    for user in sorted({event[0] for event in events}):
        recent_items = list(
            dict.fromkeys(item for u, item, _, _ in events_desc if u == user)
        )[:3]
        pool = list(dict.fromkeys(recent_items + popular_items))[:6]
        top_items = sorted(pool, key=lambda item: -compute_margin(user, item))[:3]
        expected += [
            (user, rank, item, at(as_of))
            for rank, item in enumerate(top_items, start=1)
        ]

    events_df = event_log(spark, events)
    store = recommend_for_all_users(
        events_df, make_tree_model(trees), tmp_path, 3, settings
    )
    actual = collect_rows(
        store.read("ranked"), "user_id", "item_rank", "item_id", "as_of"
    )
    assert sorted(actual) == expected
