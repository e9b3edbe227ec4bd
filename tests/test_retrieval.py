"""Tests for the candidate index and other candidate sources. Malformed documents are synthetic."""

import gzip
import itertools
import json
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from cartcast import schemas
from cartcast.errors import InputError
from cartcast.functions.events import EVENT_WEIGHTS
from cartcast.operators import index_documents, similarity
from cartcast.operators.retrieval import IndexSettings, user_pools
from cartcast.operators.tastes import TasteSettings, fit_taste_model
from cartcast.plans.retrieval import (
    build_candidate_index,
    import_index,
    unpack_index_documents,
)
from cartcast.queries.retrieval import learned_retrieval
from cartcast.sources import index_files
from tests.builders import (
    SAMPLE_EVENTS,
    collect_by_key,
    event_log,
    make_df,
    collect_rows,
)
from tests.comparison import evaluate


def document(**fields):
    defaults = {
        "artifact_version": 1,
        "popular_items": [9, 4, 9],
        "user_recent_items": {"7": [4, 2]},
    }
    return json.dumps(defaults | fields)


def parse(spark, texts):
    documents_df = make_df(spark, [*enumerate(texts)], schemas.INDEX_DOCUMENTS_SCHEMA)
    return index_documents.parse_documents(documents_df)


def test_gzipped_multi_document_index_round_trips(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(index_files, "USERS_PER_DOCUMENT", 1)
    settings = IndexSettings(pool_multiplier=3, min_pool_size=2)
    store = build_candidate_index(
        event_log(spark, SAMPLE_EVENTS), tmp_path, settings, gzipped=True
    )
    assert (store.notes["users_indexed"], store.notes["popular_items"]) == (3, 3)
    assert list(tmp_path.glob("documents/*/*.gz"))

    exported_index = index_files.read_index(spark, index_files.documents_path(store))
    for index in exported_index, index_files.load_saved_index(store):
        assert (index.popular, index.settings) == ([101, 103, 102], settings)
        pools_df = user_pools(
            index, make_df(spark, [(9,), (9,), (None,)], "user_id bigint")
        )
        assert collect_by_key(pools_df, "user_id", "item_ids", "recent_count") == {
            1: ([102, 101, 103], 2),
            2: ([101, 103, 102], 1),
            3: ([103, 101, 102], 1),
            9: ([101, 103, 102], 0),
        }


def test_imports_pretty_printed_index_file(spark, tmp_path):
    index_path = tmp_path / "index.json.gz"
    index_path.write_bytes(
        gzip.compress(json.dumps(json.loads(document()), indent=2).encode())
    )
    index = index_files.load_saved_index(
        import_index(spark, str(index_path), tmp_path / "index")
    )
    assert (index.popular, collect_by_key(index.recent, "user_id", "recent_items")) == (
        [9, 4],
        {7: [4, 2]},
    )


def test_unpack_reports_rejected_documents(spark, tmp_path):
    texts = [document(), "{", document(artifact_version=2)]
    store = unpack_index_documents(
        make_df(spark, [*enumerate(texts)], schemas.INDEX_DOCUMENTS_SCHEMA), tmp_path
    )
    assert collect_by_key(store.read("refused"), "doc_id", "error") == {
        1: "bad_json",
        2: "bad_version",
    }
    assert collect_by_key(store.read("pools"), "doc_id", "pool") == {0: [4, 2, 9]}


def test_index_requires_usable_events_and_valid_consistent_documents(spark, tmp_path):
    with pytest.raises(InputError, match="no usable event"):
        build_candidate_index(
            event_log(spark, [(1, None, "view", 0)]), tmp_path / "index"
        )
    for name, overrides in ("bad_version", {"artifact_version": 2}), (
        "one",
        {"popular_items": [1]},
    ):
        (tmp_path / name).write_text(document() + "\n" + document(**overrides))
    with pytest.raises(InputError, match="refused: bad_version"):
        index_files.read_index(spark, str(tmp_path / "bad_version"))
    with pytest.raises(InputError, match="do not make up one"):
        index_files.read_index(spark, str(tmp_path / "one"))


def test_document_validation_reports_first_error(spark):
    malformed_users = [
        7,
        "x",
        {"u": [1]},
        {"7": 1},
        {"7": [1.5]},
        [None],
        [{"item_ids": [1]}],
    ]
    texts_by_error = {
        "bad_json": [
            *(None, "", "[]", document()[:-1], document() + "}", f"[{document()}]"),
            *(document(artifact_version=version) for version in ("1", 1.0, True)),
            *(document(popular_items=items) for items in (["1"], [None], {"a": 1}, 4)),
            *(document(user_recent_items=users) for users in malformed_users),
            document(user_recent_items=[{"user_id": "7", "item_ids": []}]),
            document(min_candidate_pool_size=2.5, artifact_version=2),
        ],
        "bad_version": [
            "{}",
            document(artifact_version=2),
            document(artifact_version=None),
        ],
        "no_users": [document(user_recent_items=None, popular_items=[])],
        "no_popular_items": [document(popular_items=[]), document(popular_items=None)],
        None: [
            document(user_recent_items=[]),
            document(user_recent_items={}),
            document(note={}),
        ],
    }
    expected = {
        text: error for error, texts in texts_by_error.items() for text in texts
    }
    actual = collect_by_key(parse(spark, expected), "doc_id", "error")
    assert {text: actual[doc_id] for doc_id, text in enumerate(expected)} == expected


def test_array_and_map_formats_give_same_pool_and_keep_last_duplicate(spark):
    entries = [{"user_id": 7, "item_ids": [1]}, {"user_id": 7, "item_ids": [4, 2, 4]}]
    texts = [
        document(user_recent_items=entries),
        document().replace('{"7": [4, 2]}', '{"7": [1], "7": [4, 2, 4]}'),
        document(candidate_pool_multiplier=0, min_candidate_pool_size=-3),
    ]
    pools_df = index_documents.document_pools(parse(spark, texts))
    assert collect_by_key(pools_df, "doc_id", "recent_items", "pool_limit", "pool") == {
        0: ([4, 2, 4], 100, [4, 2, 9]),
        1: ([4, 2, 4], 100, [4, 2, 9]),
        2: ([4, 2], 1, [4]),
    }


def clustered_events(seed, crawlers):
    """Generate events for users who mostly stay in one item cluster and crawlers who view most items."""
    rng = random.Random(seed)
    event_types = ["view", "view", "addtocart", "transaction"]
    events = [
        (user, user % 8 * 8 + rng.randrange(9), rng.choice(event_types), 0)
        for user in range(100)
        for _ in range(rng.randint(1, 7))
    ]
    crawler_item_pairs = itertools.product(range(-crawlers, 0), range(65))
    return events + [
        (user, item, "view", 0)
        for user, item in crawler_item_pairs
        if rng.random() < 0.8
    ]


def brute_force_similar_items(events, threshold):
    users_by_item = defaultdict(set)
    for user, item, _, _ in events:
        users_by_item[item].add(user)
    eligible_items = sorted(
        (item, users) for item, users in users_by_item.items() if len(users) >= 5
    )
    return [
        (item_a, item_b, overlap, overlap / len(users_a | users_b))
        for (item_a, users_a), (item_b, users_b) in itertools.combinations(
            eligible_items, 2
        )
        if (overlap := len(users_a & users_b))
        and overlap / len(users_a | users_b) >= threshold
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "threshold, crawlers, busy", [(0.3, 3, 32), (0.5, 1, 3), (0.2, 2, 0)]
)
def test_similar_items_match_brute_force(spark, monkeypatch, threshold, crawlers, busy):
    monkeypatch.setattr(similarity, "_BLOCK_SIZE", 4)
    monkeypatch.setattr(similarity, "_BUSY_REACH", busy)
    nested_audience_events = [
        (user, 100 + size, "view", 0)
        for size in range(5, 99, 6)
        for user in range(size)
    ]
    events = clustered_events(1, crawlers) + (
        nested_audience_events if threshold < 0.5 else []
    )
    expected = brute_force_similar_items(events, threshold)
    result_df = similarity.similar_items(event_log(spark, events), threshold)
    assert expected and sorted(collect_rows(result_df)) == expected


def test_candidate_pairs_have_few_false_positives_with_many_heavy_users(spark):
    rng = random.Random(1)
    events = [
        (user, item, "view", 0)
        for item in range(2_000)
        for user in rng.sample(range(200), 5)
    ]
    audiences_df = similarity.build_audiences(event_log(spark, events), 5)
    candidates_df = similarity.candidate_pairs(audiences_df, Fraction(3, 10), 5)
    candidate_pairs = collect_rows(candidates_df, "item_id", "other_id")
    similar_pairs = {row[:2] for row in brute_force_similar_items(events, 0.3)}
    assert (
        similar_pairs <= set(candidate_pairs)
        and len(candidate_pairs) < 2 * len(similar_pairs) + 500
    )


def test_taste_model_recommendations_match_full_catalog_scoring(spark):
    events = clustered_events(2, crawlers=1)
    settings = TasteSettings(sweeps=2, list_size=6)
    model = fit_taste_model(event_log(spark, events), settings)
    cluster_by_user = dict(collect_rows(model.interests, "user_id", "taste"))

    weights, item_totals, cluster_item_totals, cluster_totals, user_totals = (
        Counter() for _ in range(5)
    )
    for user, item, event_type, _ in events:
        weights[user, item] += EVENT_WEIGHTS.get(event_type, 1)
    for (user, item), weight in weights.items():
        item_totals[item] += math.log1p(weight)
        cluster_item_totals[cluster_by_user[user], item] += math.log1p(weight)
        cluster_totals[cluster_by_user[user]] += math.log1p(weight)
        user_totals[user] += math.log1p(weight)

    def compute_affinity(user, item):
        prior_weight = (
            settings.popularity_prior * item_totals[item] / item_totals.total()
        )
        cluster = cluster_by_user[user]
        smoothed_total = cluster_totals[cluster] + settings.popularity_prior
        cluster_share = (
            cluster_item_totals[cluster, item] + prior_weight
        ) / smoothed_total
        user_weight = math.log1p(weights[user, item])
        return (user_weight + settings.group_prior * cluster_share) / (
            user_totals[user] + settings.group_prior
        )

    recommendations = sorted(collect_rows(model.recommend()))
    assert len({(user, item) for user, _, item, _ in recommendations}) == 6 * len(
        cluster_by_user
    )
    for user, rank, item, score in recommendations:
        sorted_scores = sorted(
            (compute_affinity(user, candidate) for candidate in item_totals),
            reverse=True,
        )
        assert [score, score] == pytest.approx(
            [compute_affinity(user, item), sorted_scores[rank - 1]], rel=1e-4
        )


def test_learned_retrieval_beats_popularity_baseline(spark, medium_data):
    (window,) = evaluate("evaluation_window", medium_data).to_pylist()
    events = evaluate("usable_events", medium_data).to_pylist()
    history = [event for event in events if event["event_ts"] < window["window_start"]]
    users = {event["user_id"] for event in history}
    weights = Counter()
    for event in history:
        weights[event["item_id"]] += event["weight"]
    ground_truth = evaluate("ground_truth", medium_data).to_pylist()
    purchased_pairs = {
        (row["user_id"], item) for row in ground_truth for item in row["item_ids"]
    }
    popular_pairs = set(itertools.product(users, dict(weights.most_common(20))))

    retrieved_pairs = set(
        collect_rows(learned_retrieval(spark, medium_data), "user_id", "item_id")
    )
    assert Counter(user for user, _ in retrieved_pairs) == dict.fromkeys(users, 20)
    assert len(retrieved_pairs & purchased_pairs) > 1.5 * len(
        popular_pairs & purchased_pairs
    )
