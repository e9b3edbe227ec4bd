"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

import random
from dataclasses import dataclass
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cartcast import schemas
from cartcast.errors import InputError
from cartcast.operators.entities import union_entity_tables
from cartcast.operators.serving import RANKED_COLUMNS
from cartcast.plans.feature_store import build_snapshots
from cartcast.plans.retrieval import build_candidate_index
from cartcast.schemas import MESSAGE_ID_COLUMNS, PAIR_KEYS
from cartcast.sources.buckets import BUCKET_BYTES_SETTING
from cartcast.sources.index_files import load_saved_index
from cartcast.sources.models import save_model
from cartcast.sources.store import Store
from cartcast.sources.topics import BATCH_BYTES_SETTING, FileTopic, stream_parquet
from cartcast.streaming import (
    events,
    labels,
    live_state,
    monitoring,
    retrieval,
    serving,
)
from cartcast.streaming.runner import await_all
from tests.builders import (
    make_arrow_table,
    at,
    collect_by_key,
    write_input_file,
    event_log,
    payload,
    random_events,
    random_tree,
    collect_rows,
    make_tree_model,
)
from tests.comparison import assert_same_rows, evaluate

TREES = [random_tree(random.Random(seed), 4) for seed in range(3)]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory) -> Path:
    """Write a synthetic dataset whose event times are independent of arrival order."""
    folder = tmp_path_factory.mktemp("dataset")
    rng = random.Random(1)
    view_events = [(2, item, "view", rng.randrange(10**6)) for item in range(100, 170)]
    payloads = [
        payload(*event) for event in random_events(200, seed=1, days=6) + view_events
    ]
    payloads += [*payloads[:10], None, b"{broken", payload(user=-1)]
    rng.shuffle(payloads)
    messages = [
        (n // 2, n % 2, at(n // 8), None, value) for n, value in enumerate(payloads)
    ]
    messages.sort(key=lambda message: (message[2], message[1], message[0]))

    log_rows = [
        (
            n,
            at(rng.randrange(1_200)),
            "/recommend",
            "POST",
            rng.choice([200, 200, 422, 503]),
        )
        + (rng.random(), 1, 1, [rng.choice([None, rng.random()]) for _ in range(n % 4)])
        for n in range(60)
    ]
    requests = [(n, at(n * 20_000), n % 15 or None, n % 20) for n in range(40)]
    tables = {
        "predict_requests": make_arrow_table(requests, schemas.PREDICT_REQUESTS_SCHEMA),
        "recommend_requests": make_arrow_table(
            requests, schemas.RECOMMEND_REQUESTS_SCHEMA
        ),
        "event_messages": make_arrow_table(messages, schemas.MESSAGES_SCHEMA),
        "event_log": event_log(
            spark, random_events(80, seed=2, days=6) + view_events[:9]
        ).toArrow(),
        "request_log": make_arrow_table(
            log_rows + log_rows[:15], schemas.REQUEST_LOG_SCHEMA
        ),
        "model_trees": make_arrow_table(
            [(n, "baseline", nodes) for n, nodes in enumerate(TREES)],
            schemas.MODEL_TREES_SCHEMA,
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


@dataclass
class CrashRecoveryHarness:
    """Runs a streaming job once for each of three input files, injecting a crash in the second run."""

    spark: object
    dataset: Path
    inbox: Path
    output: str
    monkeypatch: pytest.MonkeyPatch

    @property
    def topic(self) -> FileTopic:
        return FileTopic(str(self.inbox))

    def run(self, start, table: str = "event_messages") -> Store:
        rows = pq.read_table(self.dataset / f"{table}.parquet")
        chunk_size = len(rows) // 3 + 1
        for chunk_index in range(3):
            write_input_file(
                self.inbox, rows.slice(chunk_index * chunk_size, chunk_size)
            )
            if chunk_index == 1:
                self._crash_after_committing(start)
            else:
                await_all(*start())
        return Store.open(self.spark, self.output)

    def expect(self, result, reference_name: str) -> None:
        assert_same_rows(result, evaluate(reference_name, str(self.dataset)))

    def _crash_after_committing(self, start) -> None:
        original_commit = Store.commit

        def commit_and_crash(store, *changes, **metadata):
            original_commit(store, *changes, **metadata)
            if "batch_id" in metadata:
                raise RuntimeError("made-up crash")

        with self.monkeypatch.context() as patch:
            patch.setattr(Store, "commit", commit_and_crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                await_all(*start())


@pytest.fixture
def ordeal(spark, dataset, tmp_path, monkeypatch, configure) -> CrashRecoveryHarness:
    """Return a crash recovery harness with small buckets, so state is partitioned and read by key."""
    configure(BUCKET_BYTES_SETTING, 2_000)
    return CrashRecoveryHarness(
        spark, dataset, tmp_path / "inbox", str(tmp_path / "output"), monkeypatch
    )


def test_event_ingestion(spark, ordeal):
    store = ordeal.run(
        lambda: [events.start_event_ingestion(spark, ordeal.topic, ordeal.output)]
    )
    ordeal.expect(store.read("events"), "stream_decode_events")
    ordeal.expect(events.read_validation_results(store), "stream_validate_events")


def test_live_state(spark, ordeal):
    store = ordeal.run(
        lambda: [live_state.start_live_state(spark, ordeal.topic, ordeal.output)]
    )
    state = union_entity_tables(live_state.read_live_state(store))
    ordeal.expect(
        state.select("entity_key", "kind", *state.columns[3:]), "stream_live_features"
    )
    rejected_df = store.read("rejected")
    validation_results = evaluate("stream_validate_events", str(ordeal.dataset))
    expected_rejected = validation_results.filter(~pc.field("accepted")).drop_columns(
        "accepted"
    )
    assert_same_rows(
        rejected_df.select(*MESSAGE_ID_COLUMNS, "error"), expected_rejected
    )
    assert (b"{broken", "bad_json") in collect_rows(rejected_df, "msg_value", "error")


def test_event_scoring(spark, ordeal):
    model = make_tree_model(TREES)
    store = ordeal.run(
        lambda: [
            live_state.start_event_scoring(spark, ordeal.topic, model, ordeal.output)
        ]
    )
    ordeal.expect(store.read("scored"), "stream_scored_events")


def test_labelling(spark, ordeal):
    store = ordeal.run(
        lambda: [labels.start_labelling(spark, ordeal.topic, ordeal.output)]
    )
    result = store.read("labels").select(
        *MESSAGE_ID_COLUMNS, *PAIR_KEYS, "event_ts", "label"
    )
    ordeal.expect(result, "stream_purchase_labels")


def test_recent_items(spark, ordeal, dataset):
    log = spark.read.parquet(str(dataset / "event_log.parquet"))
    store = ordeal.run(
        lambda: [retrieval.start_recent_items(log, ordeal.topic, ordeal.output)]
    )
    active_users = load_saved_index(store).recent.where("seen_live")
    ordeal.expect(
        active_users.selectExpr("user_id", "recent_items AS item_ids"),
        "stream_recent_items",
    )


def test_popular_items(spark, ordeal):
    store = ordeal.run(
        lambda: [
            retrieval.start_popular_items(spark, ordeal.topic, ordeal.output, limit=3)
        ]
    )
    expected = evaluate("stream_popular_items", str(ordeal.dataset))
    top_three = expected.filter(pc.field("item_rank") <= 3)
    assert_same_rows(store.read("rankings").select(*expected.column_names), top_three)


def test_latency_percentiles_deduplicate_requests(spark, ordeal):
    def start():
        log = stream_parquet(spark, str(ordeal.inbox), schemas.REQUEST_LOG_SCHEMA)
        return [monitoring.start_latency_percentiles(log, ordeal.output)]

    columns = ["window_start", "timed_requests"]
    windows = ordeal.run(start, "request_log").read("windows")
    expected = evaluate("latency_percentiles", str(ordeal.dataset))
    assert_same_rows(windows.select(columns), expected.select(columns))


@pytest.fixture(scope="module")
def stores(spark, dataset, tmp_path_factory) -> serving.ServingStores:
    folder = tmp_path_factory.mktemp("service")
    stores = serving.ServingStores.under(str(folder))
    log = spark.read.parquet(str(dataset / "event_log.parquet"))
    topic = FileTopic(str(dataset / "event_messages.parquet"))
    save_model(Store.open(spark, stores.registry), make_tree_model(TREES))
    build_snapshots(log, stores.snapshots)
    build_candidate_index(log, stores.index)
    await_all(live_state.start_live_state(spark, topic, stores.live_state))
    return stores


def test_predictions(spark, ordeal, stores):
    def start():
        requests = stream_parquet(
            spark, str(ordeal.inbox), schemas.PREDICT_REQUESTS_SCHEMA
        )
        return [serving.start_predictions(requests, stores, ordeal.output)]

    predictions = ordeal.run(start, "predict_requests").read("answers")
    ordeal.expect(predictions.drop("model_version"), "stream_predict")


def test_recommendations(spark, ordeal, stores):
    def start():
        requests = stream_parquet(
            spark, str(ordeal.inbox), schemas.RECOMMEND_REQUESTS_SCHEMA
        )
        return [serving.start_recommendations(requests, stores, ordeal.output)]

    ranked = ordeal.run(start, "recommend_requests").read("ranked")
    ordeal.expect(ranked.select(*RANKED_COLUMNS), "stream_recommend")


def test_resume_fails_when_checkpoint_is_missing(spark, dataset, tmp_path):
    Store.open(spark, tmp_path).commit(batch_id=4)
    with pytest.raises(InputError, match="lost its checkpoint"):
        events.start_event_ingestion(
            spark, FileTopic(f"{dataset}/event_messages.parquet"), str(tmp_path)
        )


def test_reads_single_partition_from_latest_offset_across_restart(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    topic = FileTopic(str(input_dir), partition=1, start="latest")
    for offset in 7, 8:
        messages = [(offset, partition, at(0), None, payload()) for partition in (0, 1)]
        write_input_file(input_dir, make_arrow_table(messages, schemas.MESSAGES_SCHEMA))
        await_all(events.start_event_ingestion(spark, topic, output_dir))
    assert collect_rows(
        Store.open(spark, output_dir).read("events"), *MESSAGE_ID_COLUMNS
    ) == [(1, 8)]


@pytest.mark.parametrize("file_of", ["msg_partition", "2 - msg_offset // 50"])
def test_event_scoring_preserves_arrival_order_across_files(
    spark, ordeal, configure, file_of
):
    configure(BATCH_BYTES_SETTING, 1)
    messages = pq.read_table(ordeal.dataset / "event_messages.parquet")
    file_ids = messages.to_pandas().eval(file_of).to_numpy()
    for file_id in sorted(set(file_ids)):
        write_input_file(ordeal.inbox, messages.filter(file_ids == file_id))
    await_all(
        live_state.start_event_scoring(
            spark, ordeal.topic, make_tree_model(TREES), ordeal.output
        )
    )
    store = Store.open(spark, ordeal.output)
    assert (
        store.notes["batch_id"] + 1 == len(set(file_ids)) > 1
        and not store.notes["held"]
    )
    ordeal.expect(store.read("scored"), "stream_scored_events")


def test_latest_streamed_view_ranks_first_after_restart_and_index_rebuild(
    spark, tmp_path
):
    stores, logged_events = serving.ServingStores.under(str(tmp_path)), [
        (1, 5, "view", 0)
    ]
    save_model(
        Store.open(spark, stores.registry), make_tree_model([[{"leaf_value": 0.0}]])
    )
    build_snapshots(event_log(spark, logged_events), stores.snapshots)
    topic_dir = tmp_path / "topic"
    requests_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "lists")

    def stream_view(item, seconds):
        message = (item, 0, at(seconds), None, payload(1, item, seconds=seconds))
        write_input_file(
            topic_dir, make_arrow_table([message], schemas.MESSAGES_SCHEMA)
        )
        log = event_log(spark, logged_events)
        await_all(
            retrieval.start_recent_items(log, FileTopic(str(topic_dir)), stores.index)
        )

    def request_recommendations(request_id):
        write_input_file(
            requests_dir,
            make_arrow_table(
                [(request_id, at(99), 1)], schemas.RECOMMEND_REQUESTS_SCHEMA
            ),
        )
        requests = stream_parquet(
            spark, str(requests_dir), schemas.RECOMMEND_REQUESTS_SCHEMA
        )
        await_all(serving.start_recommendations(requests, stores, output_dir))
        ranked = (
            Store.open(spark, output_dir)
            .read("ranked")
            .where(f"request_id = {request_id}")
        )
        return [
            item for _, item in sorted(collect_rows(ranked, "item_rank", "item_id"))
        ]

    stream_view(6, 10)
    assert request_recommendations(1) == [6, 5]
    stream_view(7, 30)
    assert request_recommendations(2) == [7, 6, 5]
    logged_events += [(1, 6, "view", 10), (1, 8, "view", 20)]
    build_candidate_index(event_log(spark, logged_events), stores.index)
    assert request_recommendations(3) == [7, 8, 6, 5]


def test_service_reloads_state_model_and_index_while_running(spark, tmp_path):
    stores = serving.ServingStores.under(str(tmp_path))
    topic_dir, predict_dir, recommend_dir = input_dirs = [
        tmp_path / name for name in "abc"
    ]
    for input_dir in input_dirs:
        input_dir.mkdir()
    log = event_log(spark, [(1, 5, "view", 0)])
    build_snapshots(log, stores.snapshots)
    registry = save_model(
        Store.open(spark, stores.registry), make_tree_model([[{"leaf_value": 0.0}]])
    )

    queries = serving.start_service(
        FileTopic(str(topic_dir)),
        stream_parquet(spark, str(predict_dir), schemas.PREDICT_REQUESTS_SCHEMA),
        stream_parquet(spark, str(recommend_dir), schemas.RECOMMEND_REQUESTS_SCHEMA),
        stores,
        str(tmp_path),
        interval="100 milliseconds",
        threshold=0.25,
    )

    def process_all_available():
        for query in queries:
            query.processAllAvailable()

    def send_requests(request_id):
        write_input_file(
            predict_dir,
            make_arrow_table(
                [(request_id, at(9), 1, 5)], schemas.PREDICT_REQUESTS_SCHEMA
            ),
        )
        write_input_file(
            recommend_dir,
            make_arrow_table(
                [(request_id, at(9), 1)], schemas.RECOMMEND_REQUESTS_SCHEMA
            ),
        )
        process_all_available()

    try:
        send_requests(1)
        write_input_file(
            topic_dir,
            make_arrow_table(
                [(0, 0, at(1), None, payload(1, 6))], schemas.MESSAGES_SCHEMA
            ),
        )
        save_model(registry, make_tree_model([[{"leaf_value": 1e4}]], "tuned"))
        build_candidate_index(log, stores.index)
        process_all_available()
        send_requests(2)
        write_input_file(
            topic_dir,
            make_arrow_table(
                [(1, 0, at(2), None, payload(1, 7))], schemas.MESSAGES_SCHEMA
            ),
        )
        send_requests(3)
    finally:
        for query in queries:
            query.stop()

    predictions = Store.open(spark, tmp_path / "predictions").read("answers")
    assert collect_by_key(
        predictions, "request_id", "feature_source", "model_version", "proba"
    ) == {
        1: ("snapshot", 1, 0.5),
        2: ("realtime", 2, 1.0),
        3: ("realtime", 2, 1.0),
    }
    state = union_entity_tables(
        live_state.read_live_state(Store.open(spark, stores.live_state))
    )
    assert collect_by_key(state, "entity_key", "event_count")["user:1"] == 2
    recommend_store = Store.open(spark, tmp_path / "recommendations")
    for responses in predictions, recommend_store.read("ranked"):
        assert set(collect_rows(responses, "threshold")) == {(0.25,)}
    assert collect_rows(recommend_store.read("failed")) == [(1, "no_index")]
    ranked = collect_by_key(
        recommend_store.read("ranked"),
        "request_id",
        "item_id",
        "model_name",
        "index_version",
    )
    assert ranked == dict.fromkeys([2, 3], (5, "tuned", 1))
