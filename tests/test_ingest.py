"""Tests for ingesting CSV deliveries. Malformed lines are synthetic."""

import gzip

import pyarrow.parquet as pq
import pytest

from cartcast.errors import InputError
from cartcast.plans import event_log
from cartcast.sources.csv_files import read_csv_lines
from tests.builders import (
    CSV_HEADER,
    at,
    collect_by_key,
    make_csv_lines_df,
    make_csv_lines,
    random_events,
    collect_rows,
)

EVENT_COLUMNS = ("user_id", "item_id", "event_type", "event_ts")


def test_header_validation_requires_exact_column_names(spark):
    files = {
        "marked": ['\ufeff"itemid",event,extra,visitorid,timestamp\r', "", ""],
        "cased": ["Timestamp,visitorid,event, itemid,transactionid"],
        "blank": ["\ufeff\r", "1,2,view,3"],
        "headless": ["dropped", "1,2,view,3"],
    }
    lines_df = make_csv_lines_df(spark, files).filter("line_text != 'dropped'")
    required_columns = ["event", "itemid", "timestamp", "visitorid"]
    report_columns = ("status", "missing_columns", "has_transaction_id", "data_lines")
    assert collect_by_key(
        event_log.validate_delivery(lines_df), "file_name", *report_columns
    ) == {
        "marked": ("ok", [], False, 2),
        "cased": ("missing_columns", ["itemid", "timestamp"], True, 0),
        "blank": ("no_header", required_columns, False, 1),
        "headless": ("no_header", required_columns, False, 1),
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "usual": [
            CSV_HEADER,
            "1704067200000,1,view,101,",
            "1704067200000,1,view,101,",
            "1704067260500,1,transaction,101,7,surplus",
            "1704067270000, -2 ,share ,102",
            "oops,2,view,102,",
            "1704067280000,,view,102,",
            "1704067290000,2,,102,",
            "9223372036854775807,2,view,102,",
            CSV_HEADER,
            "",
        ],
        "other": [
            "itemid,note,event,itemid,visitorid,timestamp",
            '5,"a, b","x""y",6,4,1704067201000',
        ],
        "refused": ["timestamp;visitorid;event;itemid", "1704067200000;1;view;101"],
    }
    store = event_log.preprocess(make_csv_lines_df(spark, files), tmp_path)
    events = collect_by_key(
        store.read("events"), "event_seq", *EVENT_COLUMNS, "transaction_id"
    )
    assert [events[seq] for seq in sorted(events)] == [
        (4, 5, 'x"y', at(1), None),
        (1, 101, "view", at(0), None),
        (1, 101, "view", at(0), None),
        (1, 101, "transaction", at(60.5), 7),
        (-2, 102, "share ", at(70), None),
    ]
    assert collect_rows(store.read("refused_files"), "file_name") == [("refused",)]


def test_preprocess_overwrites_log_with_time_ordered_events_from_files(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    input_dir = tmp_path / "delivery"
    events = random_events(300, seed=1)
    (input_dir / "later on").mkdir(parents=True)
    (input_dir / "empty.csv").touch()
    (input_dir / "split.csv").write_text(
        "\r\n".join(make_csv_lines(events[:250])), encoding="utf-8-sig"
    )
    (input_dir / "later on/packed.csv.gz").write_bytes(
        gzip.compress("\n".join(make_csv_lines(events[250:])).encode())
    )

    event_log.preprocess(
        make_csv_lines_df(spark, {"old": make_csv_lines(events[:3])}), tmp_path / "log"
    )
    store = event_log.preprocess(
        read_csv_lines(spark, str(input_dir)), tmp_path / "log"
    )

    events_df = store.read("events")
    assert sorted(collect_rows(events_df, *EVENT_COLUMNS)) == sorted(
        (*event[:3], at(event[3])) for event in events
    )
    parts = [pq.read_table(file) for file in sorted(events_df.inputFiles())]
    times = [ts for part in parts for ts in part["event_ts"].to_pylist()]
    assert len(parts) > 1 and times == sorted(times)
    rejected_files = collect_rows(store.read("refused_files"), "file_name", "status")
    assert rejected_files == [(f"file:{input_dir}/empty.csv", "no_header")]


def test_ingestion_requires_a_valid_file(spark, tmp_path):
    with pytest.raises(InputError, match="no input file"):
        read_csv_lines(spark, str(tmp_path / "*.csv"))
    with pytest.raises(InputError, match="no input file"):
        event_log.validate_delivery(make_csv_lines_df(spark, {}))
    with pytest.raises(InputError, match="No file passes"):
        event_log.preprocess(
            make_csv_lines_df(spark, {"bad": ["a,b", "1,2"]}), tmp_path
        )


def test_append_is_idempotent_per_file_and_keeps_duplicate_events(spark, tmp_path):
    lines = make_csv_lines([(1, 101, "view", 0), (2, 101, "view", 5)])
    initial_store = event_log.preprocess(
        make_csv_lines_df(spark, {"a": lines}), tmp_path
    )
    both_files_df = make_csv_lines_df(spark, {"a": lines, "b": lines})

    appended_store = event_log.append_delivery(both_files_df, tmp_path)
    assert collect_rows(event_log.reconcile_append(appended_store)) == [
        (at(0).date(), 2, 2, 4, 2)
    ]
    rerun_store = event_log.append_delivery(both_files_df, tmp_path)
    assert len(collect_by_key(rerun_store.read("events"), "event_seq", "user_id")) == 4
    assert rerun_store.folders("events")[:1] == initial_store.folders("events")
