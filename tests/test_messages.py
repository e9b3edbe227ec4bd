"""Tests for message validation and serialization. The malformed payloads are synthetic."""

from cartcast import schemas
from cartcast.operators.messages import validate_messages, serialize_message
from cartcast.plans.event_log import publish_log
from cartcast.sources.topics import FileTopic, KafkaTopic
from tests.builders import at, collect_by_key, event_log, make_df, payload


def validate_payloads(spark, values, *columns):
    rows = [(offset, 0, at(0), None, value) for offset, value in enumerate(values)]
    results = collect_by_key(
        validate_messages(make_df(spark, rows, schemas.MESSAGES_SCHEMA)),
        "msg_offset",
        *columns,
    )
    return {value: results[offset] for offset, value in enumerate(values)}


def to_compact_payload(value: bytes) -> bytes:
    """Convert a payload, where possible, to the compact format that bypasses the JSON parser."""
    if b"session_id" not in value:
        value = value.replace(b'+00:00"}', b'+00:00","session_id":null}')
    return value.replace(b'": ', b'":').replace(b', "', b',"')


def payload_with_members(members: bytes) -> bytes:
    return payload()[:-1] + b"," + members + b"}"


def test_message_validation_reports_first_error(spark):
    valid = payload()
    payloads_by_error = {
        "bad_json": [
            *(None, b"", b"null", b"7", b'"text"', valid[:-1], b"[" + valid + b"]"),
            *(
                valid + suffix
                for suffix in (b" x", b"]", b"}", b",", valid, b"," + valid)
            ),
            valid + b',{"seal":1}]',
            valid.replace(b'"', b"'"),
            b"\xef\xbb\xbf" + valid,
            *map(
                payload_with_members,
                (
                    b"",
                    b'"session_id":"\xff"',
                    b'"session_id":NaN',
                    b'"session_id":"\t"',
                ),
            ),
            payload_with_members(b'"user_id":01'),
        ],
        "unknown_field": [payload(channel=None), valid.replace(b"user_id", b"User_Id")],
        "missing_field": [
            b"{}",
            payload(user=-1, item=None),
            payload_with_members(b'"event_ts":null'),
        ],
        "bad_user_id": [
            *(
                payload(user=value, item=-1)
                for value in (-1, "1", True, 1.0, 2**63, [1])
            ),
            payload(user=10**1_200),
            payload_with_members(b'"user_id":1e2'),
        ],
        "bad_item_id": [payload(item=-1, kind="tap")],
        "bad_event_type": [
            payload(kind=event_type, event_ts="now")
            for event_type in ("View", "view ", 1)
        ],
        "bad_event_ts": [
            payload(event_ts=ts) for ts in ("now", 1746500000, "2025-02-30")
        ],
        None: [
            b" " + valid + b"\n",
            payload(user=0, item=2**63 - 1),
            valid.replace(b"view", b"vi\\u0065w").replace(b"user_id", b"user\\u005fid"),
            b'{"user_id":-5,' + valid[1:],
            payload_with_members(b'"session_id":{"a":1,"a":2}'),
        ],
    }
    expected = {
        value: error for error, values in payloads_by_error.items() for value in values
    }
    expected |= {
        to_compact_payload(value): error for value, error in expected.items() if value
    }
    assert validate_payloads(spark, expected, "error") == expected


def test_session_id_is_null_unless_string(spark):
    strings = ['tab "two"\\ é', "", "a,:}", '"' + "1" * 1_200]
    session_ids = dict(zip(strings, strings)) | dict.fromkeys([7, None, (1,)])
    expected = {payload(session_id=raw): parsed for raw, parsed in session_ids.items()}
    expected |= {
        to_compact_payload(value): parsed for value, parsed in expected.items()
    }
    assert validate_payloads(spark, expected, "session_id") == expected


def test_messages_serialize_to_compact_json_in_utc(spark):
    events_df = event_log(spark, [(1, 2, "view", 0.25), (1, 2, "favorite", None)])
    template = (
        '{"user_id":1,"item_id":2,"event_type":"%s","event_ts":"%s","session_id":null}'
    )
    assert collect_by_key(
        events_df.withColumn("text", serialize_message(at(61.9))), "event_seq", "text"
    ) == {
        1: template % ("view", "2024-01-01T00:00:00.250000Z"),
        2: template % ("favorite", "2024-01-01T00:01:01Z"),
    }


def test_publish_round_trips_valid_events_and_rejects_invalid(spark, tmp_path):
    valid = [
        (0, 2**63 - 1, "view", 0.000001),
        (7, 0, "transaction", -2e9),
        (7, 0, "addtocart", 5),
    ]
    invalid = [(-1, 1, "view", 0), (1, None, "view", 0), (1, 1, None, 0)]
    topic = FileTopic(str(tmp_path / "topic"))
    rejects_store = publish_log(
        event_log(spark, valid + invalid), topic, tmp_path / "rejects", at(0)
    )

    decoded_df = validate_messages(topic.messages(spark)).filter(
        "string(msg_key) = string(user_id)"
    )
    assert collect_by_key(
        decoded_df, "producer_seq", "user_id", "item_id", "event_type", "event_ts"
    ) == {seq: (*event[:3], at(event[3])) for seq, event in enumerate(valid, start=1)}
    errors = collect_by_key(rejects_store.read("rejected"), "event_seq", "error")
    assert errors == {4: "bad_user_id", 5: "bad_item_id", 6: "bad_event_type"}


def test_kafka_options_subscribe_to_topic_or_assign_partition():
    topic_options = KafkaTopic("broker:9092", "events").read_options()
    partition_options = KafkaTopic(
        "broker:9092", "events", partition=0, start="latest"
    ).read_options()
    assert (topic_options["subscribe"], topic_options["startingOffsets"]) == (
        "events",
        "earliest",
    )
    assert (partition_options["assign"], partition_options["startingOffsets"]) == (
        '{"events": [0]}',
        "latest",
    )
    assert "subscribe" not in partition_options
