"""Tests for parsing timestamps, integers and CSV lines. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from cartcast.functions import events, text, times
from tests.builders import at, make_df, collect_rows


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def check(spark, column_fn, cases, data_type="string"):
    df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    assert (
        dict(
            collect_rows(df.select("value", column_fn(F.col("value")).alias("result")))
        )
        == cases
    )


def test_parse_iso_time_is_strict_and_defaults_to_utc(spark):
    valid = {
        "2024-02-29": utc_datetime(2024, 2, 29),
        "2025-03-09T02:30:00": utc_datetime(2025, 3, 9, 2, 30),
        "2025-05-06 10:00:00.5": utc_datetime(2025, 5, 6, 10, 0, 0, 500_000),
        "2025-05-06T10:00:00.123456999Z": utc_datetime(2025, 5, 6, 10, 0, 0, 123_456),
        "2025-05-06T00:00:00+05:30": utc_datetime(2025, 5, 5, 18, 30),
        "2025-05-06T00:00:00-00:30": utc_datetime(2025, 5, 6, 0, 30),
        "2025-05-06T00:00:00-23:59": utc_datetime(2025, 5, 6, 23, 59),
        "1969-12-31T23:59:59.25Z": utc_datetime(1969, 12, 31, 23, 59, 59, 250_000),
    }
    invalid = """now 2025 2025-02-29 2025-13-01 0000-01-01 2025-5-6 20250506 2025-05-06Z
        2025-05-06T10:00 2025-05-06T24:00:00 2025-05-06T23:59:60 2025-05-06T10:00:00.
        2025-05-06t10:00:00 2025-05-06T10:00:00+0530 2025-05-06T10:00:00+24:00 ２０２５-05-06""".split()
    empty_or_padded = [None, "", " 2025-05-06", "2025-05-06\n"]
    check(spark, times.parse_iso_time, valid | dict.fromkeys(invalid + empty_or_padded))


def test_parse_stored_time_accepts_seconds_nanoseconds_or_iso(spark):
    valid = {
        "1704067200": utc_datetime(2024, 1, 1),
        "0001704067200.1234569": utc_datetime(2024, 1, 1, 0, 0, 0, 123_456),
        "-0.5": utc_datetime(1969, 12, 31, 23, 59, 59, 500_000),
        "100000000000": utc_datetime(1970, 1, 1, 0, 1, 40),
        "1704067200000": utc_datetime(1970, 1, 1, 0, 28, 24, 67_200),
        "1704067200123456789.9": utc_datetime(2024, 1, 1, 0, 0, 0, 123_456),
        "1678-01-01": utc_datetime(1678, 1, 1),
        "2261-12-31T23:59:59Z": utc_datetime(2261, 12, 31, 23, 59, 59),
    }
    invalid = [None, "", "unknown", " 5", "+5", "1e9", "5.", "99999999999", "9" * 40]
    out_of_range = ["1677-12-31", "2262-01-01", "9223372036854775807"]
    check(spark, times.parse_stored_time, valid | dict.fromkeys(invalid + out_of_range))


def test_out_of_range_epoch_millis_are_null(spark):
    cases = {
        -1500: utc_datetime(1969, 12, 31, 23, 59, 58, 500_000),
        times.MAX_EPOCH_MILLIS: utc_datetime(2262, 4, 11, 23, 47, 16, 854_000),
        times.MAX_EPOCH_MILLIS + 1: None,
        -(2**63): None,
    }
    check(spark, times.from_epoch_millis, cases, "bigint")


def test_utc_date_handles_pre_epoch_timestamps(spark):
    cases = {
        at(0): date(2024, 1, 1),
        utc_datetime(1969, 12, 31, 23, 59, 59): date(1969, 12, 31),
        None: None,
    }
    check(spark, times.utc_date, cases, "timestamp")


def test_recency_is_never_negative_unless_missing(spark):
    def compute_recency(last_event_ts):
        return times.seconds_since(last_event_ts, times.timestamp_literal(at(10)))

    check(spark, compute_recency, {at(8.5): 1.5, at(11): 0.0, None: -1.0}, "timestamp")


def test_parse_integer_rejects_malformed_and_overflowing_values(spark):
    valid = {" 12 ": 12, "+007": 7, "-9223372036854775808": -(2**63)}
    invalid = [
        None,
        "",
        "1.0",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "١",
        "9223372036854775808",
        "-",
    ]
    check(spark, text.parse_integer, valid | dict.fromkeys(invalid))


def test_csv_fields_round_trip(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a," é', k=rng.randint(0, 4)))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(300)
    ]
    records.append(['long, "quoted" ' * 20_000, "end"])
    cases = {}
    for record in records:
        line = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(
            line, quoting=quoting, lineterminator=rng.choice(["", "\r"])
        ).writerow(record)
        cases[line.getvalue()] = record
    check(
        spark, lambda line: F.transform(text.split_csv_line(line), text.unquote), cases
    )


def test_event_weight_defaults_to_one_without_exact_type_match(spark):
    cases = {
        "view": 1,
        "addtocart": 3,
        "transaction": 5,
        "transaction ": 1,
        "other": 1,
        None: 1,
    }
    types_df = make_df(spark, [(name,) for name in cases], "event_type string")
    assert (
        dict(collect_rows(types_df.select("event_type", events.event_weight())))
        == cases
    )


def test_user_item_key_requires_both_ids(spark):
    pairs_df = make_df(
        spark, [(-1, 5_000_000_000), (1, None)], "user_id bigint, item_id bigint"
    )
    keys = collect_rows(pairs_df.select(events.entity_key("user_item")))
    assert keys == [("user_item:-1:5000000000",), (None,)]
