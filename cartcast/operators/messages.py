"""Serialize, validate and decode the live topic's JSON messages, in batch or streaming."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import (
    ColumnOrName,
    with_pushdown_barrier,
    first_true_name,
    bind_once,
    typed_literal,
)
from cartcast.functions.events import has_unknown_type
from cartcast.functions.text import parse_json_object
from cartcast.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    parse_iso_time,
)
from cartcast.operators.skew import repartition_small_input
from cartcast.schemas import MESSAGE_ID_COLUMNS, PAIR_KEYS

# Message fields, in serialization order.
REQUIRED_FIELDS = ("user_id", "item_id", "event_type", "event_ts")
FIELDS = (*REQUIRED_FIELDS, "session_id")

# Matches the exact output of ``serialize_message``, with no escapes and no id near the 64-bit limit.
_ID = r"(?:0|[1-9]\d{0,17})"
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_COMPACT_MESSAGE = (
    rf'^\{{"user_id":{_ID},"item_id":{_ID},"event_type":{_PLAIN_STRING},'
    rf'"event_ts":{_PLAIN_STRING},"session_id":(?:null|{_PLAIN_STRING})\}}\z'
)

# The JSON parser fails on longer numbers. Truncated to 40 digits, they are still too large for an id.
_MAX_NUMBER_LENGTH = 1_000
_STRING_OR_HUGE_NUMBER = r'(?s)("(?:[^"\\]++|\\.)*+"?)|(\d{40})\d++'


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the typed payload fields and ``error``, the rejection reason (null if valid).

    Nearly all messages use the compact format, which takes a fast path that skips the JSON parser.
    """
    text = F.col("text")
    payload, event_ts = _parsing_columns()
    is_long = F.octet_length(text) > _MAX_NUMBER_LENGTH
    truncated_text = F.regexp_replace(text, _STRING_OR_HUGE_NUMBER, "$1$2")
    return (
        repartition_small_input(messages)
        .withColumn("text", F.try_validate_utf8(F.col("msg_value").cast("string")))
        .withColumn("text", F.when(is_long, truncated_text).otherwise(text))
        .withColumn("pieces", F.when(text.rlike(_COMPACT_MESSAGE), F.split(text, '"')))
        .withColumn("parsed", payload)
        .select(
            *messages.columns,
            with_pushdown_barrier(payload=F.col("parsed"), event_ts=event_ts),
        )
        .select(*messages.columns, "payload.*", "event_ts")
        .select(
            *messages.columns,
            *FIELDS,
            F.coalesce("fault", _value_validation_error()).alias("error"),
        )
    )


def accepted_events(validated_messages: DataFrame) -> DataFrame:
    """Return the events from valid messages, with their partition and offset."""
    return validated_messages.filter("error IS NULL").select(
        *MESSAGE_ID_COLUMNS, "received_ts", *FIELDS
    )


def rejected_messages(validated_messages: DataFrame) -> DataFrame:
    """Return the invalid messages, with their raw bytes and rejection reason."""
    output_columns = (
        *MESSAGE_ID_COLUMNS,
        "received_ts",
        "msg_key",
        "msg_value",
        "error",
    )
    return validated_messages.filter("error IS NOT NULL").select(*output_columns)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode messages into typed events, dropping invalid ones."""
    return accepted_events(validate_messages(messages))


def send_validation_error(default_time: datetime) -> Column:
    """Return an outgoing event's validation error, or null. A null timestamp uses ``default_time``."""
    return _value_validation_error(_event_time_or_default(default_time))


def serialize_message(default_time: datetime) -> Column:
    """Serialize a valid event as compact JSON.

    A null timestamp is replaced with ``default_time``, truncated to whole seconds.
    """
    event_ts = _event_time_or_default(default_time)
    payload = F.struct(
        *PAIR_KEYS,
        "event_type",
        event_ts.alias("event_ts"),
        F.lit(None).cast("string").alias("session_id"),
    )

    def as_json(time_format: str) -> Column:
        options = {
            "timestampFormat": time_format,
            "timeZone": "UTC",
            "ignoreNullFields": "false",
        }
        return F.to_json(payload, options)

    return F.when(
        F.unix_micros(event_ts) % MICROS_PER_SECOND == 0,
        as_json("yyyy-MM-dd'T'HH:mm:ss'Z'"),
    ).otherwise(as_json("yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))


def _event_time_or_default(default_time: datetime) -> Column:
    return F.coalesce(
        "event_ts", timestamp_literal(default_time.replace(microsecond=0))
    )


@cache
def _parsing_columns() -> tuple[Column, Column]:
    """Build the payload and timestamp expressions, which are too large to rebuild per micro-batch."""
    tokens = F.col("pieces")
    payload = F.when(tokens.isNull(), _parse_json_payload(F.col("text"))).otherwise(
        _parse_compact_payload(tokens)
    )
    return payload, parse_iso_time(F.col("parsed.time_text"))


def _parse_compact_payload(tokens: Column) -> Column:
    """Parse a compact message, whose values are at fixed indexes after splitting on quotes."""
    user_id, item_id = (
        F.btrim(tokens[index], F.lit(":,")).cast("bigint") for index in (2, 4)
    )
    no_error = F.lit(None).cast("string")
    return _payload_struct(
        user_id, item_id, tokens[7], tokens[11], F.get(tokens, 15), no_error
    )


def _parse_json_payload(text: Column) -> Column:
    """Parse any message as JSON. Mistyped values become null; duplicate keys use the last value."""
    # Read the user, item and session ids as variants to prevent type coercion. The other fields
    # can be read as strings, since no non-string JSON value is a valid event type or timestamp.
    string_fields = ("event_type", "event_ts")
    field_ddls = (
        f"{name} {'string' if name in string_fields else 'variant'}" for name in FIELDS
    )
    parsed = F.struct(
        parse_json_object(text, *field_ddls).alias("values"),
        F.json_object_keys(text).alias("names"),
    )

    def build_payload(message: Column) -> Column:
        values = message["values"]
        names = message["names"]

        def get_typed_field(name: str, json_type: str) -> Column:
            type_matches = F.schema_of_variant(values[name]) == json_type
            return F.when(type_matches, values[name].try_cast(json_type))

        required_values = F.array(
            *(values[name].cast("string") for name in REQUIRED_FIELDS)
        )
        unknown_fields = F.array_except(names, typed_literal(FIELDS, "array<string>"))
        parse_error = first_true_name(
            {
                "bad_json": values.isNull() | names.isNull(),
                "unknown_field": F.size(unknown_fields) > 0,
                "missing_field": F.exists(required_values, F.isnull),
            }
        )
        user_id, item_id = (get_typed_field(name, "BIGINT") for name in PAIR_KEYS)
        session_id = get_typed_field("session_id", "STRING")
        return _payload_struct(
            user_id,
            item_id,
            values["event_type"],
            values["event_ts"],
            session_id,
            parse_error,
        )

    return bind_once(parsed, build_payload)


def _payload_struct(*values: Column) -> Column:
    names = (*PAIR_KEYS, "event_type", "time_text", "session_id", "fault")
    return F.struct(
        *(value.alias(name) for name, value in zip(names, values, strict=True))
    )


def _value_validation_error(event_ts: ColumnOrName = "event_ts") -> Column:
    """Return the first failed value check, or null. Shared by the producer and the consumer."""
    return first_true_name(
        {
            "bad_user_id": F.expr("user_id IS NULL OR user_id < 0"),
            "bad_item_id": F.expr("item_id IS NULL OR item_id < 0"),
            "bad_event_type": has_unknown_type(),
            "bad_event_ts": F.isnull(event_ts),
        }
    )
