"""Helpers for filtering, appending to and querying the event log."""

from datetime import datetime

from pyspark.sql import DataFrame

from cartcast.functions.events import has_required_fields
from cartcast.functions.times import from_micros
from cartcast.schemas import PAIR_KEYS


def usable_events(event_log: DataFrame) -> DataFrame:
    """Return the events with a user, an item and a timestamp, keeping all types and duplicates.

    Operators that take an ``events`` argument expect this filter to have been applied.
    """
    return event_log.filter(has_required_fields())


def append_events(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Union both sets of events. On timestamp ties, new events sort last and by item, so their
    order does not depend on their source files. ``event_seq`` becomes a two-field struct.
    """
    columns = (*PAIR_KEYS, "event_type", "event_ts")
    return events.selectExpr(
        *columns, "struct(0 AS part, event_seq AS place) AS event_seq"
    ).union(new_events.selectExpr(*columns, "struct(1 AS part, item_id AS place)"))


def earliest_time(events: DataFrame) -> datetime | None:
    """Return the earliest event time, or None if there are no events."""
    return from_micros(events.selectExpr("unix_micros(min(event_ts))").first()[0])


def latest_time(events: DataFrame) -> datetime | None:
    """Return the latest event time, or None if there are no events."""
    return from_micros(events.selectExpr("unix_micros(max(event_ts))").first()[0])
