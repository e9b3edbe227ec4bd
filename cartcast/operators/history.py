"""Point-in-time history features and next-purchase times for events and requests.

Both are computed as running aggregates over a timeline. Requests are unioned with the events
instead of being joined to them, so the cost stays linear even for hot user or item keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.columns import ColumnOrName, alias_columns, union_all
from cartcast.functions.events import is_purchase
from cartcast.functions.times import seconds_between, seconds_since
from cartcast.operators.skew import RunningAggregate, with_running_aggregates
from cartcast.schemas import (
    ARRIVAL_ORDER,
    COUNT_FEATURES,
    ENTITY_KEYS,
    LOG_ORDER,
    MESSAGE_ID_COLUMNS,
    PAIR_KEYS,
    PURCHASE,
    RECENCY_FEATURES,
)

# Sorts by arrival order, so its maximum holds the event time of the last message to arrive.
LAST_ARRIVAL = f"struct({', '.join(ARRIVAL_ORDER)}, event_ts)"

# The user-item window follows the user window so it can reuse that partitioning without a shuffle.
_WINDOW_KIND_ORDER = ("user", "user_item", "item")

_PURCHASE_TIME = f"if(event_type = '{PURCHASE}', event_ts, NULL)"
_LATER_PURCHASE = RunningAggregate(
    "later_purchase_ts", PAIR_KEYS, "min", _PURCHASE_TIME, later=True, rising=True
)


def feature_columns(
    count_sql: str, last_event_sql: str, clock: ColumnOrName
) -> dict[str, Column]:
    """Build the six history features, keyed by name. Shared by training and all serving paths.

    ``count_sql`` and ``last_event_sql`` are SQL templates; ``{kind}`` is replaced by the entity kind.
    """
    counts = {
        name: F.expr(f"coalesce({count_sql.format(kind=kind)}, 0)")
        for kind, name in COUNT_FEATURES.items()
    }
    recencies = {
        name: seconds_since(F.expr(last_event_sql.format(kind=kind)), clock)
        for kind, name in RECENCY_FEATURES.items()
    }
    return counts | recencies


def entity_running_aggregates(
    counted: str = "1", latest: str = "event_ts"
) -> list[RunningAggregate]:
    """Define ``<kind>_seen`` (sum of ``counted``) and ``<kind>_latest`` (max of ``latest``) per entity."""
    return [
        aggregate
        for kind in _WINDOW_KIND_ORDER
        for aggregate in (
            RunningAggregate(f"{kind}_seen", ENTITY_KEYS[kind], "sum", counted),
            RunningAggregate(f"{kind}_latest", ENTITY_KEYS[kind], "max", latest),
        )
    ]


def with_history(events: DataFrame) -> DataFrame:
    """Add the six history features as of just before each event, and its next purchase.

    The next purchase is defined as in ``with_next_purchase``. It reuses the user-item shuffle, and
    Spark prunes any columns that are not selected downstream.
    """
    features = feature_columns("{kind}_seen", "{kind}_latest", "event_ts")
    windowed = with_running_aggregates(
        events, LOG_ORDER, [*entity_running_aggregates(), _LATER_PURCHASE]
    )
    return windowed.select(
        *events.columns, *alias_columns(features | _next_purchase_columns())
    )


def with_next_purchase(
    events: DataFrame, order_by: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Add ``next_purchase_ts`` and ``seconds_to_purchase``; both are null if no purchase follows.

    The next purchase is the user-item pair's first at or after the event when sorted by
    ``order_by``, so a purchase is its own next purchase.
    """
    windowed = with_running_aggregates(events, order_by, [_LATER_PURCHASE])
    return windowed.select(*events.columns, *alias_columns(_next_purchase_columns()))


def with_history_as_of(
    requests: DataFrame, events: DataFrame, clock: str = "as_of"
) -> DataFrame:
    """Add the six history features from events strictly before each request's ``clock`` timestamp.

    Also adds ``next_purchase_ts``: the user-item pair's first purchase at or after that time.
    """
    aggregates = [*entity_running_aggregates(counted="is_event"), _LATER_PURCHASE]
    features = feature_columns("{kind}_seen", "{kind}_latest", "moment")
    return _aggregate_as_of(
        requests, F.col(clock), events, "event_ts", aggregates
    ).select(
        "probe.*",
        *alias_columns(features),
        F.col(_LATER_PURCHASE.name).alias("next_purchase_ts"),
    )


def with_arrivals_as_of(
    requests: DataFrame, messages: DataFrame, clock: str = "as_of"
) -> DataFrame:
    """Add the six history features from live state just before each request's ``clock`` timestamp.

    Live state covers the messages received by then, and computes recency from the last to arrive.
    """
    aggregates = entity_running_aggregates(
        counted="is_event", latest=f"if(is_event = 1, {LAST_ARRIVAL}, NULL)"
    )
    features = feature_columns("{kind}_seen", "{kind}_latest.event_ts", "moment")
    timeline = _aggregate_as_of(
        requests, F.col(clock), messages, "received_ts", aggregates
    )
    return timeline.select("probe.*", *alias_columns(features))


def with_purchase_after(
    requests: DataFrame, events: DataFrame, clock: str
) -> DataFrame:
    """Add ``next_purchase_ts``: the user-item pair's first purchase strictly after ``clock``."""
    next_microsecond = F.timestamp_micros(F.unix_micros(clock) + 1)
    purchases = events.filter(is_purchase())
    timeline = _aggregate_as_of(
        requests, next_microsecond, purchases, "event_ts", [_LATER_PURCHASE]
    )
    return timeline.select(
        "probe.*", F.col(_LATER_PURCHASE.name).alias("next_purchase_ts")
    )


def _next_purchase_columns() -> dict[str, Column]:
    purchase_ts = F.when(is_purchase(), F.col("event_ts")).otherwise(
        F.col(_LATER_PURCHASE.name)
    )
    return {
        "next_purchase_ts": purchase_ts,
        "seconds_to_purchase": seconds_between("event_ts", purchase_ts),
    }


def _aggregate_as_of(
    requests: DataFrame,
    clock: Column,
    events: DataFrame,
    event_time_col: str,
    aggregates: list[RunningAggregate],
) -> DataFrame:
    """Compute ``aggregates`` over requests and events, returning the requests (as struct ``probe``).

    On timestamp ties, requests sort before events. ``tie`` does not affect the results; it allows
    a heavily skewed timestamp to be split into slices.
    """
    request_rows = requests.select(
        *PAIR_KEYS,
        clock.alias("moment"),
        F.lit(0).alias("is_event"),
        F.hash(*requests.columns).alias("tie"),
        F.struct(*requests.columns).alias("probe"),
    )
    id_columns = [
        name for name in ("event_seq", *MESSAGE_ID_COLUMNS) if name in events.columns
    ]
    event_rows = events.withColumns(
        {
            "moment": F.col(event_time_col),
            "is_event": F.lit(1),
            "tie": F.hash(*PAIR_KEYS, *id_columns),
        }
    )
    timeline = union_all([request_rows, event_rows])
    return with_running_aggregates(
        timeline, ["moment", "is_event", "tie"], aggregates
    ).filter("is_event = 0")
