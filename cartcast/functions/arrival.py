"""Expressions for ordering and filtering topic messages by arrival position."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.schemas import MESSAGE_ID_COLUMNS

# A position holds the values of these three columns, as a list so it survives a JSON round trip.
ARRIVAL_POSITION_COLUMNS = ("received_micros", *MESSAGE_ID_COLUMNS)
ArrivalPosition = list[int]


def arrival_position() -> Column:
    """Return a message's arrival position as a struct."""
    return F.struct(
        F.unix_micros("received_ts").alias(ARRIVAL_POSITION_COLUMNS[0]),
        *MESSAGE_ID_COLUMNS,
    )


def to_arrival_position(collected: Sequence[int] | None) -> ArrivalPosition | None:
    """Convert a collected ``arrival_position`` struct to a list, passing None through."""
    return collected and list(collected)


def arrived_between(
    start: ArrivalPosition | None, end: ArrivalPosition | None
) -> Column:
    """Check whether ``ARRIVAL_POSITION_COLUMNS`` fall in ``[start, end)``; None means unbounded.

    Columns are compared individually because struct comparisons prevent Parquet data skipping.
    """

    def build_less_than_sql(position: ArrivalPosition) -> str:
        time, partition, offset = (
            f"{name} {{0}} {n}L" for name, n in zip(ARRIVAL_POSITION_COLUMNS, position)
        )
        condition = offset.format("<")
        for template in partition, time:
            condition = (
                f"({template.format('<')} OR {template.format('<=')} AND {condition})"
            )
        return condition

    return F.expr(
        f"NOT {build_less_than_sql(start) if start else 'false'} AND {build_less_than_sql(end) if end else 'true'}"
    )
