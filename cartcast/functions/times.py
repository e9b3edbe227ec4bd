"""Timestamp arithmetic and parsing in UTC, with microsecond precision."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.functions.columns import ColumnOrName
from cartcast.schemas import NO_HISTORY_SENTINEL

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Stored timestamps must also fit in int64 nanoseconds, which most dataframe libraries use.
MAX_EPOCH_MILLIS = 9_223_372_036_854
FIRST_STORED_YEAR, LAST_STORED_YEAR = 1678, 2261

# Epoch values in the online store are read as seconds below this magnitude, else as nanoseconds.
EPOCH_SECONDS_LIMIT = 10**11

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d"
    rf"(?:[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
)
_EPOCH_NUMBER_PATTERN = r"^-?\d+(?:\.\d+)?\z"


def ensure_timezone(dt: datetime) -> datetime:
    """Return a timezone-aware datetime, treating naive input as UTC."""
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (ensure_timezone(dt) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime | None) -> Column:
    """Build a timestamp literal."""
    return F.expr(f"timestamp_micros({'NULL' if dt is None else to_micros(dt)})")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / float(MICROS_PER_SECOND)


def seconds_since(last_event_ts: ColumnOrName, as_of_ts: ColumnOrName) -> Column:
    """Return the seconds since an entity's last event, clamped at 0, or -1 if it has no events."""
    elapsed = F.greatest(seconds_between(last_event_ts, as_of_ts), F.lit(0.0))
    return F.when(F.isnull(last_event_ts), NO_HISTORY_SENTINEL).otherwise(elapsed)


def period_index(time: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains ``time``."""
    micros = F.unix_micros(time)
    period_micros = F.lit(period_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC calendar date of ``time``."""
    return F.date_from_unix_date(period_index(time, SECONDS_PER_DAY).cast("int"))


def utc_week_start(time: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the UTC week containing ``time``."""
    return F.date_sub(utc_date(time), F.weekday(utc_date(time)))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or return null if out of range."""
    return F.timestamp_millis(
        F.when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)
    )


def parse_iso_time(text: Column) -> Column:
    """Strictly parse an ISO 8601 string as a timestamp, or return null if invalid.

    Accepts a valid date, alone or followed by ``T`` or a space, ``HH:MM:SS``, optional fractional
    seconds and an optional ``Z`` or ``+HH:MM`` offset. The default zone is UTC. A plain cast is
    unsuitable: it accepts ``2025`` and uses the session time zone when there is no offset.
    """
    sign, length = text.substr(-6, 1), F.length(text)
    has_offset = (length > 19) & sign.isin("+", "-")
    offset = _parse_clock_seconds(text.substr(-5, 5)) * F.when(
        sign == "-", -1
    ).otherwise(1)
    zone_length = F.when(has_offset, 6).otherwise(text.endswith("Z").cast("int"))

    days = F.unix_date(text.substr(1, 10).try_cast("date")).cast("bigint")
    local_seconds = days * SECONDS_PER_DAY + _parse_clock_seconds(text.substr(12, 8))
    utc_seconds = local_seconds - F.when(has_offset, offset).otherwise(0)
    fraction = text.substr(F.lit(21), length - zone_length - 20)
    micros = utc_seconds * MICROS_PER_SECOND + _parse_fraction_micros(fraction)
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), F.timestamp_micros(micros))


def parse_stored_time(text: Column) -> Column:
    """Parse an online store timestamp (epoch or ISO 8601); null if invalid or out of range."""
    integer_part = F.regexp_extract(text, r"\d+", 0).try_cast("bigint")
    fraction = F.regexp_extract(text, r"\.(\d+)", 1)
    abs_micros = F.when(
        integer_part < EPOCH_SECONDS_LIMIT,
        integer_part * MICROS_PER_SECOND + _parse_fraction_micros(fraction),
    ).otherwise(F.call_function("div", integer_part, F.lit(1000)))
    epoch_ts = F.timestamp_micros(
        abs_micros * F.when(text.startswith("-"), -1).otherwise(1)
    )
    parsed_ts = F.when(text.rlike(_EPOCH_NUMBER_PATTERN), epoch_ts).otherwise(
        parse_iso_time(text)
    )
    lower_bound = timestamp_literal(datetime(FIRST_STORED_YEAR, 1, 1))
    upper_bound = timestamp_literal(datetime(LAST_STORED_YEAR + 1, 1, 1))
    return F.when((parsed_ts >= lower_bound) & (parsed_ts < upper_bound), parsed_ts)


def _parse_clock_seconds(time_str: Column) -> Column:
    """Convert ``HH:MM:SS``, ``HH:MM`` or an empty string to total seconds."""
    padded = F.rpad(time_str, 8, "0")
    hours, minutes, seconds = (
        padded.substr(start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return hours * SECONDS_PER_HOUR + minutes * 60 + seconds


def _parse_fraction_micros(digits: Column) -> Column:
    """Convert fractional-second digits to microseconds, truncating any extra precision."""
    return F.rpad(digits, 6, "0").try_cast("bigint")
