"""Timestamp, date and time window helpers, all in UTC."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltline.functions.columns import as_column

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY = timedelta(days=1)

# Regex fragments for an ISO-8601 timestamp in extended format.
_DATETIME_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Largest timestamp in epoch seconds, minus one day of headroom so that shifting or windowing cannot overflow.
_MAX_EPOCH_SECONDS = (1 << 63) // 1_000_000 - 86_400


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_millis(timestamp: datetime) -> int:
    """Convert a timestamp to milliseconds since the epoch."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def utc_midnight(day: date) -> datetime:
    """Return 00:00 UTC on the given date."""
    return datetime.combine(day, time(), UTC)


def clock_or_now(clock: datetime | None) -> datetime:
    """Return ``clock``, defaulting to the current time. Call once per job so that all writes share one timestamp."""
    if clock is not None and clock.tzinfo is None:
        raise ValueError(f"the clock {clock} has no time zone")
    return clock or datetime.now(UTC)


def window_start(timestamp: Column | str, window_duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(window_duration)))
    )


def utc_day_sql(timestamp_expr: str) -> str:
    """Build a SQL expression for the UTC date of a timestamp. A cast to date would use the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400)))"


def utc_day(timestamp_expr: str) -> Column:
    """Return the UTC date of a timestamp column or SQL expression."""
    return F.expr(utc_day_sql(timestamp_expr))


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, or null if the value is out of range."""
    seconds = as_column(seconds)
    return F.timestamp_seconds(
        F.when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def parse_iso_instant(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp with microsecond precision, or null if invalid. The offset defaults to UTC."""
    text = as_column(text)
    with_seconds = F.regexp_replace(
        text, rf"\A({_DATETIME_MINUTE_PATTERN})(?!:)", "$1:00"
    )
    normalized = (
        F.when(
            text.rlike(
                rf"\A{_DATETIME_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATETIME_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?\z"),
            F.concat(with_seconds, F.lit("Z")),
        )
        .when(
            text.rlike(rf"\A{_DATETIME_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            with_seconds,
        )
    )
    return normalized.try_cast("timestamp")


def format_iso_instant(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2026-03-02T14:30:00.000000+00:00``. ``date_format`` does not accept a time zone."""
    timestamp = as_column(timestamp)
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))
