"""Timestamp helpers: UTC conversion, ISO-8601 parsing and formatting, and durations."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, pmod, unix_micros, when, year

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)

# Date and time to the second, an optional fraction of up to six digits, then Z or an offset.
ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
)


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are treated as UTC, never as local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def instant(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return lit(to_utc(dt))


def format_iso_timestamp(dt: datetime) -> str:
    """`moment` the way locks write it, such as `2024-02-05T00:00:00.000Z`."""
    return to_utc(dt).isoformat(timespec="milliseconds").replace("+00:00", "Z")


def parse_instant(text: Column) -> Column:
    """Parse a timestamp matching `ISO_TIMESTAMP_PATTERN`. Return null if it is invalid or outside years 1 to 9999."""
    parsed = text.try_cast("timestamp")
    return when(
        text.rlike(ISO_TIMESTAMP_PATTERN) & year(parsed).between(1, 9999), parsed
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def elapsed_units(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Count whole `unit`s from `start` to a later `end`. Days are 24-hour periods, not calendar days."""
    return call_function(
        "div", unix_micros(end) - unix_micros(start), lit(to_microseconds(unit))
    )


def period_index(timestamp_col: Column | str, duration: timedelta) -> Column:
    """Return the index, counted from the epoch, of the period of length `duration` that contains `timestamp_col`."""
    epoch_micros = unix_micros(timestamp_col)
    period_micros = lit(to_microseconds(duration))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def in_time_range(timestamp_col: str, start: datetime, end: datetime) -> Column:
    """Check whether `timestamp_col` is in the half-open interval [`start`, `end`)."""
    return (col(timestamp_col) >= instant(start)) & (col(timestamp_col) < instant(end))
