"""Spark SQL date and time expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

COMPACT_FORMAT = "yyyyMMddHHmmss"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MICROSECOND = timedelta(microseconds=1)


def resolve_datetime(dt: datetime | None) -> datetime:
    """Return a timezone-aware datetime, treating naive values as UTC and ``None`` as now."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def to_micros(dt: datetime) -> int:
    return (resolve_datetime(dt) - _EPOCH) // _MICROSECOND


def from_micros(micros: int) -> datetime:
    return _EPOCH + micros * _MICROSECOND


def timestamp_literal(dt: datetime | None) -> str:
    """Build a timestamp literal, using the current time if ``dt`` is ``None``."""
    return f"timestamp_micros({to_micros(resolve_datetime(dt))}L)"


def parse_compact(text: str) -> str:
    """Parse exactly 14 digits (yyyyMMddHHmmss) as a UTC timestamp, yielding null if invalid."""
    return (
        f"if(octet_length({text}) = 14 AND NOT startswith({text}, '0000'), "
        f"try_to_timestamp(concat({text}, 'Z'), '{COMPACT_FORMAT}X'), NULL)"
    )


def format_compact(timestamp: str, pattern: str = COMPACT_FORMAT) -> str:
    """Format a timestamp as a string in UTC."""
    # Use to_csv because it is the built-in formatter that accepts an explicit time zone.
    options = f"map('timestampFormat', '{pattern}', 'timeZone', 'UTC')"
    return f"if({timestamp} IS NULL, NULL, to_csv(struct({timestamp}), {options}))"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({period_index(timestamp, SECONDS_PER_DAY)}))"


def hour_of_day(timestamp: str) -> str:
    return f"int(pmod({period_index(timestamp, SECONDS_PER_HOUR)}, 24))"


def hour_key(timestamp: str) -> str:
    """Convert a timestamp to an integer key in yyyyMMddHH format."""
    return f"try_cast({format_compact(timestamp, 'yyyyMMddHH')} AS int)"


def period_index(timestamp: str, period_seconds: int) -> str:
    """Count the whole periods of the given length between the Unix epoch and the timestamp."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds})"


def seconds_between(start: str, end: str) -> str:
    """Compute whole seconds from ``start`` to ``end``, rounding towards negative infinity."""
    micros = f"(unix_micros({end}) - unix_micros({start}))"
    return f"(({micros} - pmod({micros}, 1000000)) div 1000000)"
