"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds. Unlike ``INTERVAL 1 DAY``, it is unaffected by daylight saving time."""
    return F.expr(f"make_interval(0, 0, 0, 0, 0, 0, {count})")


def interval_start(timestamp: Column | str, interval_seconds: int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned interval of ``interval_seconds``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, interval_seconds))


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset, truncated to microseconds; return null for any other text."""
    return F.when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))
