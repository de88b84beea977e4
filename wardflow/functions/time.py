"""Event-time helpers.

Device clocks send epoch milliseconds; the wards keep local wall time at a
fixed offset from UTC.  Local parts are computed from the epoch value with
integer arithmetic, so they do not depend on the session time zone and stay
inside generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local wall time of the wards: UTC+8.
DEFAULT_ZONE = "+08:00"

_DAY_MS = 86_400_000
_HOUR_MS = 3_600_000


def zone_offset_ms(zone: str | int | float = DEFAULT_ZONE) -> int:
    """Milliseconds east of UTC for a fixed offset such as ``'+08:00'``, ``'UTC+8'`` or ``8``."""
    if isinstance(zone, (int, float)):
        return int(round(zone * _HOUR_MS))
    z = zone.strip().upper()
    if z in ("UTC", "Z", "GMT"):
        return 0
    m = re.fullmatch(r"(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?", z)
    if not m:
        raise ValueError(f"unsupported zone {zone!r}: give a fixed offset such as '+08:00'")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * _HOUR_MS + int(m.group(3) or 0) * 60_000)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ts) -> Column:
    """Epoch milliseconds as a timestamp instant (null stays null)."""
    return F.timestamp_millis(_col(ts))


def _local_ms(ts, zone) -> Column:
    return _col(ts) + F.lit(zone_offset_ms(zone))


def local_date(ts, zone=DEFAULT_ZONE) -> Column:
    """Local calendar date (DATE) of an epoch-millisecond value."""
    days = F.floor(_local_ms(ts, zone) / F.lit(_DAY_MS)).cast("int")
    return F.date_from_unix_date(days)


def local_day(ts, zone=DEFAULT_ZONE) -> Column:
    """Local day as ``yyyy-MM-dd`` text."""
    return local_date(ts, zone).cast("string")


def local_hour_int(ts, zone=DEFAULT_ZONE) -> Column:
    return F.floor(F.pmod(_local_ms(ts, zone), F.lit(_DAY_MS)) / F.lit(_HOUR_MS)).cast("int")


def local_hour(ts, zone=DEFAULT_ZONE) -> Column:
    """Local hour as unpadded text: ``'6'``, not ``'06'``."""
    return local_hour_int(ts, zone).cast("string")


def local_timestamp(ts, zone=DEFAULT_ZONE) -> Column:
    """Local wall-clock time as TIMESTAMP_NTZ, for formatting with any pattern."""
    local = _local_ms(ts, zone)
    days = F.floor(local / F.lit(_DAY_MS)).cast("int")
    secs = (F.pmod(local, F.lit(_DAY_MS)) / F.lit(1000)).cast("decimal(18,3)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(days, F.lit(0), F.lit(0), secs)


def time_label(ts, pattern: str = "yyyyMMddHHmmss", zone=DEFAULT_ZONE) -> Column:
    """Format epoch milliseconds in local time, e.g. ``yyyyMMddHHmmss`` or ``yyyyMMdd/HH``."""
    return F.date_format(local_timestamp(ts, zone), pattern)


def processing_time(at: str | None = None) -> Column:
    """Processing time as text; a fixed value can be supplied for reproducible runs."""
    if at is not None:
        return F.lit(at)
    return F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSS")


def epoch_millis(ts) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(_col(ts))


def commit_of(ts, seconds: int = 60) -> Column:
    """Number of the fixed commit interval holding a timestamp: floor(epoch seconds / interval)."""
    return F.floor(F.unix_millis(_col(ts)) / F.lit(seconds * 1000)).cast("bigint")
