"""Event time and the date/hour keys derived from it.

All keys are computed from epoch arithmetic on the instant, so they do not
depend on the session time zone: a time zone is always an explicit argument.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range a
# Spark timestamp can hold.  Epochs outside it (for example a value sent in
# milliseconds or microseconds) give a NULL event time instead of an error.
EPOCH_MIN = -62135596800
EPOCH_MAX = 253402300799

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(epoch_seconds: Column | str) -> Column:
    """Instant of an epoch in seconds; NULL when NULL or out of range."""
    e = _col(epoch_seconds)
    return F.when(e.between(EPOCH_MIN, EPOCH_MAX), F.timestamp_seconds(e))


def wall_clock_micros(ts: Column | str, tz: str = "UTC") -> Column:
    """Microseconds since 1970-01-01 of the wall-clock reading of ``ts`` in ``tz``.

    Both passes through a repeated daylight-saving hour read the same hour,
    and the result is the same whatever the session time zone is.
    """
    t = _col(ts)
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return F.unix_micros(t)
    return F.unix_micros(F.from_utc_timestamp(t, tz))


def local_date(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of ``ts`` in ``tz``; the day ends at local midnight."""
    micros = wall_clock_micros(ts, tz)
    return F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))


def local_hour(ts: Column | str, tz: str = "UTC") -> Column:
    """Hour 0-23 of ``ts`` in ``tz``."""
    micros = wall_clock_micros(ts, tz)
    return F.pmod(F.floor(micros / _MICROS_PER_HOUR), F.lit(24)).cast("int")


def date_key(d: Column | str) -> Column:
    """'yyyy-MM-dd' text of a date column."""
    return _col(d).cast("string")


def hour_key(h: Column | str) -> Column:
    """Two-digit 'HH' text of an hour column."""
    return F.lpad(_col(h).cast("string"), 2, "0")


def hour_bucket(ts: Column | str, tz: str = "UTC") -> tuple[Column, Column]:
    """('yyyy-MM-dd', 'HH') text keys of ``ts`` in ``tz``; text order is time order."""
    return date_key(local_date(ts, tz)), hour_key(local_hour(ts, tz))


def utc_hour_start(ts: Column | str) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def lag_seconds(later: Column | str, earlier: Column | str) -> Column:
    """Floor of (later - earlier) in whole seconds; negative when ``later`` is earlier."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / 1_000_000).cast("long")
