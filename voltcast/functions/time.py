"""Time expressions that never depend on the session time zone.

Spark's timestamp subtraction and date casts follow the session zone, so 24
real hours across a clock change would come out as 23 or 25. Every
expression here works on absolute microseconds or names its zone explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
_ONE_MICRO = dt.timedelta(microseconds=1)


def elapsed(end: Column | str, start: Column | str) -> Column:
    """Exact signed elapsed time ``end - start`` as a day-to-second interval."""
    return F.lit(_ONE_MICRO) * (F.unix_micros(_c(end)) - F.unix_micros(_c(start)))


def elapsed_micros(end: Column | str, start: Column | str) -> Column:
    """Exact signed microseconds from ``start`` to ``end``."""
    return F.unix_micros(_c(end)) - F.unix_micros(_c(start))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / MICROS_PER_DAY).cast("int"))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant in a named time zone.

    ``from_utc_timestamp`` shifts the microseconds so that their UTC reading is
    the zone's wall clock; the UTC date of that reading is the local date.
    """
    return utc_date(F.from_utc_timestamp(_c(ts), zone))


def local_midnight(day: Column | str, zone: str) -> Column:
    """Instant at which a calendar day starts in a named time zone."""
    d = _c(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(zone))


def parse_utc_minutes(text: Column | str) -> Column:
    """``2026-07-21T00:00`` (no offset, meaning UTC) as an instant."""
    return F.to_timestamp(F.concat(_c(text), F.lit("Z")), "yyyy-MM-dd'T'HH:mmX")


def parse_offset_minutes(text: Column | str) -> Column:
    """``2026-10-25T02:00+02:00`` as the instant it denotes with its own offset."""
    return F.to_timestamp(_c(text), "yyyy-MM-dd'T'HH:mmXXX")


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x
