"""UTC calendar arithmetic that does not depend on the session time zone.

Reports are defined on UTC dates.  ``CAST(ts AS DATE)`` would follow
``spark.sql.session.timeZone``; these helpers work on epoch microseconds, so
the result is the same in any session.  Date filters are written as timestamp
ranges with zone-aware literals, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def as_date(value) -> dt.date:
    """A ``date`` from a date or ISO text such as ``"2021-11-20"``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(day) -> dt.datetime:
    """Midnight UTC at the start of ``day`` as an aware datetime."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date((_floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY))
                                 .cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_HOUR))


def utc_minute(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC minute."""
    return F.timestamp_micros(_floor_micros(ts, MICROS_PER_MINUTE))


def on_utc_day(ts: Column, day) -> Column:
    """``ts`` falls on UTC date ``day`` (a pushable timestamp range)."""
    start = utc_midnight(day)
    return (ts >= F.lit(start)) & (ts < F.lit(start + dt.timedelta(days=1)))


def from_utc_day(ts: Column, day) -> Column:
    """``ts`` falls on UTC date ``day`` or later."""
    return ts >= F.lit(utc_midnight(day))


def between_utc_days(ts: Column, first, last) -> Column:
    """``ts`` falls on a UTC date from ``first`` to ``last`` inclusive."""
    return (ts >= F.lit(utc_midnight(first))) & \
        (ts < F.lit(utc_midnight(as_date(last) + dt.timedelta(days=1))))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def shift_to_zone(ts: Column, zone: str) -> Column:
    """Relabel a UTC instant with the wall time of ``zone``.

    The result is the instant plus the zone's UTC offset in force at that
    instant, which is how the card stream turns event time into local time.
    """
    return F.from_utc_timestamp(ts, zone)


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds (microsecond precision)."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def iso_utc(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text without an offset, in any session time zone.

    Six digits of the second follow a point only if they are not all zero.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))

    def part(unit: int, size: int) -> Column:
        return F.lpad((F.call_function("div", micros, F.lit(unit)) % size).cast("string"), 2, "0")

    time = F.concat_ws(":", part(MICROS_PER_HOUR, 24), part(MICROS_PER_MINUTE, 60), part(1_000_000, 60))
    rest = micros % 1_000_000
    fraction = F.when(rest > 0, F.concat(F.lit("."), F.lpad(rest.cast("string"), 6, "0"))).otherwise("")
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), time, fraction)
