"""Epoch seconds to wall-clock times, look-back bounds and file days.

All results are ``TIMESTAMP_NTZ`` wall-clock values computed by exact integer
arithmetic on microseconds, so they do not depend on the session time zone.
Only the final instant-to-local step consults the zone, through
``convert_timezone`` from UTC, which is unambiguous.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
# The 52-week look-back of the attribution, in wall-clock days.
LOOKBACK_DAYS = 364
# Epoch seconds of 0001-01-01 and 10000-01-01 (UTC), widened by a day so that a
# local time in any zone can still be range-checked after conversion.
_MIN_EPOCH = -62135596800 - 86400
_MAX_EPOCH = 253402300800 + 86400
# Second-resolution text of the look-back bounds.
BOUND_FORMAT = "yyyy-MM-dd:HH:mm:ss"


def epoch_micros(seconds: Column) -> Column:
    """Epoch seconds (double) to whole microseconds, rounding halves to even.

    Whole seconds and the fraction are rounded separately, as Python's
    ``datetime.fromtimestamp`` does, so ``1704239999.9999998`` becomes
    ``1704240000000000``.  Null for values outside the supported years.
    """
    whole = F.floor(seconds)
    frac_us = F.bround((seconds - whole) * F.lit(1e6), 0)
    in_range = (seconds >= F.lit(float(_MIN_EPOCH))) & (seconds <= F.lit(float(_MAX_EPOCH)))
    return F.when(
        in_range,
        whole.cast("bigint") * F.lit(MICROS_PER_SECOND) + frac_us.cast("bigint"),
    )


def utc_wall_clock(micros: Column) -> Column:
    """Microseconds since the epoch as the UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def naive_micros(time: Column | str) -> Column:
    """The inverse of ``utc_wall_clock``: wall-clock time as microseconds, whatever the session's zone."""
    t = F.col(time) if isinstance(time, str) else time
    seconds = F.hour(t) * 3_600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)
    return F.unix_date(t.cast("date")) * F.lit(86_400 * MICROS_PER_SECOND) + (seconds * MICROS_PER_SECOND).cast("bigint")


def micros_to_local(micros: Column, zone: str) -> Column:
    """Microseconds since the epoch as wall-clock time in ``zone``."""
    ntz = utc_wall_clock(micros)
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ntz)


def instant_to_local(ts: Column, zone: str) -> Column:
    """A ``TIMESTAMP`` instant as wall-clock ``TIMESTAMP_NTZ`` in ``zone``."""
    return micros_to_local(F.unix_micros(ts), zone)


def epoch_to_local(seconds: Column, zone: str = "UTC") -> Column:
    """Epoch seconds as local wall-clock time, rounded to microseconds."""
    return micros_to_local(epoch_micros(seconds), zone)


def probe_time(seconds: Column, zone: str = "UTC") -> Column:
    """The local time with the fraction of a second dropped (after rounding)."""
    return drop_fraction(epoch_to_local(seconds, zone), epoch_micros(seconds))


def drop_fraction(local: Column, micros: Column) -> Column:
    """Cut a local time to whole seconds, given its epoch microseconds.

    Zone offsets are whole seconds, so the local fraction is the epoch's.
    """
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(MICROS_PER_SECOND)), local)


def lookback_start(probe: Column, days: int = LOOKBACK_DAYS) -> Column:
    """``probe`` minus ``days`` wall-clock days, same time of day."""
    return probe - F.make_dt_interval(F.lit(days))


def bound_text(ts: Column) -> Column:
    """``yyyy-MM-dd:HH:mm:ss`` text of a wall-clock time."""
    return F.date_format(ts, BOUND_FORMAT)


def local_date(ts: Column) -> Column:
    return ts.cast("date")


def day_text(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM-dd")


def valid_epoch(seconds: Column, zone: str = "UTC", local: Column | None = None) -> Column:
    """True when the time is present, non-zero, finite and lands in years 1-9999.

    ``local`` may pass an already computed ``epoch_to_local(seconds, zone)``.
    """
    if local is None:
        local = epoch_to_local(seconds, zone)
    year = F.year(local)
    return (
        seconds.isNotNull()
        & (seconds != F.lit(0.0))
        & ~F.isnan(seconds)
        & local.isNotNull()
        & (year >= 1)
        & (year <= 9999)
    )
