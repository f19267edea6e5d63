"""Event-time arithmetic on epoch microseconds.

Windows, days and weeks are computed from epoch microseconds, so results are in
UTC whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}


def micros(spec: str | int | dt.timedelta) -> int:
    """Length of a duration in microseconds: an int, a timedelta, or '90s', '10m', '1h', '7d'."""
    if isinstance(spec, int):
        return spec
    if isinstance(spec, dt.timedelta):
        return int(spec.total_seconds() * 1_000_000)
    spec = spec.strip()
    return int(float(spec[:-1]) * MICROS[spec[-1]])


def at(value: str | dt.datetime) -> Column:
    """A UTC instant as a timestamp literal ('2026-02-16 00:00' means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    us = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(us))


def bucket(ts: Column | str, width_us: int, origin_us: int = 0) -> Column:
    """Index of the epoch-aligned bucket of ``width_us`` that holds ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor((F.unix_micros(c) - F.lit(origin_us)) / F.lit(width_us)).cast("long")


def bucket_start(ts: Column | str, width_us: int, origin_us: int = 0) -> Column:
    return F.timestamp_micros(bucket(ts, width_us, origin_us) * F.lit(width_us) + F.lit(origin_us))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(bucket(ts, MICROS["d"]).cast("int"))


# 1970-01-05 was a Monday: weeks aligned to it start on Monday 00:00 UTC.
MONDAY_ORIGIN_US = 4 * MICROS["d"]
