"""UTC calendar buckets of timestamps, independent of the session time zone.

Dates and hour starts are computed from microseconds since the epoch, so a
job gives the same buckets whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def floor_to(ts: Column, micros: int) -> Column:
    """The timestamp rounded down to a whole multiple of ``micros`` since the epoch."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
