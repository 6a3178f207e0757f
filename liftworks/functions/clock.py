"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `timestampdiff` and `date_trunc` convert these values through the session time zone, so
they are off by an hour around a daylight-saving transition. Interval arithmetic is unaffected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods from `start` to `end`, not the calendar date difference."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(19,6)").cast("double")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def epoch_minutes(timestamp: Column) -> Column:
    """Convert `timestamp` to whole minutes since the Unix epoch."""
    return (
        F.unix_date(F.to_date(timestamp)).cast("long") * 24 + F.hour(timestamp)
    ) * 60 + F.minute(timestamp)


def epoch_micros(timestamp: Column) -> Column:
    """Convert `timestamp` to microseconds since the Unix epoch."""
    return epoch_minutes(timestamp) * 60_000_000 + (
        F.extract(F.lit("SECOND"), timestamp) * 1_000_000
    ).cast("long")
