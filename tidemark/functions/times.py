"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone.

`date_trunc`, `date_format` and `timestampdiff` convert their input using the session time zone,
which shifts timestamps that fall in a daylight saving gap. These expressions avoid that.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a `timestamp_ltz` to a `timestamp_ntz` in UTC."""
    since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")
    return timestamp_literal(datetime(1970, 1, 1)) + since_epoch


def from_utc(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` or timestamp string to a `timestamp_ltz`."""
    return F.concat(timestamp.cast("string"), F.lit("Z")).try_cast("timestamp_ltz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as a double, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes elapsed."""
    return (end - start).cast("interval minute").cast("bigint")


def minute_index(timestamp: Column) -> Column:
    """Return the number of minutes since the Unix epoch."""
    epoch_days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return (epoch_days * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.hour(timestamp) * F.expr(
        "INTERVAL 1 HOUR"
    )
