"""Snapshot date keys (``yyyyMMdd`` strings) and UTC time buckets independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
    when,
)


def parse_date_key(key: Column) -> Column:
    """Parse exactly eight ASCII digits as a date; return null for invalid keys like ``20250230`` or ``2025-03-10``."""
    iso_date = concat_ws("-", key.substr(1, 4), key.substr(5, 2), key.substr(7, 2))
    return when(key.rlike(r"\A(?!0000)\d{8}\z"), iso_date.try_cast("date"))


def is_valid_date(key: Column) -> Column:
    """Check whether the key is a valid ``yyyyMMdd`` date. Never returns null."""
    return parse_date_key(key).isNotNull()


def to_date_key(day: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` string."""
    return date_format(day, "yyyyMMdd")


def month_key(key: Column) -> Column:
    """Return the ``yyyyMM`` prefix of a date key."""
    return key.substr(1, 6)


def time_bucket(moment: Column, bucket_seconds: int) -> Column:
    """Return a timestamp's bucket index, counting intervals of ``bucket_seconds`` from the Unix epoch."""
    return floor(unix_seconds(moment) / bucket_seconds)


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(moment, 86_400).cast("int"))


def utc_hour(moment: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(moment, 3_600) * 3_600)
