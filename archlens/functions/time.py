"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(HOUR_US)) * F.lit(HOUR_US))


def truncate_minutes(ts: Column, minutes: int) -> Column:
    """The instant truncated to a tumbling window of ``minutes`` aligned to the epoch (and so the hour)."""
    width = minutes * 60_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def day_start(day: Column) -> Column:
    """Midnight UTC of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86_400))


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_sub(day, ((F.dayofweek(day) + F.lit(5)) % F.lit(7)).cast("int"))


def bucket_start(ts: Column, bucket: str) -> Column:
    """Start of the UTC hour, day, week (Monday) or month that holds an instant."""
    if bucket == "hour":
        return utc_hour(ts)
    day = utc_day(ts)
    if bucket == "day":
        return day_start(day)
    if bucket == "week":
        return day_start(week_start(day))
    if bucket == "month":
        return day_start(month_start(day))
    raise ValueError(f"unknown bucket {bucket!r}; use hour, day, week or month")
