"""UTC calendar arithmetic that does not depend on the session time zone.

Days and hours are derived from epoch seconds, so a report gives the same answer whatever
``spark.sql.session.timeZone`` is; bounds are timezone-aware literals on the bare column, so
they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc
DAY = 86400


def parse_instant(value) -> dt.datetime:
    """A UTC instant from a datetime (naive means UTC), a date or an ISO text."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    text = str(value).strip().replace("T", " ")
    if len(text) == 10:
        text += " 00:00:00"
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_day(value) -> dt.date:
    return parse_instant(value).date()


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def epoch_day(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def day_index(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp, in UTC."""
    return F.floor(F.unix_seconds(ts) / F.lit(DAY)).cast("int")


def hour_of_day(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(DAY)) / F.lit(3600)).cast("int")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(day_index(ts))


def whole_seconds(ts: Column) -> Column:
    """Truncate to whole seconds (the precision of the snapshot tables)."""
    return F.timestamp_seconds(F.unix_seconds(ts))
