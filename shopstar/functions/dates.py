"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shopstar.session import session_time_zone

# English short month and weekday names used by the calendar dimension.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAY_ABBREVIATIONS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def utc_date(spark: SparkSession, ts: Column | str) -> Column:
    """UTC calendar date of a ``timestamp`` (instant) column."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(ts, session_time_zone(spark)))


def utc_instant(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp`` literal for a UTC wall-clock time, independent of the session zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(value.timestamp())))


def month_name(d: Column) -> Column:
    """English three-letter month name (Jan..Dec), locale independent."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(d))


def weekday_no(d: Column) -> Column:
    """ISO weekday number: 1 = Monday .. 7 = Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def weekday_name(d: Column) -> Column:
    """English three-letter weekday name (Mon..Sun), locale independent."""
    return F.element_at(F.array(*[F.lit(w) for w in WEEKDAY_ABBREVIATIONS]), weekday_no(d))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def utc_wall_clock(spark: SparkSession, ts: Column | str) -> Column:
    """A ``timestamp`` instant as a ``timestamp_ntz`` holding its UTC wall-clock time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(F.lit(session_time_zone(spark)), F.lit("UTC"), ts.cast("timestamp_ntz"))
