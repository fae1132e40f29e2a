"""Small building blocks shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(ev: DataFrame) -> DataFrame:
    """Events with a known operation name: the population of most reports."""
    return ev.filter(F.col("event_name").isNotNull())


def newest(df: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` newest rows by event_time, ties by event_id."""
    return df.orderBy(F.col("event_time").desc(), F.col("event_id").asc()).limit(limit)


def oldest(df: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` oldest rows by event_time, ties by event_id."""
    return df.orderBy(F.col("event_time").asc(), F.col("event_id").asc()).limit(limit)


def as_time(value) -> Column:
    """A timestamp parameter given as a Column, a datetime or ISO text."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def since_hours(as_of, hours: float) -> Column:
    """``event_time`` strictly after ``as_of`` minus ``hours`` (no upper bound)."""
    seconds = int(round(hours * 3600))
    return F.col("event_time") > (as_time(as_of) - F.make_dt_interval(secs=F.lit(seconds)))


def latest_days(ev: DataFrame, limit: int) -> DataFrame:
    """Restrict to the ``limit`` latest event days.

    The cutoff day is found by a small aggregate over the day column and applied
    as a filter, so only those days are scanned and aggregated further (on a
    day-partitioned store the filter prunes partitions).
    """
    days = ev.select("event_date").distinct().orderBy(F.col("event_date").desc()).limit(limit)
    cutoff = days.agg(F.min("event_date")).scalar()
    return ev.filter(F.col("event_date") >= cutoff)


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def whole_units_between(start: Column, end: Column, unit_micros: int) -> Column:
    """Whole units from start to end, truncated toward zero (negative when end is earlier)."""
    d = micros_between(start, end)
    return ((d - d % F.lit(unit_micros)) / F.lit(unit_micros)).cast("long")


def ms_between(start: Column, end: Column) -> Column:
    return whole_units_between(start, end, 1000)


def seconds_between(start: Column, end: Column) -> Column:
    return whole_units_between(start, end, 1_000_000)


def minutes_between(start: Column, end: Column) -> Column:
    return whole_units_between(start, end, 60_000_000)


def top(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    return df.orderBy(*order).limit(limit)
