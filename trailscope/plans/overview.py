"""Overview reports: the whole trail at a glance and day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.identity import identity_key, identity_key_text
from trailscope.functions.sketch import LG_K, approx_distinct
from trailscope.functions.numeric import pct_half_up
from trailscope.functions.rules import actor_class
from trailscope.functions.text import sorted_distinct_join
from trailscope.plans.common import latest_days, named


def trail_summary(ev: DataFrame) -> DataFrame:
    """One row: events, time range, distinct services and operations, days covered."""
    return ev.agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct("event_source").alias("services"),
        F.count_distinct("event_name").alias("operations"),
    ).select("events", "first_event", "last_event", "services", "operations",
             F.datediff(F.to_date("last_event"), F.to_date("first_event")).alias("days_span"))


def _pulse(ev: DataFrame) -> DataFrame:
    return ev.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_source").alias("services"),
        F.count_distinct(identity_key()).alias("identities"),
        F.count_distinct("request_id").alias("requests"),
        F.count_if(F.col("read_only")).alias("reads"),
        F.count_if(~F.col("read_only")).alias("writes"),
    ).withColumn("pct_reads", pct_half_up(F.col("reads"), F.col("events"), 1))


def daily_pulse(ev: DataFrame, limit: int = 14) -> DataFrame:
    """Per day for the latest ``limit`` days: events, services, identities, requests, reads, writes."""
    return _pulse(latest_days(ev, limit))


def daily_pulse_approx(ev: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Daily pulse for every day, with sketch-based distinct counts (see ``approx_distinct``)."""
    return ev.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        approx_distinct(F.col("event_source"), lg_k).alias("services"),
        approx_distinct(identity_key_text(), lg_k).alias("identities"),
        approx_distinct(F.col("request_id"), lg_k).alias("requests"),
        F.count_if(F.col("read_only")).alias("reads"),
        F.count_if(~F.col("read_only")).alias("writes"),
    ).withColumn("pct_reads", pct_half_up(F.col("reads"), F.col("events"), 1))


def daily_write_requests(ev: DataFrame, limit: int = 7) -> DataFrame:
    """Write activity for the latest ``limit`` days that have writes."""
    writes = latest_days(ev.filter(~F.col("read_only")), limit)
    return writes.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct("event_source").alias("services"),
        F.count_distinct(identity_key()).alias("identities"),
        F.count_distinct("request_id").alias("requests"),
    )


def autonomous_services(ev: DataFrame, limit: int = 15) -> DataFrame:
    """Services acting on their own: calls by service identities or on behalf of a service."""
    df = named(ev).filter((F.col("identity_type") == "AWSService") | F.col("invoked_by").isNotNull())
    agg = df.groupBy("event_source").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_name").alias("operations"),
        sorted_distinct_join("event_name", ", ").alias("operation_list"),
    )
    return agg.orderBy(F.col("events").desc(), F.col("event_source").asc()).limit(limit)


def actor_mix(ev: DataFrame) -> DataFrame:
    """Share of all events per actor class."""
    agg = ev.groupBy(actor_class().alias("actor")).agg(F.count(F.lit(1)).alias("events"))
    total = agg.agg(F.sum("events")).scalar()
    return agg.select("actor", "events", pct_half_up(F.col("events"), total, 1).alias("pct"))
