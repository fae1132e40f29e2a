"""How the API is used: services, operations, clients and regions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailscope.functions.numeric import pct_half_up, ratio_half_up
from trailscope.functions.rules import client_type, operation_category
from trailscope.functions.text import icontains
from trailscope.plans.common import named, since_hours

# Global and storage services whose regional spread is of interest.
REGIONAL_SERVICES = ["iam", "cloudfront", "route53", "s3", "organizations"]


def service_verbosity(ev: DataFrame, limit: int = 15) -> DataFrame:
    """Services with the widest operation vocabulary and their calls per operation."""
    agg = named(ev).groupBy("event_source").agg(
        F.count_distinct("event_name").alias("operations"),
        F.count(F.lit(1)).alias("events"))
    agg = agg.withColumn("calls_per_operation",
                         ratio_half_up(F.col("events"), F.col("operations"), 1))
    return agg.orderBy(F.col("operations").desc(), F.col("events").desc(),
                       F.col("event_source").asc()).limit(limit)


def top_operations(ev: DataFrame, limit: int = 20) -> DataFrame:
    """Most called (operation, service) pairs with their share of all calls."""
    agg = named(ev).groupBy("event_name", "event_source").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    total = agg.agg(F.sum("events")).scalar()
    out = agg.select("event_name", "event_source", "events",
                     pct_half_up(F.col("events"), total, 2).alias("pct"), "first_seen", "last_seen")
    return out.orderBy(F.col("events").desc(), F.col("event_name").asc(),
                       F.col("event_source").asc()).limit(limit)


def client_fingerprints(ev: DataFrame) -> DataFrame:
    """Calls per client tool, with services touched and read share."""
    agg = ev.groupBy(client_type().alias("client_type")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_source").alias("services"),
        F.count_if(F.col("read_only")).alias("_reads"))
    return agg.select("client_type", "events", "services",
                      pct_half_up(F.col("_reads"), F.col("events"), 1).alias("pct_reads"))


def recent_calls_by_client(ev: DataFrame, as_of, operation: str = "ListBuckets",
                           hours: float = 2, limit: int = 10) -> DataFrame:
    """Latest calls of one operation since ``as_of - hours``, with the client tool of each."""
    ua = F.col("user_agent")
    client = (F.when(icontains(ua, "aws-cli"), F.lit("CLI"))
              .when(icontains(ua, "boto3"), F.lit("Boto3"))
              .when(icontains(ua, "Mozilla"), F.lit("Console")))
    df = ev.filter((F.col("event_name") == operation) & since_hours(as_of, hours))
    return (df.select("event_id", "event_time", "user_name", client.alias("client"), "user_agent",
                      "source_ip", "request_id")
            .orderBy(F.col("event_time").desc(), F.col("event_id").asc()).limit(limit))


def operation_categories(ev: DataFrame, service: str = "lambda.amazonaws.com") -> DataFrame:
    """Operation mix of one service with each operation's share and category."""
    agg = (named(ev).filter(F.col("event_source") == service)
           .groupBy("event_name").agg(F.count(F.lit(1)).alias("events")))
    total = agg.agg(F.sum("events")).scalar()
    return agg.select("event_name", "events", pct_half_up(F.col("events"), total, 1).alias("pct"),
                      operation_category().alias("category"))


def region_distribution(ev: DataFrame, services: Sequence[str] = tuple(REGIONAL_SERVICES)) -> DataFrame:
    """Spread of chosen services over regions, with each region's share within its service."""
    hosts = [s if "." in s else f"{s}.amazonaws.com" for s in services]
    agg = (named(ev).filter(F.col("event_source").isin(hosts) & F.col("region").isNotNull())
           .groupBy("event_source", "region").agg(F.count(F.lit(1)).alias("events")))
    # The window runs over grouped rows: one per (service, region).
    per_service = F.sum("events").over(Window.partitionBy("event_source"))
    return agg.select("event_source", "region", "events",
                      pct_half_up(F.col("events"), per_service, 1).alias("pct"))


def sample_hidden_callers(ev: DataFrame, as_of, hours: float = 24, k: int = 5,
                          seed: int = 0) -> DataFrame:
    """A seeded random sample of recent calls by services or service-issued sessions.

    Rows are ranked by a digest of the seed and the event key, so the same seed
    and input always give the same sample, and the top-k runs distributed.
    """
    df = named(ev).filter(
        since_hours(as_of, hours)
        & F.col("identity_type").isNotNull() & (F.col("identity_type") != "IAMUser")
        & (F.col("invoked_by").isNotNull() | F.coalesce(icontains(F.col("issuer_name"), "Service"),
                                                         F.lit(False))))
    rank = F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("event_id"),
                             F.col("event_time").cast("string")))
    return (df.select("event_id", "event_time", "identity_type", "invoked_by", "issuer_name",
                      "user_agent", "source_ip", "request_parameters", rank.alias("_rank"))
            .orderBy("_rank", "event_id", "event_time").limit(k).drop("_rank"))
