"""Reports over request parameters, source addresses and the launch policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.json import canonical_json, p
from trailscope.functions.numeric import pct_half_up
from trailscope.functions.rules import BUSINESS_FIRST_HOUR, BUSINESS_LAST_HOUR, in_business_hours
from trailscope.functions.sketch import LG_K, approx_distinct
from trailscope.functions.text import istarts_any, sorted_distinct_join
from trailscope.plans.common import minutes_between, named, newest

OFF_HOURS_LABEL = "⚠️ Fuera de horario"
# Reasons a launch breaks the policy, in the order they are reported.
REASON_TYPE, REASON_IP, REASON_HOURS = "instanceType invalido; ", "IP no corporativa; ", "Fuera de horario; "


def _asc_nulls_first(cols: Sequence[str]):
    return [F.col(c).asc_nulls_first() for c in cols]


def write_parameter_profile(ev: DataFrame, limit: int = 20) -> DataFrame:
    """Repeated writes grouped by their key parameters."""
    keys = ["event_name", "event_source", "instance_type", "bucket_name", "function_name",
            "repository_name", "tag_spec"]
    df = named(ev).filter(~F.col("read_only")).select(
        "event_name", "event_source", p("instanceType").alias("instance_type"),
        p("bucketName").alias("bucket_name"), p("functionName").alias("function_name"),
        p("repositoryName").alias("repository_name"),
        canonical_json(p("tagSpecificationSet")).alias("tag_spec"))
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("events")).filter(F.col("events") >= 2)
    return agg.orderBy(F.col("events").desc(), *_asc_nulls_first(keys)).limit(limit)


def _ip_profile(ev: DataFrame) -> DataFrame:
    return ev.filter(F.col("source_ip").isNotNull())


def source_ip_profile(ev: DataFrame, limit: int = 15) -> DataFrame:
    """Busiest source addresses: calls, services, principals, active period, identity types."""
    agg = _ip_profile(ev).groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_source").alias("services"),
        F.count_distinct("principal_id").alias("principals"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        sorted_distinct_join("identity_type", ",").alias("identity_types"))
    return agg.orderBy(F.col("events").desc(), F.col("source_ip").asc()).limit(limit)


def source_ip_profile_approx(ev: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Every source address, with sketch-based distinct services and principals."""
    return _ip_profile(ev).groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("events"),
        approx_distinct(F.col("event_source"), lg_k).alias("services"),
        approx_distinct(F.col("principal_id"), lg_k).alias("principals"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))


def is_access_denied() -> F.Column:
    return istarts_any(F.col("error_code"), ["AccessDenied"])


def denied_by_ip(ev: DataFrame, threshold: int = 5) -> DataFrame:
    """Addresses with more than ``threshold`` access denials: a scanning signal."""
    agg = named(ev).filter(is_access_denied()).groupBy("source_ip").agg(
        F.count_distinct("identity_arn").alias("arns"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_source").alias("services"),
        sorted_distinct_join("event_name", ",").alias("operations"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return agg.filter(F.col("events") > threshold).withColumn(
        "span_minutes", minutes_between(F.col("first_seen"), F.col("last_seen")))


def tag_usage(ev: DataFrame, limit: int = 15) -> DataFrame:
    """Calls per operation and first tag key and value, from tag specifications or tag lists."""
    keys = ["event_name", "event_source", "spec_key", "spec_value", "tag_key", "tag_value"]
    df = named(ev).filter(p("tagSpecificationSet").isNotNull() | p("tags").isNotNull()).select(
        "event_name", "event_source",
        p("tagSpecificationSet.items[0].tags[0].key").alias("spec_key"),
        p("tagSpecificationSet.items[0].tags[0].value").alias("spec_value"),
        p("tags[0].key").alias("tag_key"), p("tags[0].value").alias("tag_value"))
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    return agg.orderBy(F.col("events").desc(), *_asc_nulls_first(keys)).limit(limit)


def is_off_hours_write() -> F.Column:
    return (~F.col("read_only") & F.col("identity_type").isin("IAMUser", "AssumedRole")
            & ~in_business_hours(F.col("event_time")))


def off_hours_writes(ev: DataFrame, limit: int = 20) -> DataFrame:
    """Latest writes by users or role sessions outside business hours."""
    df = named(ev).filter(is_off_hours_write())
    return newest(df.select(
        "event_id", "event_time", "event_name", "identity_arn",
        F.hour("event_time").alias("hour"), F.date_format("event_time", "EEEE").alias("day_name"),
        "source_ip", F.lit(OFF_HOURS_LABEL).alias("label"),
        p("instanceType").alias("instance_type"), p("bucketName").alias("bucket_name")), limit)


DEFAULT_TYPES = ("t3.micro", "t3.small")


def policy_compliant(ev: DataFrame, operation: str = "RunInstances",
                     types: Sequence[str] = DEFAULT_TYPES, ip_prefix: str = "192.168.") -> DataFrame:
    """Launches with an allowed instance type, from the corporate range, in business hours."""
    df = named(ev).filter((F.col("event_name") == operation)).withColumn(
        "instance_type", p("instanceType"))
    df = df.filter(F.col("instance_type").isin(list(types))
                   & F.col("source_ip").startswith(ip_prefix)
                   & in_business_hours(F.col("event_time")))
    return df.select("event_id", "event_time", "identity_arn", "instance_type", "source_ip",
                     p("tagSpecificationSet.items[0].tags[0].key").alias("tag_key"),
                     p("tagSpecificationSet.items[0].tags[0].value").alias("tag_value"),
                     F.hour("event_time").alias("hour"),
                     F.date_format("event_time", "EEEE").alias("day_name"))


def policy_violations(ev: DataFrame, operation: str = "RunInstances",
                      types: Sequence[str] = DEFAULT_TYPES, ip_prefix: str = "192.168.") -> DataFrame:
    """Launches breaking the policy, with every reason; a null value never fails a test."""
    df = named(ev).filter(F.col("event_name") == operation).withColumn(
        "instance_type", p("instanceType")).withColumn("hour", F.hour("event_time"))
    bad_type = F.col("instance_type").isNotNull() & ~F.col("instance_type").isin(list(types))
    bad_ip = F.col("source_ip").isNotNull() & ~F.col("source_ip").startswith(ip_prefix)
    bad_hour = ~F.col("hour").between(BUSINESS_FIRST_HOUR, BUSINESS_LAST_HOUR)
    reasons = F.concat(F.when(bad_type, F.lit(REASON_TYPE)).otherwise(F.lit("")),
                       F.when(bad_ip, F.lit(REASON_IP)).otherwise(F.lit("")),
                       F.when(bad_hour, F.lit(REASON_HOURS)).otherwise(F.lit("")))
    return df.filter(bad_type | bad_ip | bad_hour).select(
        "event_id", "event_time", "identity_arn", "instance_type", "source_ip", "hour",
        reasons.alias("reasons"))
