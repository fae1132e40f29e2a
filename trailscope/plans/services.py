"""Service behaviour: classification shares, errors, retries, paging, dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.json import p
from trailscope.functions.numeric import pct_half_up
from trailscope.functions.rules import is_pageable_op, is_transient_error
from trailscope.functions.text import icontains, icontains_any, sorted_distinct_join
from trailscope.plans.common import named, seconds_between
from trailscope.plans.views import service_classification, service_interactions

ALL_OK, SOME_FAILED = "Repetido, todos OK", "Repetido, algun fallo"


def service_report(ev: DataFrame) -> DataFrame:
    """Service classification with write, read and action shares of total calls."""
    sc = service_classification(ev)
    return sc.select("*", *[pct_half_up(F.col(f"{k}_operations"), F.col("total_calls"), 1)
                            .alias(f"pct_{k}") for k in ("write", "read", "action")])


def transient_errors(ev: DataFrame) -> DataFrame:
    """Errors that look transient, per operation, code and message."""
    df = named(ev).filter(is_transient_error(F.col("error_code"), F.col("error_message")))
    agg = df.groupBy("event_name", "error_code", "error_message").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return agg.withColumn("span_seconds", seconds_between(F.col("first_seen"), F.col("last_seen")))


def create_then_missing(ev: DataFrame, path: str = "bucketName", seconds: int = 60) -> DataFrame:
    """Every (successful create, later not-found error) pair on the same resource within
    ``seconds``.

    The join key is the resource plus a time bucket of ``seconds``: each create is
    matched against errors in its own bucket and the next one, so a hot resource
    is split by time instead of being joined in one task.
    """
    base = named(ev).withColumn("_res", p(path)).filter(F.col("_res").isNotNull())
    bucket = F.floor(F.unix_seconds("event_time") / seconds)
    creates = base.filter(F.col("error_code").isNull() & icontains(F.col("event_name"), "Create")).select(
        F.col("_res").alias("resource"), F.col("event_id").alias("create_event_id"),
        F.col("event_time").alias("create_time"), F.col("event_name").alias("create_name"),
        F.explode(F.array(bucket, bucket + 1)).alias("_bucket"))
    errors = base.filter(icontains_any(F.col("error_code"), ["NotFound", "NoSuch"])).select(
        F.col("_res").alias("resource"), F.col("event_id").alias("error_event_id"),
        F.col("event_time").alias("error_time"), F.col("event_name").alias("error_name"),
        "error_code", bucket.alias("_bucket"))
    gap = F.unix_micros("error_time") - F.unix_micros("create_time")
    pairs = creates.join(errors, ["resource", "_bucket"]).filter(
        (gap > 0) & (gap < F.lit(seconds * 1_000_000)))
    return pairs.select("resource", "create_event_id", "create_time", "create_name",
                        "error_event_id", "error_time", "error_name", "error_code",
                        seconds_between(F.col("create_time"), F.col("error_time")).alias("gap_seconds"))


def pagination_usage(ev: DataFrame, threshold: int = 5) -> DataFrame:
    """Per caller of list-style operations: calls with continuation tokens and page sizes."""
    df = named(ev).filter(is_pageable_op(F.col("event_name"))).select(
        "identity_arn", p("NextToken").alias("_next_upper"), p("nextToken").alias("_next_lower"),
        p("MaxResults").alias("_max_upper"), p("maxResults").alias("_max_lower"))
    agg = df.groupBy("identity_arn").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_next_upper").isNotNull() | F.col("_next_lower").isNotNull()).alias("with_token"),
        F.count_if(F.col("_max_upper").isNotNull() | F.col("_max_lower").isNotNull()).alias("with_max"),
        F.count_if(F.col("_next_upper").isNotNull()).alias("_next_token"))
    return agg.filter(F.col("events") > threshold).select(
        "identity_arn", "events", "with_token", "with_max",
        pct_half_up(F.col("_next_token"), F.col("events"), 1).alias("pct_next_token"))


def idempotent_retries(ev: DataFrame, limit: int = 15) -> DataFrame:
    """Calls repeated with the same client token, and whether every attempt succeeded."""
    df = named(ev).withColumn("client_token", p("clientToken")).filter(
        F.col("client_token").isNotNull())
    agg = df.groupBy("event_name", "client_token").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_if(F.col("error_code").isNotNull()).alias("_errors"))
    agg = agg.filter(F.col("events") >= 2).select(
        "event_name", "client_token", "events", "first_seen", "last_seen",
        F.when(F.col("_errors") == 0, F.lit(ALL_OK)).otherwise(F.lit(SOME_FAILED)).alias("result"))
    return agg.orderBy(F.col("events").desc(), F.col("event_name").asc(),
                       F.col("client_token").asc()).limit(limit)


def dependency_map(ev: DataFrame, limit: int = 25) -> DataFrame:
    """Per calling and target service: total calls and the actions used."""
    agg = service_interactions(ev).groupBy("caller_service", "target_service").agg(
        F.sum("interaction_count").alias("calls"),
        sorted_distinct_join("action", ", ").alias("actions"))
    return agg.orderBy(F.col("calls").desc(), F.col("caller_service").asc(),
                       F.col("target_service").asc()).limit(limit)


def caller_fanout(ev: DataFrame) -> DataFrame:
    """How many services each calling service reaches, and its total calls."""
    return service_interactions(ev).groupBy("caller_service").agg(
        F.count_distinct("target_service").alias("targets"),
        F.sum("interaction_count").alias("calls"))


def messaging_comparison(ev: DataFrame, limit: int = 20) -> DataFrame:
    """Calls per messaging operation, queue, topic, message and invoking service."""
    keys = ["event_source", "event_name", "queue_url", "topic_arn", "message", "invoked_by"]
    df = named(ev).filter(F.col("event_source").isin("sqs.amazonaws.com", "sns.amazonaws.com")).select(
        "event_source", "event_name", p("QueueUrl").alias("queue_url"),
        p("TopicArn").alias("topic_arn"), p("Message").alias("message"), "invoked_by")
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    return agg.orderBy(F.col("event_source").asc(), F.col("events").desc(),
                       *[F.col(k).asc_nulls_first() for k in keys[1:]]).limit(limit)


def service_drilldown(ev: DataFrame, service: str = "ec2.amazonaws.com", limit: int = 30) -> DataFrame:
    """Per operation of one service: calls, reads, writes and identity types using it."""
    agg = named(ev).filter(F.col("event_source") == service).groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("read_only")).alias("reads"),
        F.count_if(~F.col("read_only")).alias("writes"),
        F.count_distinct("identity_type").alias("identity_types"))
    return agg.orderBy(F.col("events").desc(), F.col("event_name").asc()).limit(limit)


def error_catalog(ev: DataFrame) -> DataFrame:
    """Distinct (code, message, operation, service, time) of errors."""
    return named(ev).filter(F.col("error_code").isNotNull()).select(
        "error_code", "error_message", "event_name", "event_source", "event_time").distinct()


