"""Behaviour patterns: polling loops, cascading failures, retries, drift, architectures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.json import p
from trailscope.functions.text import icontains, istarts_any
from trailscope.operators.ordering import with_previous
from trailscope.plans.common import named

PATH_SEP = " → "


def health_check_loops(ev: DataFrame, low: int = 55, high: int = 65, min_gaps: int = 3,
                       bucket_seconds: int = 60) -> DataFrame:
    """The same operation called by the same invoking service about once a minute."""
    keys = ["invoked_by", "principal_id", "event_name"]
    df = named(ev).filter(F.col("invoked_by").isNotNull()).select(*keys, "event_time", "event_id")
    steps = with_previous(df, keys, bucket_seconds=bucket_seconds)
    gap = F.unix_micros("event_time") - F.unix_micros("_prev_time")
    is_loop = F.col("_prev_time").isNotNull() & gap.between(low * 1_000_000, high * 1_000_000)
    agg = steps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_loop).alias("loop_gaps"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return agg.filter(F.col("loop_gaps") >= min_gaps)


def cascade_failures(ev: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Requests with several failing calls on more than one service, with the error path.

    The path is built in two steps: codes are ordered and joined per (request,
    time bucket) in parallel, then the bucket pieces are joined in time order.
    """
    errors = named(ev).filter(F.col("request_id").isNotNull() & F.col("error_code").isNotNull())
    pieces = errors.groupBy("request_id", F.floor(F.unix_seconds("event_time") / bucket_seconds)
                            .alias("_bucket")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct("event_time", "event_id", "error_code"))).alias("_codes"),
        F.collect_set("event_source").alias("_sources"),
        F.min("event_time").alias("_min"), F.max("event_time").alias("_max"))
    pieces = pieces.withColumn("_piece", F.array_join(
        F.transform("_codes", lambda s: s.getField("error_code")), PATH_SEP))
    agg = pieces.groupBy("request_id").agg(
        F.sum("_n").alias("error_events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_sources")))).cast("long").alias("error_services"),
        F.min("_min").alias("first_error"), F.max("_max").alias("last_error"),
        F.array_sort(F.collect_list(F.struct("_bucket", "_piece"))).alias("_pieces"))
    agg = agg.filter((F.col("error_events") >= 2) & (F.col("error_services") >= 2))
    path = F.array_join(F.transform("_pieces", lambda s: s.getField("_piece")), PATH_SEP)
    return agg.select("request_id", "error_events", "error_services", "first_error", "last_error",
                      path.alias("error_path"))


def throttle_then_success(ev: DataFrame) -> DataFrame:
    """A throttled call followed, in the same request, by a successful call of the same operation.

    Two aggregates and a key join: the first throttle per (request, operation),
    then the first success after it.
    """
    keys = ["request_id", "event_name"]
    df = named(ev).filter(F.col("request_id").isNotNull())
    throttled = icontains(F.col("error_code"), "Throttl")
    first = df.filter(throttled).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("throttles"),
        F.min(F.struct("event_time", "event_id")).alias("_first"))
    ok = df.filter(F.col("error_code").isNull()).select(*keys, "event_time", "event_id")
    after = ok.join(first, keys).filter(
        F.struct("event_time", "event_id") > F.col("_first")).groupBy(*keys).agg(
        F.min("event_time").alias("recovered_at"))
    return first.join(after, keys).select(
        *keys, "throttles", F.col("_first.event_time").alias("first_throttle"), "recovered_at")


# Parameters that name the resource an update or create acts on, in order of preference.
RESOURCE_PARAMS = ["functionName", "bucketName", "tableName", "roleName", "stackName"]


def config_drift(ev: DataFrame, hours: int = 24, bucket_seconds: int = 3600) -> DataFrame:
    """Updates of a resource with no successful create of it in the ``hours`` before.

    Creates are reduced to (first, last) time per (service, resource, hour
    bucket); each update probes the buckets its look-back window covers: the
    partial buckets at either end by time, the ones in between by existence.
    """
    res = F.coalesce(*[p(k) for k in RESOURCE_PARAMS])
    base = named(ev).withColumn("resource", res).filter(F.col("resource").isNotNull())
    def bucket(c):
        return F.floor(F.unix_seconds(c) / bucket_seconds)

    creates = base.filter(F.col("error_code").isNull() & istarts_any(F.col("event_name"), ["Create"]))
    cbuckets = creates.groupBy("event_source", "resource", bucket(F.col("event_time")).alias("_b")).agg(
        F.min("event_time").alias("_cmin"), F.max("event_time").alias("_cmax"))
    updates = base.filter(istarts_any(F.col("event_name"), ["Update"])).select(
        "event_id", "event_time", "event_source", "event_name", "resource", "identity_arn")
    start = F.col("event_time") - F.make_dt_interval(hours=F.lit(hours))
    probes = updates.select("event_id", "event_time", "event_source", "resource",
                            start.alias("_start"),
                            F.explode(F.sequence(bucket(start), bucket(F.col("event_time")))).alias("_b"))
    hit = probes.join(cbuckets, ["event_source", "resource", "_b"]).filter(
        (F.col("_cmax") >= F.col("_start")) & (F.col("_cmin") < F.col("event_time"))
        & ((F.col("_b") > bucket(F.col("_start"))) | (F.col("_cmax") >= F.col("_start")))
        & ((F.col("_b") < bucket(F.col("event_time"))) | (F.col("_cmin") < F.col("event_time"))))
    recent = hit.select("event_id", "event_time").distinct()
    return updates.join(recent, ["event_id", "event_time"], "left_anti")


def architecture_signatures(ev: DataFrame) -> DataFrame:
    """Evidence for event-driven functions, gateway-to-function APIs, container
    orchestration and infrastructure-as-code deployments."""
    ev = named(ev)
    inv, src, name = F.col("invoked_by"), F.col("event_source"), F.col("event_name")

    def summary(df: DataFrame, label: str, t_min: str = "event_time", t_max: str = "event_time",
                count: str | None = None) -> DataFrame:
        n = F.count(F.lit(1)) if count is None else F.sum(count)
        return df.agg(n.cast("long").alias("occurrences"), F.min(t_min).alias("first_seen"),
                      F.max(t_max).alias("last_seen")).select(
            F.lit(label).alias("signature"), F.coalesce("occurrences", F.lit(0)).alias("occurrences"),
            "first_seen", "last_seen")

    event_driven = ev.filter((src == "lambda.amazonaws.com")
                             & inv.isin("events.amazonaws.com", "sns.amazonaws.com"))
    req = ev.filter(F.col("request_id").isNotNull())
    api = req.filter((src == "apigateway.amazonaws.com") & icontains(name, "Invoke"))
    lam = req.filter((src == "lambda.amazonaws.com") & icontains(name, "Invoke"))
    both = (api.groupBy("request_id").agg(F.min("event_time").alias("_api_first"))
            .join(lam.groupBy("request_id").agg(F.max("event_time").alias("_lambda_last")), "request_id")
            .filter(F.col("_lambda_last") >= F.col("_api_first")))
    containers = ev.filter(inv.isin("ecs.amazonaws.com", "eks.amazonaws.com")
                           & ((src == "ec2.amazonaws.com") | (name == "PassRole")))
    iac = ev.filter(inv == "cloudformation.amazonaws.com")
    return (summary(event_driven, "event_driven")
            .unionByName(summary(both, "api_to_lambda", "_api_first", "_lambda_last"))
            .unionByName(summary(containers, "container_orchestration"))
            .unionByName(summary(iac, "iac_deployment")))
