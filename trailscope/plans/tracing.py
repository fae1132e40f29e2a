"""Request tracing: chains of calls, one request's timeline, what happened around it.

A request id is a parameter; it may be a literal or a Column (for example a
scalar subquery that picks a request from the data).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailscope.functions.identity import identity_key
from trailscope.functions.json import p
from trailscope.functions.text import icontains, istarts_any
from trailscope.operators.ordering import with_previous
from trailscope.plans.common import ms_between, named, newest, seconds_between

SUCCESS, FAILURE_MARK = "✓ EXITO", "✗ "
READ_ACCESS, WRITE_ACCESS = "Lectura", "Escritura"
PATH_SEP = " → "


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def request_chains(ev: DataFrame, limit: int = 10) -> DataFrame:
    """Requests of several calls: size, services, operation path in time order, duration.

    Events are first reduced to one row per (request, operation, service), so a
    request's final row is built from its distinct operations, not its events.
    """
    df = named(ev).filter(F.col("request_id").isNotNull())
    per_op = df.groupBy("request_id", "event_name", "event_source").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("event_time", "event_id")).alias("_first"),
        F.min("event_time").alias("_min"), F.max("event_time").alias("_max"))
    agg = per_op.groupBy("request_id").agg(
        F.sum("_n").alias("events"),
        F.count_distinct("event_source").alias("services"),
        F.array_sort(F.collect_list(F.struct("_first", "event_name"))).alias("_ops"),
        F.min("_min").alias("first_seen"), F.max("_max").alias("last_seen"))
    agg = agg.filter(F.col("events") >= 2)
    path = F.array_join(F.array_distinct(F.transform("_ops", lambda s: s.getField("event_name"))),
                        PATH_SEP)
    out = agg.select("request_id", "events", "services", path.alias("operation_path"),
                     "first_seen", "last_seen",
                     ms_between(F.col("first_seen"), F.col("last_seen")).alias("duration_ms"))
    return out.orderBy(F.col("events").desc(), F.col("request_id").asc()).limit(limit)


def request_timeline(ev: DataFrame, request_id) -> DataFrame:
    """Each call of one request with service, identity type, outcome, access kind and caller."""
    df = named(ev).filter(F.col("request_id") == _lit(request_id))
    outcome = F.when(F.col("error_code").isNull(), F.lit(SUCCESS)).otherwise(
        F.concat(F.lit(FAILURE_MARK), F.col("error_code")))
    access = F.when(F.col("read_only"), F.lit(READ_ACCESS)).otherwise(F.lit(WRITE_ACCESS))
    return df.select("event_id", "event_time", "event_source", "event_name", "identity_type",
                     outcome.alias("outcome"), access.alias("access"), "user_name", "issuer_name",
                     "source_ip")


def first_call_of_group() -> Column:
    """Aggregate: identity and time of the first event of a group."""
    return F.min_by(F.struct(identity_key().alias("identity"), F.col("event_time").alias("time")),
                    F.struct("event_time", "event_id"))


def first_call(ev: DataFrame, request_id) -> Column:
    """Identity and time of a request's first event; null for an unknown id."""
    return named(ev).filter(F.col("request_id") == _lit(request_id)).agg(first_call_of_group()).scalar()


def around_call(ev: DataFrame, call: Column, seconds: int = 5) -> DataFrame:
    """What the identity of ``call`` (see ``first_call``) did within ``seconds`` of it; no call gives no rows."""
    at, band = call.getField("time"), F.make_dt_interval(secs=F.lit(seconds))
    near = named(ev).filter(
        F.col("event_date").between(F.to_date(at - band), F.to_date(at + band))
        & F.col("event_time").between(at - band, at + band) & identity_key().eqNullSafe(call.getField("identity")))
    status = F.when(F.col("error_code").isNull(), F.lit("OK")).otherwise(F.lit("ERROR"))
    return near.select("event_id", "event_time", seconds_between(at, F.col("event_time")).alias("delta_seconds"),
                       status.alias("status"), "event_name", "event_source", "request_id")


def temporal_context(ev: DataFrame, request_id, seconds: int = 5) -> DataFrame:
    """What the identity of a request's first call did within ``seconds`` of it."""
    return around_call(ev, first_call(ev, request_id), seconds)


AUTH_ERROR_PREFIXES = ["AccessDenied", "Unauthorized", "Forbidden"]


def is_authorization_error() -> Column:
    return istarts_any(F.col("error_code"), AUTH_ERROR_PREFIXES)


def authorization_errors(ev: DataFrame, limit: int = 20) -> DataFrame:
    """Latest permission failures with caller, role or policy involved, and address."""
    df = named(ev).filter(is_authorization_error())
    return newest(df.select("event_id", "event_time", "event_name", "event_source", "error_code",
                            "error_message", "identity_arn", p("roleArn").alias("role_arn"),
                            p("policyArn").alias("policy_arn"), "source_ip"), limit)


def service_control_loop(ev: DataFrame, invoker: str = "autoscaling.amazonaws.com",
                         role: str = "AutoScaling", limit: int = 20) -> DataFrame:
    """Latest calls of an automatic control loop: instance touched, flag and outcome."""
    df = named(ev).filter((F.col("invoked_by") == invoker)
                          | F.coalesce(icontains(F.col("issuer_name"), role), F.lit(False)))
    outcome = F.when(F.col("error_code").isNull(), F.lit("OK")).otherwise(F.lit("FALLO"))
    return newest(df.select("event_id", "event_time", "event_name", "event_source",
                            p("instancesSet.items[0].instanceId").alias("instance_id"),
                            p("includeAllInstances").alias("all_instances"),
                            outcome.alias("outcome")), limit)


def recent_failures(ev: DataFrame, limit: int = 5) -> DataFrame:
    """Latest failed calls that belong to a request."""
    df = named(ev).filter(F.col("error_code").isNotNull() & F.col("request_id").isNotNull())
    return newest(df.select("event_id", "event_time", "event_name", "request_id", "error_code",
                            "error_message", "identity_arn", "issuer_name"), limit)


# Latency labels of consecutive steps of a request, from fastest.
FAST, NORMAL, SLOW, VERY_SLOW = "⚡ Rapido (cached)", "✓ Normal", "⚠️ Lento", "🔴 Muy lento o timeout"


def step_latencies(ev: DataFrame, request_id, bucket_seconds: int = 60) -> DataFrame:
    """Milliseconds between consecutive calls of one request, labelled by speed."""
    own = named(ev).filter(F.col("request_id") == _lit(request_id))
    steps = with_previous(own, ["request_id"], bucket_seconds=bucket_seconds)
    latency = ms_between(F.col("_prev_time"), F.col("event_time"))
    label = (F.when(F.col("latency_ms") < 10, F.lit(FAST))
             .when(F.col("latency_ms") < 100, F.lit(NORMAL))
             .when(F.col("latency_ms") < 500, F.lit(SLOW))
             .otherwise(F.lit(VERY_SLOW)))
    return steps.withColumn("latency_ms", latency).select(
        "event_id", "event_time", F.col("_position").alias("step"), "event_name", "event_source",
        "latency_ms", label.alias("label"))
