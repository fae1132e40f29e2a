"""Architecture reconstruction: what happened during one request's time span.

The span of a request is its own events plus every event, of any caller,
between its first and last time inclusive.  The bounds come from one small
aggregate and are applied as a filter (including the day column, so a
day-partitioned store reads only the days of the span).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailscope.functions.json import p, r
from trailscope.functions.text import icontains_any
from trailscope.plans.common import ms_between, named, newest
from trailscope.plans.tracing import first_call_of_group

# Architecture layer by service host.
LAYERS = [("apigateway.amazonaws.com", "1. Entrada"), ("lambda.amazonaws.com", "2. Computo"),
          ("dynamodb.amazonaws.com", "3. Persistencia")]
OTHER_LAYER = "4. Otro"

# What finding the latest entry request and its span takes, besides the event's key and day.
ENTRY_COLUMNS = ["event_name", "event_source", "request_id"]


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def is_api_entry() -> Column:
    return (F.col("event_source") == "apigateway.amazonaws.com") & icontains_any(
        F.col("event_name"), ["Invoke", "Execute"])


def api_entry_points(ev: DataFrame, limit: int = 5) -> DataFrame:
    """Latest calls entering through the API gateway: starting points for tracing."""
    df = named(ev).filter(is_api_entry())
    return newest(df.select("event_id", "event_time", "request_id", p("resource").alias("resource"),
                            p("httpMethod").alias("http_method"), p("stage").alias("stage"),
                            "identity_arn", "source_ip"), limit)


def request_bounds(ev: DataFrame, request_id: str | Column) -> Column:
    """First and last time (``lo``, ``hi``) of a request's events; null for an unknown id."""
    own = named(ev).filter(F.col("request_id") == _lit(request_id))
    return own.agg(F.struct(F.min("event_time").alias("lo"), F.max("event_time").alias("hi"))).scalar()


def _of_latest_entry(ev: DataFrame, found: Column) -> Column:
    """An aggregate of the request with the newest API entry call; the request is found in the same pass."""
    newest_first = F.struct((-F.unix_micros("event_time")).alias("age"), "event_id")
    requests = named(ev).filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        found.alias("found"), F.min(F.when(is_api_entry(), newest_first)).alias("entry"))
    return requests.filter(F.col("entry").isNotNull()).orderBy("entry", "request_id").limit(1).select("found").scalar()


def latest_entry_bounds(ev: DataFrame) -> Column:
    """``request_bounds`` of the request with the newest API entry call."""
    return _of_latest_entry(ev, F.struct(F.min("event_time").alias("lo"), F.max("event_time").alias("hi")))


def latest_entry_call(ev: DataFrame) -> Column:
    """``first_call`` of the request with the newest API entry call."""
    return _of_latest_entry(ev, first_call_of_group())


def span(ev: DataFrame, bounds: Column) -> DataFrame:
    """Events between the bounds of a request, with ``_span_start``; null bounds give no rows."""
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    return named(ev).filter(F.col("event_date").between(F.to_date(lo), F.to_date(hi))
                            & F.col("event_time").between(lo, hi)).withColumn("_span_start", lo)


def _trace_columns() -> list[Column]:
    outcome = F.when(F.col("error_code").isNull(), F.lit("OK")).otherwise(F.col("error_code"))
    return [F.col("event_id"), F.col("event_time"),
            ms_between(F.col("_span_start"), F.col("event_time")).alias("ms_from_start"),
            F.col("event_name"), F.col("event_source"), F.col("identity_type"), F.col("issuer_name"),
            outcome.alias("outcome"), p("functionName").alias("function_name"),
            p("tableName").alias("table_name"), p("Key").alias("item_key"), F.col("source_ip"), F.col("request_id")]


def span_trace(ev: DataFrame, bounds: Column) -> DataFrame:
    """Every call in the span, with milliseconds from the span start and its outcome."""
    return span(ev, bounds).select(*_trace_columns())


def span_traces(ev: DataFrame, requests: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """``span_trace`` of every distinct ``request_id`` of ``requests``, which is given as ``traced_request``.

    An event in several spans appears in each; an id that no event has gives no rows.  Each span is cut into
    the minutes that it covers, and events meet only the spans of their own minute.
    """
    ev, seconds = named(ev), F.unix_seconds
    asked = requests.select("request_id").where(F.col("request_id").isNotNull()).distinct()
    spans = ev.join(asked, "request_id", "left_semi").groupBy(F.col("request_id").alias("traced_request")).agg(
        F.min("event_time").alias("_span_start"), F.max("event_time").alias("_span_end"))
    pieces = spans.withColumn("_bucket", F.explode(F.sequence(
        F.floor(seconds("_span_start") / bucket_seconds), F.floor(seconds("_span_end") / bucket_seconds))))
    inside = ev.withColumn("_bucket", F.floor(seconds("event_time") / bucket_seconds)).join(pieces, "_bucket").where(
        F.col("event_time").between(F.col("_span_start"), F.col("_span_end")))
    return inside.select("traced_request", *_trace_columns())


def span_roles(ev: DataFrame, bounds: Column) -> DataFrame:
    """Issuing roles that acted during the span, with service, operation and time."""
    return span(ev, bounds).filter(F.col("issuer_arn").isNotNull()).select(
        "issuer_name", "issuer_arn", "event_source", "event_name", "event_time").distinct()


def span_parameters(ev: DataFrame, bounds: Column) -> DataFrame:
    """Parameters, status code and architecture layer of every call in the span."""
    layer = F.lit(OTHER_LAYER)
    for host, label in reversed(LAYERS):
        layer = F.when(F.col("event_source") == host, F.lit(label)).otherwise(layer)
    return span(ev, bounds).select("event_id", "event_time", "event_name", "event_source",
                                       "request_parameters", r("statusCode").alias("status_code"),
                                       layer.alias("layer"))


def span_errors(ev: DataFrame, bounds: Column) -> DataFrame:
    """Errors raised anywhere in the span, with the function and table involved."""
    return span(ev, bounds).filter(F.col("error_code").isNotNull()).select(
        "event_id", "event_time", "event_name", "event_source", "error_code", "error_message",
        p("functionName").alias("function_name"), p("tableName").alias("table_name"))


def request_investigation(ev: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Span summary of every API entry request at once.

    Spans are counted with a bucketed range join: each request's [first, last]
    interval is expanded into the ``bucket_seconds`` buckets it covers, and
    joined on the bucket to per-second event counts and to distinct
    (second, issuing role) pairs.  The work grows with the spans' lengths and
    the events inside them, never with pairs of requests.
    """
    ev = named(ev)
    entries = ev.filter(is_api_entry() & F.col("request_id").isNotNull()).select("request_id").distinct()
    own = ev.filter(F.col("request_id").isNotNull()).join(entries, "request_id", "left_semi").groupBy(
        "request_id").agg(F.count(F.lit(1)).alias("own_events"), F.min("event_time").alias("lo"),
                          F.max("event_time").alias("hi"))
    sec = F.unix_seconds
    intervals = own.withColumn("_bucket", F.explode(F.sequence(
        F.floor(sec("lo") / bucket_seconds), F.floor(sec("hi") / bucket_seconds))))
    per_second = ev.groupBy("event_time").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("error_code").isNotNull()).alias("_err"))
    per_second = per_second.withColumn("_bucket", F.floor(sec("event_time") / bucket_seconds))
    counted = intervals.join(per_second, "_bucket").filter(
        F.col("event_time").between(F.col("lo"), F.col("hi"))).groupBy("request_id").agg(
        F.sum("_n").alias("span_events"), F.sum("_err").alias("span_errors"))
    roles_at = ev.filter(F.col("issuer_arn").isNotNull()).select("event_time", "issuer_arn").distinct()
    roles_at = roles_at.withColumn("_bucket", F.floor(sec("event_time") / bucket_seconds))
    roles = intervals.join(roles_at, "_bucket").filter(
        F.col("event_time").between(F.col("lo"), F.col("hi"))).groupBy("request_id").agg(
        F.count_distinct("issuer_arn").alias("roles"))
    out = own.join(counted, "request_id", "left").join(roles, "request_id", "left")
    return out.select(
        "request_id", "own_events", F.col("span_events").cast("long").alias("span_events"),
        (F.col("span_events") - F.col("own_events")).cast("long").alias("foreign_events"),
        F.col("span_errors").cast("long").alias("span_errors"),
        F.coalesce(F.col("roles"), F.lit(0)).cast("long").alias("roles"),
        ms_between(F.col("lo"), F.col("hi")).alias("duration_ms"))
