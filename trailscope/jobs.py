"""Runnable jobs: each takes a Spark session and a folder of feed tables.

The folder holds ``trail_events`` (the raw feed), ``load_ledger`` and
``known_identities`` as Parquet tables.  Every job builds the trail from the
raw feed and runs one report or load over it.  Where a report needs a
parameter that is about the data (a time, a request, a session), the job picks
it from the trail inside the query plan, as an investigator would: the latest
entry request, the session behind the latest role assumption, and so on.

Jobs that write (loads, reloads, streams) use a new folder under the
session's ``spark.checkpoint.dir`` for every run.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.functions.text import istarts_any
from trailscope.operators import dimensions as dim
from trailscope.operators import star, store
from trailscope.operators.trail import CHOICE_COLUMNS, build_trail, classify_envelopes, first_deliveries, flatten_events
from trailscope.plans import (api_usage, credentials, graphs, identity, novelty, overview, parameters, patterns, resources, security,
                              services, spans, tracing, views)
from trailscope.plans.common import named
from trailscope.session import ensure_utc, run_dir
from trailscope.sources.feed import known_identities, load_ledger, trace_requests, trail_events


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return trail_events(spark, folder)


def trail(spark: SparkSession, folder: str) -> DataFrame:
    """The trail of the folder's feed: one row per stored event."""
    return build_trail(_raw(spark, folder))


def written_trail(spark: SparkSession, folder: str) -> DataFrame:
    """The trail, written once to a new day-partitioned table and read back.

    For jobs that read the trail many times (a parameter picked from the data,
    then the bounds it implies, then the rows inside them): each read of the
    built trail would parse and deduplicate the whole feed again.  The written
    table is read with column and day pruning, time filters reach the scan, and
    the lineage of every later step starts at the table, on the shared folder.
    """
    ev = trail(spark, folder)
    path = run_dir(spark, "trail")
    store.write_days(ev, path, "overwrite")
    return spark.read.schema(ev.schema).parquet(path).select(*ev.columns)


def parsed_trail(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``columns`` of the trail, for jobs that read it more than once.

    The feed is parsed once, into a new table of these columns.  Each read then picks the
    rows to keep from that, and filters on the event time are applied before.
    """
    chosen = dict.fromkeys([*CHOICE_COLUMNS, "event_date", *columns])
    rows = _written(flatten_events(classify_envelopes(_raw(spark, folder))).select(*chosen), "parsed-feed")
    return first_deliveries(rows).select(*dict.fromkeys(["event_id", "event_time", "event_date", *columns]))


def _written(df: DataFrame, name: str) -> DataFrame:
    """A small table that is read several times, written once and read back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Parameters picked from the data.

def latest_time(ev: DataFrame) -> Column:
    """The trail's latest event time, the 'now' of a historical trail."""
    return ev.agg(F.max("event_time")).scalar()


def _latest(df: DataFrame, col: str) -> Column:
    """Value of ``col`` on the newest row (event_time desc, event_id asc)."""
    return df.orderBy(F.col("event_time").desc(), F.col("event_id").asc()).limit(1).select(col).scalar()


def latest_entry_request(ev: DataFrame) -> Column:
    """Request id of the newest API gateway entry call that belongs to a request."""
    entries = named(ev).filter(spans.is_api_entry() & F.col("request_id").isNotNull())
    return _latest(entries, "request_id")


def busiest_session(ev: DataFrame) -> Column:
    """``session``, the name (after ':' in the principal) with the most assumed-role calls, and ``latest``, the
    trail's latest time, found in one pass."""
    session = F.when(F.col("event_name").isNotNull() & F.col("principal_id").contains(":"), F.substring_index("principal_id", ":", -1))
    counts = ev.groupBy(session.alias("session")).agg(F.count("*").alias("calls"), F.max("event_time").alias("latest"))
    first = F.when(F.col("session").isNotNull(), F.struct((-F.col("calls")).alias("calls"), "session"))
    return counts.agg(F.struct(F.min_by("session", first).alias("session"), F.max("latest").alias("latest"))).scalar()


def _latest_role_caller(ev: DataFrame) -> DataFrame:
    return events_with_issuer(ev).filter(istarts_any(F.col("event_name"), ["AssumeRole"]))


def events_with_issuer(ev: DataFrame) -> DataFrame:
    return views.events_enriched(ev).filter(
        (F.col("identity_type") == "AssumedRole") & F.col("issuer_name").isNotNull())


def _session_events(ev: DataFrame) -> DataFrame:
    return views.events_enriched(ev).filter(F.col("principal_id").contains(":"))


# Views.

def events_enriched(spark, folder):
    return views.events_enriched(trail(spark, folder))


def service_interactions(spark, folder):
    return views.service_interactions(trail(spark, folder))


def human_activity(spark, folder):
    return views.human_activity(trail(spark, folder))


def credential_analysis(spark, folder):
    return views.credential_analysis(trail(spark, folder))


def service_classification(spark, folder):
    return views.service_classification(trail(spark, folder))


def view_counts(spark, folder):
    return views.view_counts(trail(spark, folder))


# Overview.

def trail_summary(spark, folder):
    return overview.trail_summary(trail(spark, folder))


def daily_pulse(spark, folder):
    return overview.daily_pulse(trail(spark, folder))


def daily_pulse_store(spark, folder):
    """Load the feed into a new store, then report the daily pulse from the store alone."""
    return overview.daily_pulse(store.stored_events(spark, loaded_store(spark, folder)))


def daily_pulse_approx(spark, folder):
    return overview.daily_pulse_approx(trail(spark, folder))


def daily_write_requests(spark, folder):
    return overview.daily_write_requests(trail(spark, folder))


def autonomous_services(spark, folder):
    return overview.autonomous_services(trail(spark, folder))


def actor_mix(spark, folder):
    return overview.actor_mix(trail(spark, folder))


# API usage.

def service_verbosity(spark, folder):
    return api_usage.service_verbosity(trail(spark, folder))


def top_operations(spark, folder):
    return api_usage.top_operations(trail(spark, folder))


def client_fingerprints(spark, folder):
    return api_usage.client_fingerprints(trail(spark, folder))


def recent_calls_by_client(spark, folder):
    """ListBuckets calls in the two hours before the latest one."""
    ev = trail(spark, folder)
    as_of = _latest(ev.filter(F.col("event_name") == "ListBuckets"), "event_time")
    return api_usage.recent_calls_by_client(ev, as_of)


def operation_categories(spark, folder):
    return api_usage.operation_categories(trail(spark, folder))


def region_distribution(spark, folder):
    return api_usage.region_distribution(trail(spark, folder))


def sample_hidden_callers(spark, folder):
    """A sample of hidden callers in the trail's last 24 hours."""
    ev = trail(spark, folder)
    return api_usage.sample_hidden_callers(ev, latest_time(ev), seed=42)


# Identity.

def identity_type_profile(spark, folder):
    return identity.identity_type_profile(trail(spark, folder))


def role_assumptions(spark, folder):
    return identity.role_assumptions(trail(spark, folder))


def session_trail(spark, folder):
    """The busiest role session over the trail's last day."""
    ev = trail(spark, folder)
    busiest = busiest_session(ev)
    since = busiest.getField("latest") - F.make_dt_interval(days=F.lit(1))
    return identity.session_trail(ev, busiest.getField("session"), since)


def direct_key_usage(spark, folder):
    return identity.direct_key_usage(trail(spark, folder))


def stale_roles(spark, folder):
    return identity.stale_roles(trail(spark, folder))


def cross_account_access(spark, folder):
    return identity.cross_account_access(trail(spark, folder))


def mfa_posture(spark, folder):
    return identity.mfa_posture(trail(spark, folder))


def sensitive_without_mfa(spark, folder):
    return identity.sensitive_without_mfa(trail(spark, folder))


def recent_role_assumptions(spark, folder):
    """Assumptions in the hour up to the latest one made by an assumed-role caller,
    by callers of that caller's role."""
    ev = trail(spark, folder)
    latest = _latest_role_caller(ev)
    return identity.recent_role_assumptions(ev, _latest(latest, "issuer_name"),
                                            _latest(latest, "event_time"))


def recent_session_calls(spark, folder):
    """Calls in the hour up to the latest session call, by that session."""
    ev = trail(spark, folder)
    latest = _session_events(ev)
    session = F.substring_index(_latest(latest, "principal_id"), ":", -1)
    return identity.recent_session_calls(ev, session, _latest(latest, "event_time"))


def issued_credentials(spark, folder):
    return identity.issued_credentials(trail(spark, folder))


def credential_examples(spark, folder):
    return identity.credential_examples(trail(spark, folder))


# Parameters, addresses and policy.

def write_parameter_profile(spark, folder):
    return parameters.write_parameter_profile(trail(spark, folder))


def source_ip_profile(spark, folder):
    return parameters.source_ip_profile(trail(spark, folder))


def source_ip_profile_approx(spark, folder):
    return parameters.source_ip_profile_approx(trail(spark, folder))


def denied_by_ip(spark, folder):
    return parameters.denied_by_ip(trail(spark, folder))


def tag_usage(spark, folder):
    return parameters.tag_usage(trail(spark, folder))


def off_hours_writes(spark, folder):
    return parameters.off_hours_writes(trail(spark, folder))


def policy_compliant(spark, folder):
    return parameters.policy_compliant(trail(spark, folder))


def policy_violations(spark, folder):
    return parameters.policy_violations(trail(spark, folder))


# Service behaviour.

def service_report(spark, folder):
    return services.service_report(trail(spark, folder))


def transient_errors(spark, folder):
    return services.transient_errors(trail(spark, folder))


def create_then_missing(spark, folder):
    return services.create_then_missing(trail(spark, folder))


def pagination_usage(spark, folder):
    return services.pagination_usage(trail(spark, folder))


def idempotent_retries(spark, folder):
    return services.idempotent_retries(trail(spark, folder))


def dependency_map(spark, folder):
    return services.dependency_map(trail(spark, folder))


def caller_fanout(spark, folder):
    return services.caller_fanout(trail(spark, folder))


def messaging_comparison(spark, folder):
    return services.messaging_comparison(trail(spark, folder))


def service_drilldown(spark, folder):
    return services.service_drilldown(trail(spark, folder))


def error_catalog(spark, folder):
    return services.error_catalog(trail(spark, folder))


# Tracing.

def request_chains(spark, folder):
    return tracing.request_chains(trail(spark, folder))


def request_timeline(spark, folder):
    ev = trail(spark, folder)
    return tracing.request_timeline(ev, latest_entry_request(ev))


def temporal_context(spark, folder):
    ev = trail(spark, folder)
    return tracing.around_call(ev, spans.latest_entry_call(ev))


def authorization_errors(spark, folder):
    return tracing.authorization_errors(trail(spark, folder))


def service_control_loop(spark, folder):
    return tracing.service_control_loop(trail(spark, folder))


def recent_failures(spark, folder):
    return tracing.recent_failures(trail(spark, folder))


def step_latencies(spark, folder):
    ev = trail(spark, folder)
    return tracing.step_latencies(ev, latest_entry_request(ev))


# Spans.

def api_entry_points(spark, folder):
    return spans.api_entry_points(trail(spark, folder))


def span_trace(spark, folder):
    ev = parsed_trail(spark, folder, *spans.ENTRY_COLUMNS, "identity_type", "issuer_name", "error_code", "source_ip", "request_parameters")
    return spans.span_trace(ev, spans.latest_entry_bounds(ev))


def span_trace_by_id(spark, folder):
    """The spans of all requests that investigators asked for."""
    return spans.span_traces(trail(spark, folder), trace_requests(spark, folder))


def span_roles(spark, folder):
    ev = parsed_trail(spark, folder, *spans.ENTRY_COLUMNS, "issuer_name", "issuer_arn")
    return spans.span_roles(ev, spans.latest_entry_bounds(ev))


def span_parameters(spark, folder):
    ev = parsed_trail(spark, folder, *spans.ENTRY_COLUMNS, "request_parameters", "response_elements")
    return spans.span_parameters(ev, spans.latest_entry_bounds(ev))


def span_errors(spark, folder):
    ev = parsed_trail(spark, folder, *spans.ENTRY_COLUMNS, "error_code", "error_message", "request_parameters")
    return spans.span_errors(ev, spans.latest_entry_bounds(ev))


def request_investigation(spark, folder):
    return spans.request_investigation(written_trail(spark, folder))


# Security and patterns.

def identity_risk_profile(spark, folder):
    return security.identity_risk_profile(trail(spark, folder))


def daily_security_digest(spark, folder):
    return security.daily_security_digest(trail(spark, folder))


def authentication_signatures(spark, folder):
    return security.authentication_signatures(trail(spark, folder))


def role_permissions_used(spark, folder):
    return security.role_permissions_used(trail(spark, folder))


def credential_age(spark, folder):
    return security.credential_age(trail(spark, folder))


def health_check_loops(spark, folder):
    return patterns.health_check_loops(trail(spark, folder))


def cascade_failures(spark, folder):
    return patterns.cascade_failures(trail(spark, folder))


def throttle_then_success(spark, folder):
    return patterns.throttle_then_success(trail(spark, folder))


def config_drift(spark, folder):
    return patterns.config_drift(trail(spark, folder))


def architecture_signatures(spark, folder):
    return patterns.architecture_signatures(trail(spark, folder))


def credential_trail(spark, folder):
    return credentials.credential_trail(trail(spark, folder), _written)


def first_time_access(spark, folder):
    return novelty.first_time_access(_written(novelty.first_uses(trail(spark, folder)), "first-uses"))


def unusual_activity_days(spark, folder):
    return novelty.unusual_activity_days(trail(spark, folder))


# Graphs.

def affected_resource_graph(spark, folder):
    full = build_trail(_raw(spark, folder), keep_delivery=True)
    return graphs.affected_resource_graph(full, dim.extract_resources(full))


def role_assumption_reach(spark, folder):
    return graphs.role_assumption_reach(trail(spark, folder))


# Star tables.

def build_dictionaries(spark, folder):
    return dim.build_dictionaries(trail(spark, folder))


def upsert_identities(spark, folder):
    return dim.upsert_identities(trail(spark, folder), known_identities(spark, folder))


def build_issuers(spark, folder):
    return dim.build_issuers(trail(spark, folder))


def extract_resources(spark, folder):
    full = build_trail(_raw(spark, folder), keep_delivery=True)
    return dim.extract_resources(full).drop("event_date")


def tls_fingerprints(spark, folder):
    return dim.tls_fingerprints(trail(spark, folder))


def build_calendar(spark, folder):
    return dim.build_calendar(trail(spark, folder))


def enrich_star(spark, folder):
    """Load the feed into a stored star, then rebuild the enriched view from its tables alone."""
    root = loaded_store(spark, folder)
    star.load_star(spark, root, known_identities(spark, folder))
    columns = ["event_id", "event_time", "event_name", "event_source", "region", "identity_type", "principal_id",
               "user_agent", "error_code"]
    return views.events_enriched(star.stored_trail(spark, root)).select(*columns)


def load_star_store(spark, folder):
    """Load the star in two steps, pages up to mid-October first, and report all dictionary values with their ids."""
    raw, cutoff = _raw(spark, folder), F.lit("2026-10-16 00:00:00").cast("timestamp")
    root = run_dir(spark, "star")
    for load, part in enumerate((F.col("delivered_at") <= cutoff, F.col("delivered_at") > cutoff), 1):
        store.load_pages(spark, raw.filter(part), root)
        star.load_star(spark, root, known_identities(spark, folder), load)
    return star.value_usage(spark, root)


# Stored resources.

def loaded_store(spark: SparkSession, folder: str) -> str:
    """Load the folder's feed into a new store; returns the store's folder."""
    root = run_dir(spark, "store")
    store.load_pages(spark, _raw(spark, folder), root)
    return root


def resources_per_identity(spark, folder):
    root = loaded_store(spark, folder)
    return resources.resources_per_identity(store.stored_events(spark, root), store.stored_resources(spark, root))


def resource_audit(spark, folder):
    root = loaded_store(spark, folder)
    return resources.resource_audit(store.stored_events(spark, root), store.stored_resources(spark, root))


# Loads.

def validate_envelopes(spark, folder):
    """Classify every envelope and keep the rejected ones in a quarantine table."""
    raw = _raw(spark, folder)
    out = run_dir(spark, "quarantine")
    store.quarantine_rows(store.classify(raw)).write.mode("overwrite").parquet(out)
    return store.validate_envelopes(raw)


def ingest_metrics(spark, folder):
    return store.ingest_metrics(_raw(spark, folder))


def store_totals(spark, folder):
    ev = trail(spark, folder)
    return ev.agg(F.count(F.lit(1)).alias("events"), F.count_distinct("event_source").alias("services"))


def pending_days(spark, folder):
    return store.pending_days(trail(spark, folder), load_ledger(spark, folder))


def cap_per_day(spark, folder):
    """A quick partial load: the newest 500 envelopes of each day."""
    return store.cap_per_day(_raw(spark, folder), max_events=500)


def ingest_trail(spark, folder):
    """Load the feed into a new store, skipping ledgered days; returns the stored events."""
    root = run_dir(spark, "store")
    return store.ingest_trail(spark, _raw(spark, folder), load_ledger(spark, folder), root)


def _delivery_cutoff(raw: DataFrame, fraction: float) -> Column:
    """A delivery instant ``fraction`` of the way through the feed's delivery period."""
    b = raw.agg(F.min("delivered_at").alias("a"), F.max("delivered_at").alias("b"))
    span = F.unix_micros(F.col("b")) - F.unix_micros(F.col("a"))
    return b.select(F.timestamp_micros(F.unix_micros(F.col("a")) + (span * fraction).cast("long"))).scalar()


def merge_late_pages(spark, folder):
    """Load pages delivered up to mid-feed, then merge the later pages into that store."""
    raw = _raw(spark, folder)
    cutoff = _delivery_cutoff(raw, 0.5)
    root = run_dir(spark, "merge")
    store.load_pages(spark, raw.filter(F.col("delivered_at") <= cutoff), root)
    store.merge_late_pages(spark, raw.filter(F.col("delivered_at") > cutoff), root)
    return store.stored_events(spark, root)


def resume_interrupted_load(spark, folder):
    """A load stopped after the first third of the deliveries, then run again to the end."""
    raw = _raw(spark, folder)
    ledger = load_ledger(spark, folder)
    cutoff = _delivery_cutoff(raw, 1 / 3)
    root = run_dir(spark, "resume")
    store.load_pages(spark, raw.filter(F.col("delivered_at") <= cutoff), root, skip_days=ledger)
    store.load_pages(spark, raw, root, skip_days=ledger)
    return store.stored_events(spark, root)


def reload_days(spark, folder):
    """Load the feed, then force a reload of the first ledgered day, the last day,
    a day before the feed (which ends empty), and the first day listed twice."""
    raw = _raw(spark, folder)
    root = run_dir(spark, "reload")
    ledger = load_ledger(spark, folder)
    store.load_pages(spark, raw, root)
    ev = store.stored_events(spark, root)
    ledgered = ev.join(ledger.select(F.col("ingested_date").alias("event_date")), "event_date",
                       "left_semi").agg(F.min("event_date")).first()[0]
    lo, hi = ev.agg(F.min("event_date"), F.max("event_date")).first()
    first = ledgered or lo
    days = [first, hi, lo - datetime.timedelta(days=1), first]
    return store.reload_days(spark, raw, root, days)


def scheduled_daily_load(spark, folder):
    """All daily loads over the feed's period, with the day on which each event was stored."""
    events = store.scheduled_loads(spark, _raw(spark, folder), run_dir(spark, "scheduled"))
    return events.select("event_id", "event_time", "event_date", "event_name", "event_source", "loaded_on")


def days_to_reload(spark, folder):
    """Ledgered days that got events after their load."""
    return store.days_to_reload(build_trail(_raw(spark, folder), keep_delivery=True), load_ledger(spark, folder))
