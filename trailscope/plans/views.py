"""The five standing views of the trail and their row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailscope.functions.rules import (
    BROWSER_WORDS, HUMAN_TYPES, PATTERN_ACTION_WORDS, PATTERN_WRITE_PREFIXES, credential_source,
    is_action_op, is_read_op, is_write_op, service_domain)
from trailscope.functions.text import icontains, icontains_any, istarts_any
from trailscope.plans.common import named


def is_enriched() -> Column:
    return F.col("event_name").isNotNull() & F.col("event_source").isNotNull() & F.col("region").isNotNull()


def is_human() -> Column:
    return (is_enriched() & F.col("identity_type").isin(HUMAN_TYPES)
            & icontains_any(F.col("user_agent"), BROWSER_WORDS)
            & ~icontains(F.col("user_name"), "service")
            & ~F.col("event_name").isin("ConsoleLogin", "CheckMfa"))


def events_enriched(ev: DataFrame) -> DataFrame:
    """Events with a known operation, service and region, every trail column kept."""
    return ev.filter(is_enriched())


def service_interactions(ev: DataFrame) -> DataFrame:
    """Service-to-service call edges: calls per (calling service, target service, operation)."""
    return (named(ev).filter(F.col("invoked_by").isNotNull())
            .groupBy(F.col("invoked_by").alias("caller_service"),
                     F.col("event_source").alias("target_service"),
                     F.col("event_name").alias("action"))
            .agg(F.count(F.lit(1)).alias("interaction_count")))


def human_activity(ev: DataFrame) -> DataFrame:
    """Calls made by people: human identity types on a browser, sign-in and MFA checks excluded."""
    return ev.filter(is_human()).select(
        "event_id", "event_time", "event_name", "event_source", "identity_type",
        "user_name", "user_agent", "source_ip")


def credential_analysis(ev: DataFrame) -> DataFrame:
    """The kind of credential behind every named event."""
    return named(ev).select(
        "event_id", "event_time", credential_source().alias("credential_source"), "identity_type",
        "principal_id", "identity_arn", "invoked_by", "event_name", "event_source",
        "mfa_authenticated", "session_creation_date")


def service_classification(ev: DataFrame) -> DataFrame:
    """Per service: operation counts by kind, an access pattern and a functional domain."""
    n = F.col("event_name")
    agg = named(ev).groupBy("event_source").agg(
        F.count_distinct(n).alias("total_operations"),
        F.count_if(is_write_op(n)).alias("write_operations"),
        F.count_if(is_read_op(n)).alias("read_operations"),
        F.count_if(is_action_op(n)).alias("action_operations"),
        F.count_if(istarts_any(n, PATTERN_WRITE_PREFIXES)).alias("_pattern_writes"),
        F.count_if(icontains_any(n, PATTERN_ACTION_WORDS)).alias("_pattern_actions"),
        F.count_if(icontains(n, "Invoke")).alias("_invokes"),
        F.count(F.lit(1)).alias("total_calls"),
    )
    pattern = (F.when(F.col("_pattern_writes") == 0, F.lit("ReadOnly"))
               .when(F.col("read_operations") == 0, F.lit("WriteOnly"))
               .when(F.col("_pattern_actions") > 0, F.lit("ActionBased"))
               .otherwise(F.lit("CRUD")))
    domain = service_domain(F.col("_invokes") > 0, F.col("event_source"))
    return agg.select("event_source", "total_operations", "write_operations", "read_operations",
                      "action_operations", pattern.alias("service_pattern"),
                      domain.alias("service_domain"), "total_calls")


def view_counts(ev: DataFrame) -> DataFrame:
    """Row count of each view, from one pass over the trail.

    The two grouped views have one row per distinct key, so their keys are counted.
    """
    known = F.col("event_name").isNotNull()
    edge = F.when(known & F.col("invoked_by").isNotNull(), F.struct("invoked_by", "event_source", "event_name"))
    counts = {
        "events_enriched": F.count_if(is_enriched()),
        "service_interactions": F.count_distinct(edge),
        "human_activity": F.count_if(is_human()),
        "credential_analysis": F.count_if(known),
        "service_classification": F.count_distinct(F.when(known, F.struct("event_source"))),
    }
    row = ev.agg(*(count.alias(view) for view, count in counts.items()))
    return row.select(F.inline(F.array(*(
        F.struct(F.lit(view).alias("view_name"), F.col(view).alias("row_count")) for view in counts))))
