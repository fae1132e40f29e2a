"""Security roll-ups: per identity, per day, by authentication signature, session age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.identity import identity_key
from trailscope.plans.common import minutes_between, named
from trailscope.plans.identity import is_cross_account, is_sensitive_without_mfa
from trailscope.plans.parameters import is_access_denied, is_off_hours_write
from trailscope.plans.tracing import is_authorization_error


def identity_risk_profile(ev: DataFrame) -> DataFrame:
    """One risk row per identity: denials, unprotected sensitive changes, cross-account
    calls, off-hours writes and address spread."""
    df = named(ev).withColumn("_ident", identity_key())
    agg = df.groupBy("_ident").agg(
        F.min_by(F.struct("identity_type", "invoked_by"), F.struct("event_time", "event_id")).alias("_first"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_access_denied()).alias("denials"),
        F.count_if(is_sensitive_without_mfa()).alias("sensitive_no_mfa"),
        F.count_if(is_cross_account()).alias("cross_account"),
        F.count_if(is_off_hours_write()).alias("off_hours_writes"),
        F.count_distinct("source_ip").alias("source_ips"))
    return agg.select(
        F.col("_ident.p").alias("principal_id"), F.col("_ident.a").alias("identity_arn"),
        F.col("_ident.k").alias("access_key_id"), F.col("_first.identity_type").alias("identity_type"),
        F.col("_first.invoked_by").alias("invoked_by"), "events", "denials", "sensitive_no_mfa",
        "cross_account", "off_hours_writes", "source_ips")


def daily_security_digest(ev: DataFrame) -> DataFrame:
    """Per day: denials, cross-account calls, unprotected sensitive changes, off-hours
    writes and failed console sign-ins."""
    return named(ev).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_authorization_error()).alias("denials"),
        F.count_if(is_cross_account()).alias("cross_account"),
        F.count_if(is_sensitive_without_mfa()).alias("sensitive_no_mfa"),
        F.count_if(is_off_hours_write()).alias("off_hours_writes"),
        F.count_if((F.col("event_name") == "ConsoleLogin") & F.col("error_code").isNotNull())
        .alias("failed_signins"))


def authentication_signatures(ev: DataFrame) -> DataFrame:
    """Events and distinct identities for four authentication signatures."""
    t = F.col("identity_type")
    sigs = [
        ("service_auto_auth", (t == "AssumedRole") & F.col("invoked_by").isNotNull()),
        ("human_with_mfa", (t == "IAMUser") & F.col("mfa_authenticated")),
        ("app_via_role", (t == "AssumedRole") & F.col("issuer_arn").isNotNull()
         & F.col("invoked_by").isNull()),
        ("cross_account", is_cross_account()),
    ]
    df = named(ev).withColumn("_ident", identity_key())
    agg = df.agg(*[c for name, cond in sigs for c in (
        F.count_if(cond).alias(f"{name}_events"),
        F.count_distinct(F.when(cond, F.col("_ident"))).alias(f"{name}_ids"))])
    rows = F.array(*[F.struct(F.lit(name).alias("signature"),
                              F.col(f"{name}_events").alias("events"),
                              F.col(f"{name}_ids").alias("identities")) for name, _ in sigs])
    return agg.select(F.inline(rows))


def credential_age(ev: DataFrame) -> DataFrame:
    """Minutes from session creation to each use of temporary credentials."""
    df = named(ev).filter(F.col("session_creation_date").isNotNull())
    return df.select("event_id", "event_time", "principal_id", "identity_type",
                     "session_creation_date",
                     minutes_between(F.col("session_creation_date"), F.col("event_time"))
                     .alias("age_minutes"))


def role_permissions_used(ev: DataFrame) -> DataFrame:
    """Operations that each role's sessions called, and how often they were denied: what a least-privilege policy needs."""
    denied = F.coalesce(is_authorization_error(), F.lit(False))
    used = F.when(~denied, F.col("event_time"))
    return named(ev).where(F.col("issuer_arn").isNotNull()).groupBy("issuer_arn", "event_source", "event_name").agg(
        F.count("*").alias("calls"), F.count_if(denied).alias("denied"), F.min(used).alias("first_used"),
        F.max(used).alias("last_used"), F.count_distinct("principal_id").alias("sessions"))
