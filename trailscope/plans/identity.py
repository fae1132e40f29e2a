"""Identity and credential reports: who calls, with which keys, roles and MFA."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.json import p, r
from trailscope.functions.rules import is_sensitive_op
from trailscope.functions.text import icontains, istarts_any, sorted_distinct_join
from trailscope.plans.common import as_time, named, newest, since_hours
from trailscope.plans.views import credential_analysis, events_enriched

CROSS_ACCOUNT_LABEL = "⚠ CROSS-ACCOUNT"
MFA_ON, MFA_OFF = "✓ Con MFA", "✗ Sin MFA"


def identity_type_profile(ev: DataFrame) -> DataFrame:
    """Per identity type: calls, services, operations, distinct principals, active period."""
    return named(ev).groupBy("identity_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_source").alias("services"),
        F.count_distinct("event_name").alias("operations"),
        F.count_distinct("principal_id").alias("principals"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))


def role_assumptions(ev: DataFrame, limit: int = 10) -> DataFrame:
    """Latest role assumptions: caller, role, session name, issued key and expiry."""
    df = named(ev).filter(istarts_any(F.col("event_name"), ["AssumeRole"]))
    return newest(df.select(
        "event_id", "event_time", "event_name", "identity_arn", p("roleArn").alias("role_arn"),
        p("roleSessionName").alias("session_name"),
        r("credentials.accessKeyId").alias("issued_key"),
        r("credentials.expiration").alias("expiration"), "issuer_name", "source_ip"), limit)


def _status() -> F.Column:
    return F.when(F.col("error_code").isNull(), F.lit("OK")).otherwise(F.lit("ERROR"))


def session_trail(ev: DataFrame, session, since, limit: int = 20) -> DataFrame:
    """What one role session did after ``since``, oldest first."""
    needle = F.concat(F.lit(":"), session if isinstance(session, F.Column) else F.lit(session))
    df = named(ev).filter(icontains(F.col("principal_id"), needle)
                          & (F.col("event_time") > as_time(since)))
    return (df.select("event_id", "event_time", "event_name", "event_source", "principal_id",
                      _status().alias("status"), "source_ip")
            .orderBy(F.col("event_time").asc(), F.col("event_id").asc()).limit(limit))


def direct_key_usage(ev: DataFrame) -> DataFrame:
    """Use of long-lived user keys: per user and key, calls, services and active period."""
    df = ev.filter((F.col("identity_type") == "IAMUser") & F.col("access_key_id").isNotNull())
    return df.groupBy("user_name", "identity_arn", "access_key_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_source").alias("services"),
        sorted_distinct_join("event_source", ",").alias("service_list"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))


def stale_roles(ev: DataFrame, limit: int = 20) -> DataFrame:
    """Roles named in requests, least recently referenced first."""
    df = named(ev).select(p("roleArn").alias("role_arn"), "event_time").filter(
        F.col("role_arn").isNotNull())
    agg = df.groupBy("role_arn").agg(F.count(F.lit(1)).alias("references"),
                                     F.max("event_time").alias("last_reference"))
    return agg.orderBy(F.col("last_reference").asc(), F.col("role_arn").asc()).limit(limit)


def is_cross_account() -> F.Column:
    return (F.col("identity_account").isNotNull() & F.col("recipient_account_id").isNotNull()
            & (F.col("identity_account") != F.col("recipient_account_id")))


def cross_account_access(ev: DataFrame, limit: int = 10) -> DataFrame:
    """Latest calls whose caller account differs from the receiving account."""
    df = named(ev).filter(is_cross_account())
    return newest(df.select("event_id", "event_time", "event_name", "event_source", "identity_arn",
                            "identity_account", "recipient_account_id",
                            F.lit(CROSS_ACCOUNT_LABEL).alias("access")), limit)


def mfa_posture(ev: DataFrame) -> DataFrame:
    """Calls with and without MFA per human-style identity type."""
    df = named(ev).filter(F.col("identity_type").isin("IAMUser", "AssumedRole"))
    state = F.when(F.col("mfa_authenticated"), F.lit(MFA_ON)).otherwise(F.lit(MFA_OFF))
    return df.groupBy(state.alias("mfa_state"), "identity_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_name").alias("operations"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))


def is_sensitive_without_mfa() -> F.Column:
    return ((F.col("identity_type") == "IAMUser") & ~F.col("mfa_authenticated")
            & is_sensitive_op(F.col("event_name")))


def sensitive_without_mfa(ev: DataFrame, limit: int = 15) -> DataFrame:
    """Latest identity and policy changes by users without MFA."""
    df = named(ev).filter(is_sensitive_without_mfa())
    return newest(df.select("event_id", "event_time", "event_name", "user_name", "source_ip",
                            p("roleArn").alias("role_arn"), p("policyArn").alias("policy_arn")),
                  limit)


def recent_role_assumptions(ev: DataFrame, role, as_of, hours: float = 1) -> DataFrame:
    """Role assumptions in the last ``hours`` by callers whose own ARN mentions ``role``."""
    df = events_enriched(ev).filter(
        istarts_any(F.col("event_name"), ["AssumeRole"]) & icontains(F.col("identity_arn"), role)
        & since_hours(as_of, hours))
    return df.select("event_id", "event_time", "event_name", "event_source", "identity_arn",
                     "principal_id", "source_ip")


def recent_session_calls(ev: DataFrame, session, as_of, hours: float = 1) -> DataFrame:
    """Calls in the last ``hours`` by principals whose id mentions ``session``."""
    df = events_enriched(ev).filter(icontains(F.col("principal_id"), session)
                                    & since_hours(as_of, hours))
    return df.select("event_id", "event_time", "event_name", "event_source", "principal_id",
                     "error_code", "source_ip")


def issued_credentials(ev: DataFrame, limit: int = 5) -> DataFrame:
    """Latest temporary credentials issued by AssumeRole, with a shortened session token."""
    df = named(ev).filter(F.col("event_name") == "AssumeRole")
    return newest(df.select(
        "event_id", "event_time", "identity_arn", p("roleArn").alias("role_arn"),
        r("credentials.accessKeyId").alias("issued_key"),
        F.substring(r("credentials.sessionToken"), 1, 8).alias("token_prefix"),
        r("sourceIdentity").alias("source_identity")), limit)


def credential_examples(ev: DataFrame) -> DataFrame:
    """Calls per credential source, identity, operation, service and MFA state."""
    return credential_analysis(ev).groupBy(
        "credential_source", "identity_type", "principal_id", "event_name", "event_source",
        "mfa_authenticated").agg(F.count(F.lit(1)).alias("events"))
