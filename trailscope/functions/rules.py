"""Classification rules shared by the views and reports.

Each rule is a chain in which the first match wins.  Substring and prefix tests
ignore case; a null value matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailscope.functions.text import icontains, icontains_any, istarts_any

# Operation prefixes that count as writes and reads, and substrings that mark actions.
WRITE_PREFIXES = ["Create", "Put", "Update", "Delete", "Register", "Add", "Remove", "Modify",
                  "Attach", "Detach"]
READ_PREFIXES = ["Get", "List", "Describe", "Query", "Scan", "Search", "Fetch", "View"]
ACTION_WORDS = ["Invoke", "Send", "Publish", "Process"]
# Narrower sets used to name a service's access pattern.
PATTERN_WRITE_PREFIXES = ["Create", "Put", "Update", "Delete", "Register", "Add", "Remove", "Modify"]
PATTERN_ACTION_WORDS = ["Invoke", "Send", "Publish"]

# Functional domains by service-name substring, in order; the first match wins.
SERVICE_DOMAINS = [
    ("DataStorage", ["s3", "dynamodb", "rds"]),
    ("Messaging", ["sns", "sqs", "eventbridge"]),
    ("Security", ["iam", "kms", "secretsmanager"]),
    ("Observability", ["cloudwatch", "logs", "xray"]),
    ("Compute", ["ec2", "ecs", "eks"]),
    ("Infrastructure", ["cloudformation", "terraform", "cloudcontrol"]),
]

# Sensitive operations contain a verb and an identity or policy noun.
SENSITIVE_VERBS = ["Create", "Delete", "Put", "Attach", "Detach"]
SENSITIVE_NOUNS = ["Role", "Policy", "User", "Group", "AccessKey"]

# Error codes and messages that look transient.
TRANSIENT_CODES = ["NotYet", "NotFound", "Throttl", "Conflict", " propagat"]
TRANSIENT_MESSAGES = ["not yet", "not found", "still propagat", "eventual", "retry"]

# Operations that page through results.
PAGEABLE_WORDS = ["List", "Describe", "Query", "Scan"]
PAGEABLE_PATTERN = "(?i)Get.*Page"

# Business hours: 09:00 to 18:59:59 UTC, Monday to Friday.
BUSINESS_FIRST_HOUR, BUSINESS_LAST_HOUR = 9, 18

# Human identity types and browser agents.
HUMAN_TYPES = ["IAMUser", "AssumedRole", "SAMLUser", "WebIdentityUser"]
BROWSER_WORDS = ["Mozilla", "Safari", "Chrome", "Firefox"]


def is_write_op(name: Column) -> Column:
    return istarts_any(name, WRITE_PREFIXES)


def is_read_op(name: Column) -> Column:
    return istarts_any(name, READ_PREFIXES)


def is_action_op(name: Column) -> Column:
    return icontains_any(name, ACTION_WORDS)


def is_sensitive_op(name: Column) -> Column:
    return icontains_any(name, SENSITIVE_VERBS) & icontains_any(name, SENSITIVE_NOUNS)


def is_transient_error(code: Column, message: Column) -> Column:
    return code.isNotNull() & (
        icontains_any(code, TRANSIENT_CODES) | F.coalesce(icontains_any(message, TRANSIENT_MESSAGES),
                                                          F.lit(False)))


def is_pageable_op(name: Column) -> Column:
    return icontains_any(name, PAGEABLE_WORDS) | name.rlike(PAGEABLE_PATTERN)


def in_business_hours(ts: Column) -> Column:
    """Monday to Friday, hour 9 to 18 inclusive, UTC."""
    dow = F.dayofweek(ts)  # 1 = Sunday
    return F.hour(ts).between(BUSINESS_FIRST_HOUR, BUSINESS_LAST_HOUR) & dow.between(2, 6)


def credential_source() -> Column:
    """Kind of credential behind a call (labels as the audit course names them)."""
    t, name = F.col("identity_type"), F.col("event_name")
    return (
        F.when(t == "IAMUser", F.lit("Credenciales Largas (Access Key)"))
        .when((name == "AssumeRole") & (t == "IAMUser"), F.lit("Usuario asume Rol"))
        .when((name == "AssumeRole") & (t == "AWSService"), F.lit("Servicio asume Rol"))
        .when(istarts_any(F.col("principal_id"), ["AROA"]) & (name != "AssumeRole"),
              F.lit("STS Session (Rol ya asumido)"))
        .when(F.col("invoked_by").isNotNull(), F.lit("Service Principal"))
        .when(t == "AWSService", F.lit("Servicio AWS Interno"))
        .when(F.col("mfa_authenticated"), F.lit("MFA + STS"))
        .when(icontains(F.col("user_agent"), "botocore"), F.lit("CLI/SDK Session"))
        .when(icontains(F.col("user_agent"), "aws-cli"), F.lit("AWS CLI"))
        .otherwise(F.lit("Otro"))
    )


def actor_class() -> Column:
    """Who acts: human user, console human, application via role, service, cross-service."""
    t = F.col("identity_type")
    return (
        F.when(t == "IAMUser", F.lit("IAM User (humano)"))
        .when((t == "AssumedRole") & icontains(F.col("user_agent"), "Mozilla"),
              F.lit("Humano via Console"))
        .when(t == "AssumedRole", F.lit("Aplicacion/CLI via Rol"))
        .when(t == "AWSService", F.lit("Servicio AWS"))
        .when(F.col("invoked_by").isNotNull(), F.lit("Cross-Service Call"))
        .otherwise(t)
    )


def client_type() -> Column:
    """Client tool from the user agent."""
    ua = F.col("user_agent")
    return (
        F.when(icontains(ua, "aws-cli"), F.lit("AWS CLI"))
        .when(icontains(ua, "boto3"), F.lit("Boto3 (Python)"))
        .when(icontains(ua, "console") & icontains(ua, "Mozilla"), F.lit("AWS Web Console"))
        .when(icontains(ua, "console"), F.lit("AWS Console (otro)"))
        .when(icontains(ua, "terraform"), F.lit("Terraform"))
        .when(icontains(ua, "pulumi"), F.lit("Pulumi"))
        .when(icontains(ua, "kops"), F.lit("Kops"))
        .when(icontains(ua, "eksctl"), F.lit("eksctl"))
        .when(icontains(ua, "CloudFormation"), F.lit("CloudFormation (managed)"))
        .when(icontains(ua, "AWSService") | (ua == "autoscaling.amazonaws.com"),
              F.lit("Servicio AWS Interno"))
        .when(icontains(ua, "botocore"), F.lit("Botocore (generico)"))
        .when(icontains(ua, "aws-sdk-"), F.lit("AWS SDK (otro lenguaje)"))
        .when(ua.isNull(), F.lit("Sin User-Agent"))
        .otherwise(F.substring(ua, 1, 50))
    )


def operation_category() -> Column:
    """Config read, config write, execution, security, tagging or other."""
    n = F.col("event_name")
    return (
        F.when(istarts_any(n, ["Get", "List"]), F.lit("ConfigRead"))
        .when(istarts_any(n, ["Create", "Update", "Put", "Delete"]), F.lit("ConfigWrite"))
        .when(icontains(n, "Invoke"), F.lit("Execution"))
        .when(icontains_any(n, ["Permission", "Policy"]), F.lit("Security"))
        .when(icontains(n, "Tag"), F.lit("Tagging"))
        .otherwise(F.lit("Other"))
    )


def service_domain(any_invoke: Column, service: Column) -> Column:
    """Functional domain of a service, given whether any of its operations invokes."""
    out = F.when(any_invoke, F.lit("Compute/Orchestration"))
    for label, words in SERVICE_DOMAINS:
        out = out.when(icontains_any(service, words), F.lit(label))
    return out.otherwise(F.lit("Other"))
