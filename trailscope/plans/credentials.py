"""Where temporary credentials come from and what was done with them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.json import p, r
from trailscope.functions.text import istarts_any


def grants(ev: DataFrame) -> DataFrame:
    """The first grant of each issued key: when, which role, to whom and with which key (``parent``) it was asked for."""
    issued = ev.where(istarts_any(F.col("event_name"), ["AssumeRole"]) & F.col("error_code").isNull()).select(
        r("credentials.accessKeyId").alias("issued_key"), "event_time", "event_id", F.struct(
            F.col("event_time").alias("granted_at"), p("roleArn").alias("role_arn"),
            F.coalesce("identity_arn", "invoked_by").alias("caller"), F.col("access_key_id").alias("parent")).alias("grant"))
    return issued.where("issued_key is not null").groupBy("issued_key").agg(
        F.min_by("grant", F.struct("event_time", "event_id")).alias("grant")).select("issued_key", "grant.*")


def origins(granted: DataFrame, written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(issued_key, origin, hops): who stands at the start of each key's chain of grants, and how many grants it has.

    Each pass doubles how far up the chain a key looks, so passes grow with the logarithm of the
    longest chain.  Keys that run into a circle are left out.  ``written`` writes a table and reads it back.
    """
    keys = granted.select(F.col("issued_key").alias("parent"), F.col("issued_key").alias("up"))
    chain = written(granted.join(keys, "parent", "left").select("issued_key", "up", F.col("caller").alias("origin"), F.lit(1).alias("hops")), "chains")
    reach, count = 1, chain.count()
    while reach <= count and not chain.where("up is not null").isEmpty():
        above = chain.select(F.col("issued_key").alias("up"), F.col("up").alias("next"), F.col("origin").alias("first"), F.col("hops").alias("more"))
        chain = written(chain.where("up is null").unionByName(chain.join(above, "up").select(
            "issued_key", F.col("next").alias("up"), F.col("first").alias("origin"), (F.col("hops") + F.col("more")).alias("hops"))), "chains")
        reach *= 2
    return chain.where("up is null").drop("up")


def credential_trail(ev: DataFrame, written: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every issued key: its grant, the start of its chain of role assumptions, and its use; ``written`` as in ``origins``."""
    granted = written(grants(ev), "grants")
    used = ev.where("access_key_id is not null").groupBy(F.col("access_key_id").alias("issued_key")).agg(
        F.count("*").alias("uses"), F.count("error_code").alias("errors"), F.count_distinct("event_source").alias("services"),
        F.min("event_time").alias("first_use"), F.max("event_time").alias("last_use"))
    return (granted.join(origins(granted, written), "issued_key", "left").join(used, "issued_key", "left")
            .fillna(0, ["uses", "errors", "services"])
            .select("issued_key", "granted_at", "role_arn", "caller", "origin", "hops", "uses", "errors", "services", "first_use", "last_use"))
