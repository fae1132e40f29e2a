"""Reports over the stored resources: who touched what, and who changed it last.

Both join the resources table to the event table on the event's day and key.  The
names of an event's resources are put together first, so each table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.identity import identity_key

EVENT = ["event_date", "event_id", "event_time"]


def _touched(events: DataFrame, resources: DataFrame) -> DataFrame:
    """One row for each event and distinct name of a resource in it."""
    names = resources.where(F.col("resource_name").isNotNull()).groupBy(*EVENT).agg(F.collect_set("resource_name").alias("_names"))
    return events.join(names, EVENT).withColumn("resource_name", F.explode("_names")).withColumn("_identity", identity_key())


def resources_per_identity(events: DataFrame, resources: DataFrame) -> DataFrame:
    """How many distinct resources each identity touched on each day."""
    used = _touched(events, resources).groupBy("event_date", "_identity").agg(F.count_distinct("resource_name").alias("resources"))
    fields = {"p": "principal_id", "a": "identity_arn", "k": "access_key_id", "t": "identity_type", "i": "invoked_by"}
    return used.select("event_date", *[F.col(f"_identity.{short}").alias(name) for short, name in fields.items()], "resources")


def resource_audit(events: DataFrame, resources: DataFrame) -> DataFrame:
    """Use of each resource, and its latest successful change with who made it."""
    change = ~F.col("read_only") & F.col("error_code").isNull()
    latest = F.when(change, F.struct((-F.unix_micros("event_time")).alias("age"), "event_id"))
    per_identity = _touched(events, resources).groupBy("resource_name", "_identity").agg(
        F.count("*").alias("events"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"),
        F.count_if(change).alias("changes"), F.min(latest).alias("_latest"),
        F.min_by(F.struct("event_time", "event_name", "identity_arn"), latest).alias("_change"))
    return per_identity.groupBy("resource_name").agg(
        F.sum("events").alias("events"), F.count("*").alias("identities"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("changes").alias("changes"),
        F.min_by("_change", "_latest").alias("_change")).select(
        "resource_name", "events", "identities", "first_seen", "last_seen", "changes",
        F.col("_change.event_time").alias("last_change"), F.col("_change.event_name").alias("last_change_name"),
        F.col("_change.identity_arn").alias("last_changed_by"))
