"""What departs from the usual: access that is new for its actor, and days with unusual activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_uses(ev: DataFrame) -> DataFrame:
    """Per actor, each operation and source address that it used: first and last time, events and the first event.

    A row of kind ``event`` stands for the actor's events as such.
    """
    actor = F.coalesce("issuer_arn", "identity_arn", "principal_id", "invoked_by")
    use = F.explode(F.array(
        F.struct(F.lit("operation").alias("kind"), F.concat("event_source", F.lit(":"), "event_name").alias("value")),
        F.struct(F.lit("address").alias("kind"), F.col("source_ip").alias("value")),
        F.struct(F.lit("event").alias("kind"), F.lit("").alias("value"))))
    return (ev.select(actor.alias("actor"), "event_time", "event_id", use.alias("use"))
            .where("actor is not null and use.value is not null")
            .groupBy("actor", "use.kind", "use.value").agg(
                F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"), F.count("*").alias("events"),
                F.min(F.struct("event_time", "event_id"))["event_id"].alias("first_event_id")))


def first_time_access(used: DataFrame, learning_days: int = 7) -> DataFrame:
    """Operations and source addresses that an actor first used ``learning_days`` or more after its first event.

    ``used`` is what ``first_uses`` gives; it is read three times.  ``known_to`` counts the other
    actors that had used the same before: 0 means new to everyone.
    """
    began = used.where("kind = 'event'").select("actor", F.col("first_seen").alias("began"))
    uses = used.where("kind <> 'event'")
    # Actors are counted by second first, so that a value that all of them use makes no more rows than the trail has seconds.
    before = Window.partitionBy("kind", "value").orderBy("first_seen").rowsBetween(Window.unboundedPreceding, -1)
    known = uses.groupBy("kind", "value", "first_seen").agg(F.count("*").alias("actors")).select(
        "kind", "value", "first_seen", F.coalesce(F.sum("actors").over(before), F.lit(0)).alias("known_to"))
    late = uses.join(began, "actor").where(F.col("first_seen") >= F.col("began") + F.make_dt_interval(hours=F.lit(24 * learning_days)))
    return late.join(known, ["kind", "value", "first_seen"]).select(
        "actor", "kind", "value", "first_seen", "last_seen", "events", "first_event_id", "known_to")


def unusual_activity_days(ev: DataFrame) -> DataFrame:
    """Events per day and service, and per day of all services (null), against the median of such days.

    Working days and weekends are judged apart.  ``score`` is the distance from the median in
    median absolute deviations; days without events count as days with 0.
    """
    sets = [("event_date", "event_source"), ("event_date",)]
    daily = ev.groupingSets(sets, "event_date", "event_source").agg(F.count("*").alias("n"))
    service = daily.groupBy("event_source").agg(F.map_from_entries(F.collect_list(F.struct("event_date", "n"))).alias("found"))
    trail = Window.partitionBy(F.lit(0))  # one row per service
    first, last = (f(g(F.map_keys("found"))).over(trail) for f, g in ((F.min, F.array_min), (F.max, F.array_max)))
    days = service.select("event_source", "found", first.alias("first"), last.alias("last")).select(
        "event_source", "found", F.explode(F.sequence("first", "last")).alias("event_date")).select(
        "event_date", "event_source", F.coalesce(F.try_element_at("found", "event_date"), F.lit(0)).alias("events"))
    alike = Window.partitionBy("event_source", F.weekday("event_date") >= 5)
    scored = (days.withColumn("usual", F.median("events").over(alike))
              .withColumn("spread", F.median(F.abs(F.col("events") - F.col("usual"))).over(alike)))
    return scored.select("event_date", "event_source", "events", "usual", "spread",
                         F.when(F.col("spread") > 0, (F.col("events") - F.col("usual")) / F.col("spread")).alias("score"))
