"""Graph reports: blast-radius components and role-assumption reach.

Both iterate joins until nothing changes.  Each round's result is
checkpointed to the session's reliable checkpoint folder, so the lineage stays
one round long and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.identity import identity_key
from trailscope.functions.json import p
from trailscope.functions.text import istarts_any
from trailscope.plans.common import named
from trailscope.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def affected_resource_graph(ev_with_resources: DataFrame, resources: DataFrame) -> DataFrame:
    """Connected components of identities and the resources their events touched.

    ``ev_with_resources`` is the trail; ``resources`` is the child table of
    (event_id, event_time, resource_name) rows.  Each resource is labelled with
    the smallest resource name of its component.  Every round spreads labels
    over the bipartite edge list (distinct identity, resource pairs), then lets
    each resource take its label's own label (pointer jumping), so long chains
    settle in a number of rounds near the logarithm of their length.  Labels
    only ever fall and are names of the same component, so the loop ends, with
    no cap on rounds, when a round changes nothing.
    """
    ident = ev_with_resources.select("event_id", "event_time",
                                     F.to_json(identity_key()).alias("identity"))
    edges = (resources.filter(F.col("resource_name").isNotNull())
             .join(ident, ["event_id", "event_time"])
             .select("identity", "resource_name").distinct())
    edges = _cut(edges)
    labels = _cut(edges.select("resource_name").distinct().withColumn("component", F.col("resource_name")))
    while True:
        by_identity = (edges.join(labels, "resource_name")
                       .groupBy("identity").agg(F.min("component").alias("ilabel")))
        spread = (edges.join(by_identity, "identity")
                  .groupBy("resource_name").agg(F.min("ilabel").alias("candidate")))
        spread_labels = (labels.join(spread, "resource_name", "left")
                         .select("resource_name", F.least("component", F.coalesce("candidate", "component"))
                                 .alias("component")))
        hop = spread_labels.select(F.col("resource_name").alias("component"),
                                   F.col("component").alias("jump"))
        new = _cut(spread_labels.join(hop, "component", "left").select(
            "resource_name", F.least("component", F.coalesce("jump", "component")).alias("component")))
        changed = new.join(labels.withColumnRenamed("component", "old"), "resource_name").filter(
            F.col("component") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    id_labels = edges.join(labels, "resource_name").groupBy("identity").agg(
        F.min("component").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("resources")).join(
        id_labels.groupBy("component").agg(F.count(F.lit(1)).alias("identities")), "component", "left")
    return labels.join(sizes, "component").select(
        "resource_name", "component", "resources",
        F.coalesce(F.col("identities"), F.lit(0)).alias("identities"))


def assumption_edges(ev: DataFrame) -> DataFrame:
    """(holder, role_arn) for each successful role assumption naming a role.

    The holder is the issuing role for assumed-role callers, the caller's ARN
    for other callers that have one, else the invoking service.
    """
    df = named(ev).filter(istarts_any(F.col("event_name"), ["AssumeRole"])
                          & F.col("error_code").isNull()).withColumn("role_arn", p("roleArn"))
    holder = (F.when(F.col("identity_type") == "AssumedRole", F.col("issuer_arn"))
              .when(F.col("identity_arn").isNotNull(), F.col("identity_arn"))
              .otherwise(F.col("invoked_by")))
    return (df.filter(F.col("role_arn").isNotNull()).select(holder.alias("holder"), "role_arn")
            .filter(F.col("holder").isNotNull()).distinct())


def role_assumption_reach(ev: DataFrame) -> DataFrame:
    """Every (holder, role) reachable through chains of assumptions, with the fewest hops.

    Breadth-first: each round extends only the pairs first reached in the
    previous round, and drops pairs already reached.  The set of pairs is
    finite and grows every round, so the search ends, with no cap on hops,
    when a round reaches nothing new.
    """
    edges = _cut(assumption_edges(ev))
    reached = _cut(edges.withColumn("hops", F.lit(1)))
    frontier = reached
    hop = 1
    while True:
        hop += 1
        step = (frontier.select("holder", F.col("role_arn").alias("via"))
                .join(edges.select(F.col("holder").alias("via"), "role_arn"), "via")
                .select("holder", "role_arn").distinct())
        fresh = _cut(step.join(reached, ["holder", "role_arn"], "left_anti")
                     .withColumn("hops", F.lit(hop)))
        if fresh.limit(1).count() == 0:
            break
        reached = _cut(reached.unionByName(fresh))
        frontier = fresh
    return reached.select("holder", "role_arn", F.col("hops").cast("int").alias("hops"))
