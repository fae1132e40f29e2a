"""The stored star: events with ids, and dictionaries that later loads only add to.

Layout under the folder of an event store::

    star/facts/event_date=YYYY-MM-DD/  events with ids in place of dictionary, identity and issuer values
    star/values/                       dictionary, value, id and the number of the load that brought it
    star/identities/                   id and fields of each identity
    star/issuers/                      id and fields of each session issuer

Ids are allotted once, when a row is written, and never change.  Dictionaries are
written before the facts that use them, so a load that stops is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailscope.operators.dimensions import (
    DICTIONARIES, IDENTITY_COLUMNS, ISSUER_KEY, build_dictionaries, build_issuers, new_identities, value_id)
from trailscope.operators.store import missing_events, read_table, write_days
from trailscope.schemas import TRAIL_NAMES

IDENTITIES = "id long, user_name string, type string, principal_id string, arn string, account_id string, access_key_id string, invoked_by string"
ISSUERS = "id long, issuer_principal_id string, issuer_arn string, issuer_type string, issuer_name string, issuer_account string"
VALUES = "dictionary string, value string, id string, load int"

#: Trail columns that the identity, issuer and value tables hold.
IDENTITY_FIELDS = {"principal_id": "principal_id", "identity_arn": "arn", "access_key_id": "access_key_id"}
NORMALISED = [*DICTIONARIES.values(), *IDENTITY_FIELDS, *ISSUER_KEY]

# Up to so many identities or issuers, their ids are sent to the events (about a hundred bytes each), which then stay where they are.
IDS_SENT = 2_000_000
# A dictionary of up to so many values is sent to the facts.
VALUES_SENT = 100_000


def _table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    held = read_table(spark, root, f"star/{name}")
    return spark.createDataFrame([], schema) if held is None else held


def _append(df: DataFrame, root: str, name: str) -> None:
    df.write.mode("append").parquet(f"{root.rstrip('/')}/star/{name}")


def values(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "values", VALUES)


def identities(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "identities", IDENTITIES)


def issuers(spark: SparkSession, root: str) -> DataFrame:
    return _table(spark, root, "issuers", ISSUERS)


def _fresh_events(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """Those of the ``stored`` events that the star lacks.

    The store holds each event once, so all events that a load brought to a day are new if the facts have none of them.  Only
    on days where the facts have other events than the store (after a load that stopped, or a reload) are events compared.
    """
    facts = read_table(spark, root, "star/facts")
    if facts is None:
        return stored
    if "_load_id" not in facts.columns:
        return missing_events(spark, root, "star/facts", stored, None)
    part = ["event_date", "_load_id"]
    both = stored.groupBy(*part).agg(F.count("*").alias("stored")).join(facts.groupBy(*part).agg(F.count("*").alias("held")), part, "full")
    equal = F.col("held").isNull() | F.coalesce(F.col("held") == F.col("stored"), F.lit(False))
    parts = both.withColumn("_plain", F.min(equal).over(Window.partitionBy("event_date"))).where("not _plain or held is null").collect()
    new = spark.createDataFrame([(row["event_date"], row["_load_id"]) for row in parts if row["_plain"]], "event_date date, _load_id string")
    fresh = stored.join(F.broadcast(new), part, "left_semi")
    unlike = sorted({row["event_date"] for row in parts if not row["_plain"]})
    return fresh.unionByName(missing_events(spark, root, "star/facts", stored.where(F.col("event_date").isin(unlike)), unlike)) if unlike else fresh


def load_star(spark: SparkSession, root: str, known: DataFrame | None = None, load: int | None = None) -> None:
    """Bring the star up to date with the events stored at ``root``: those that it lacks are added.

    ``known`` are identities of earlier systems, which keep their ids; they are taken in by the first load.
    ``load`` is the number noted with new dictionary values; by default one more than the last.
    """
    if known is not None and read_table(spark, root, "star/identities") is None:
        _append(known.select(*IDENTITY_COLUMNS), root, "identities")
    stored = read_table(spark, root, "events")
    if stored is None:
        return
    fresh = _fresh_events(spark, root, stored.select(*TRAIL_NAMES, "_load_id"))
    held = values(spark, root)
    if load is None:
        load = (held.agg(F.max("load")).first()[0] or 0) + 1
    new = build_dictionaries(fresh).join(held.select("dictionary", "value"), ["dictionary", "value"], "left_anti")
    _append(new.withColumn("load", F.lit(load)), root, "values")
    _append(new_identities(fresh, identities(spark, root)), root, "identities")
    _append(build_issuers(fresh, issuers(spark, root)).drop("n_events"), root, "issuers")
    facts, in_place = _facts(fresh, identities(spark, root), issuers(spark, root))
    write_days(facts, f"{root.rstrip('/')}/star/facts", "append", in_place)


def _with_id(ev: DataFrame, table: DataFrame, fields: dict[str, str], name: str) -> tuple[DataFrame, bool]:
    """Add the id of the row of ``table`` with the same ``fields`` (nulls equal each other), and tell whether the events stayed where they are.

    The fields are compared by a digest of them all, which is shorter.
    """
    def digest(columns: list[str]) -> F.Column:
        return F.unhex(F.md5(F.to_json(F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(columns)]))))

    ids, short = table.select(F.col("id").alias(name), digest(list(fields.values())).alias("_digest")), table.count() <= IDS_SENT
    joined = ev.withColumn("_digest", digest(list(fields))).join(F.broadcast(ids) if short else ids, "_digest", "left")
    return joined.drop("_digest"), short


def _facts(ev: DataFrame, people: DataFrame, roles: DataFrame) -> tuple[DataFrame, bool]:
    """Stored events with ids in place of the values that other tables hold, and whether they still lie by day as in the store."""
    ids = [F.when(F.col(c).isNotNull(), value_id(F.col(c))).alias(f"{d}_id") for d, c in DICTIONARIES.items()]
    joined, people_sent = _with_id(ev, people, IDENTITY_FIELDS, "identity_id")
    joined, roles_sent = _with_id(joined, roles, {k: k for k in ISSUER_KEY}, "issuer_id")
    return joined.select(*[c for c in TRAIL_NAMES if c not in NORMALISED], "_load_id", "identity_id", "issuer_id", *ids), people_sent and roles_sent


def value_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every dictionary value with its id, the load that brought it, and how many events have it."""
    facts = read_table(spark, root, "star/facts")
    if facts is None:
        return values(spark, root).select("dictionary", "value", "id", F.col("load").alias("first_load"), F.lit(0).cast("long").alias("events"))
    pairs = F.array(*[F.struct(F.lit(d).alias("dictionary"), F.col(f"{d}_id").alias("id")) for d in DICTIONARIES])
    used = facts.select(F.inline(pairs)).where("id is not null").groupBy("dictionary", "id").agg(F.count("*").alias("events"))
    return values(spark, root).join(used, ["dictionary", "id"], "left").select(
        "dictionary", "value", "id", F.col("load").alias("first_load"), F.coalesce("events", F.lit(0)).alias("events"))


def stored_trail(spark: SparkSession, root: str) -> DataFrame:
    """The trail, rebuilt from the star: all columns, one row for each stored event.

    Short dictionaries are broadcast and joined first.  For the others Spark decides by the size of their tables.
    """
    out = read_table(spark, root, "star/facts")
    if out is None:
        raise ValueError(f"no star was loaded at {root}")
    held = values(spark, root)
    sizes = dict(held.groupBy("dictionary").count().collect())  # one row a dictionary
    for name, column in sorted(DICTIONARIES.items(), key=lambda item: sizes.get(item[0], 0)):
        one = held.where(F.col("dictionary") == name).select(F.col("id").alias(f"{name}_id"), F.col("value").alias(column))
        out = out.join(F.broadcast(one) if sizes.get(name, 0) <= VALUES_SENT else one, f"{name}_id", "left")
    people = identities(spark, root).select(F.col("id").alias("identity_id"), *[F.col(v).alias(k) for k, v in IDENTITY_FIELDS.items()])
    roles = issuers(spark, root).select(F.col("id").alias("issuer_id"), *ISSUER_KEY)
    return out.join(people, "identity_id", "left").join(roles, "issuer_id", "left").select(*TRAIL_NAMES)
