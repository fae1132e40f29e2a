"""The normalised star: value dictionaries, identities, issuers, resources, calendar.

The wide trail is the system of record; these tables are derived from it for
tools that want the normalised shape.  ``trailscope.operators.star`` stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailscope.functions.rules import in_business_hours
from trailscope.schemas import RECORD_RESOURCES

# Dictionary name -> trail column.
DICTIONARIES = {
    "operation": "event_name",
    "service": "event_source",
    "agent": "user_agent",
    "region": "region",
    "type": "event_type",
    "category": "event_category",
    "error_code": "error_code",
    "invoker": "invoked_by",
}


def value_id(value: F.Column) -> F.Column:
    """Stable id of a dictionary value: a digest of its exact text."""
    return F.sha2(value, 256).substr(1, 32)


def build_dictionaries(ev: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per (dictionary, distinct non-null value) with a stable id.

    With ``existing`` (an earlier dictionary table), only values it lacks are
    returned with new ids appended to it; existing ids never change.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dictionary"), F.col(c).alias("value"))
                      for d, c in DICTIONARIES.items()])
    values = (ev.select(F.inline(pairs)).filter(F.col("value").isNotNull()).distinct()
              .withColumn("id", value_id(F.col("value"))))
    if existing is None:
        return values
    fresh = values.join(existing.select("dictionary", "value"), ["dictionary", "value"], "left_anti")
    return existing.select("dictionary", "value", "id").unionByName(fresh)


IDENTITY_KEY = ["principal_id", "arn", "access_key_id"]


def _null_safe_on(left: DataFrame, right: DataFrame, cols):
    return [left[c].eqNullSafe(right[c]) for c in cols]


IDENTITY_COLUMNS = ["id", "user_name", "type", "principal_id", "arn", "account_id", "access_key_id", "invoked_by"]
ISSUER_KEY = ["issuer_principal_id", "issuer_arn"]


def _new_rows(found: DataFrame, known: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``found`` whose key ``known`` lacks, with an ``id`` above all of its ids.

    Ids count up within each partition, so they are unique in one evaluation; write
    the result before it is read twice.
    """
    base = known.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    return (found.join(known, _null_safe_on(found, known, key), "left_anti")
            .withColumn("id", base + 1 + F.monotonically_increasing_id()))


def new_identities(ev: DataFrame, known: DataFrame) -> DataFrame:
    """Identities of the trail that ``known`` lacks; their other fields come from the key's earliest event."""
    trail_ids = ev.select(F.col("principal_id"), F.col("identity_arn").alias("arn"), "access_key_id",
                          "user_name", F.col("identity_type").alias("type"),
                          F.col("identity_account").alias("account_id"), "invoked_by",
                          "event_time", "event_id")
    first = trail_ids.groupBy(*IDENTITY_KEY).agg(F.min_by(
        F.struct("user_name", "type", "account_id", "invoked_by"),
        F.struct("event_time", "event_id")).alias("_f"))
    return _new_rows(first.select(*IDENTITY_KEY, "_f.*"), known, IDENTITY_KEY).select(*IDENTITY_COLUMNS)


def upsert_identities(ev: DataFrame, known: DataFrame) -> DataFrame:
    """Known identities unchanged, plus one new row per identity key first seen in the trail.

    Ids never collide, and existing ids never change.
    """
    return known.select(*IDENTITY_COLUMNS).unionByName(new_identities(ev, known))


def build_issuers(ev: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per session issuer (principal, arn), fields from its earliest event.

    With ``existing`` (an earlier issuer table with an ``id``), only issuers that it
    lacks are returned, with new ids.
    """
    df = ev.filter(F.col("issuer_arn").isNotNull() | F.col("issuer_principal_id").isNotNull())
    agg = df.groupBy(*ISSUER_KEY).agg(
        F.min_by(F.struct("issuer_type", "issuer_name", "issuer_account"),
                 F.struct("event_time", "event_id")).alias("_f"),
        F.count(F.lit(1)).alias("n_events"))
    issuers = agg.select(*ISSUER_KEY, "_f.*", "n_events")
    return issuers if existing is None else _new_rows(issuers, existing, ISSUER_KEY)


def _nonempty(c: F.Column) -> F.Column:
    return F.when(c != "", c)


def extract_resources(trail_with_delivery: DataFrame) -> DataFrame:
    """Resources named by each stored event: envelope list first, then the record's list.

    Takes the trail with its winning delivery's resource columns
    (``build_trail(raw, keep_delivery=True)``).  A resource in both lists gives two rows.
    """
    env = F.transform(F.coalesce(F.col("_envelope_resources"), F.array()), lambda x: F.struct(
        _nonempty(x.getField("ResourceType")).alias("resource_type"),
        _nonempty(x.getField("ResourceName")).alias("resource_name"),
        F.lit(None).cast("string").alias("account_id")))
    rec_items = F.from_json(F.col("_record_resources"), RECORD_RESOURCES)
    rec = F.transform(F.coalesce(rec_items, F.array()), lambda x: F.struct(
        _nonempty(x.getField("type")).alias("resource_type"),
        _nonempty(x.getField("ARN")).alias("resource_name"),
        x.getField("accountId").alias("account_id")))
    items = F.concat(env, rec)
    return trail_with_delivery.select("event_id", "event_time", "event_date",
                                      F.posexplode(items).alias("position", "r")).select(
        "event_id", "event_time", "event_date", F.col("position").cast("int").alias("position"),
        "r.resource_type", "r.resource_name", "r.account_id")


def tls_fingerprints(ev: DataFrame) -> DataFrame:
    """``version:cipher`` per event; a missing part is ``unknown``; no details give null."""
    tls = F.col("tls_details")
    parsed = F.from_json(tls, "tlsVersion string, cipherSuite string")
    empty = tls.isNull() | (F.coalesce(F.size(F.json_object_keys(tls)), F.lit(0)) == 0)
    fp = F.concat(F.coalesce(parsed.getField("tlsVersion"), F.lit("unknown")), F.lit(":"),
                  F.coalesce(parsed.getField("cipherSuite"), F.lit("unknown")))
    return ev.select("event_id", "event_time", F.when(~empty, fp).alias("fingerprint"))


HOUR_BLOCKS = [(0, 5, "night"), (6, 11, "morning"), (12, 17, "afternoon"), (18, 23, "evening")]


def build_calendar(ev: DataFrame) -> DataFrame:
    """One row per UTC hour from the first day's 00:00 to the last day's 23:00.

    The row count grows with the trail's time span (24 per day), not its volume.
    """
    bounds = ev.agg(F.min("event_date").alias("d0"), F.max("event_date").alias("d1"))
    hours = bounds.select(F.explode(F.sequence(
        F.to_timestamp(F.col("d0")),
        F.to_timestamp(F.col("d1")) + F.make_dt_interval(hours=F.lit(23)),
        F.make_dt_interval(hours=F.lit(1)))).alias("calendar_hour"))
    h = F.col("calendar_hour")
    block = F.lit(None).cast("string")
    for lo, hi, name in reversed(HOUR_BLOCKS):
        block = F.when(F.hour(h).between(lo, hi), F.lit(name)).otherwise(block)
    return hours.select(
        "calendar_hour", F.to_date(h).alias("calendar_date"), F.hour(h).alias("hour"),
        F.year(h).alias("year_num"), F.month(h).alias("month_num"), F.dayofmonth(h).alias("day_num"),
        F.dayofweek(h).alias("day_of_week"), F.weekofyear(h).alias("week_of_year"),
        F.date_format(h, "EEEE").alias("day_name"), F.date_format(h, "MMMM").alias("month_name"),
        F.dayofweek(h).isin(1, 7).alias("is_weekend"), in_business_hours(h).alias("is_business_hours"),
        block.alias("hour_block"))
