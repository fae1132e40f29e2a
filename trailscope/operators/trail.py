"""From raw envelopes to the trail: parse, classify, flatten, deduplicate.

Each record is parsed once, into a struct whose fields cannot fail to convert;
classification and flattening are column expressions over that struct, so they
run as one narrow stage per file split.  The only shuffle is the
deduplication on the event key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailscope.schemas import RECORD, TRAIL_NAMES
from trailscope.session import accept_repeated_keys

# Shape of an ISO-8601 time: date, 'T', time, optional fraction, optional zone.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

# ReadOnly spellings that mean true; every other value is false.
READ_ONLY_TRUE = ["true", "True", "TRUE"]

PROCESSED, SKIPPED, FAILED = "processed", "skipped", "failed"


def blank(c: Column) -> Column:
    """Null or the empty string."""
    return c.isNull() | (c == "")


def iso_time(text: Column) -> Column:
    """An ISO-8601 time as a timestamp; null when the text is not one."""
    return F.when(text.rlike(ISO_TIME_PATTERN), F.try_to_timestamp(text))


def parse_records(raw: DataFrame) -> DataFrame:
    """Add ``_rec``, the parsed record (null when the record is null, empty or not one JSON object).

    The parser stops at the end of the first value, so text after the object would go
    unseen.  The record is therefore read as the only element of a list, between keys
    that depend on its text: one that closes the list by itself, and goes on,
    gives other keys or more elements.

    The parse is the costliest step of every job, so it must run once per row.
    A plain projection would let Catalyst copy ``from_json`` into each predicate
    it pushes down (a filter on the event time, the status or anything else
    derived from the record), parsing the record again per reference.  Emitting
    the parsed struct from a one-element generator makes it a new attribute:
    predicates above it stay cheap field accesses, and are still pushed below
    the deduplication shuffle.
    """
    rec = F.col("EventRecord")
    is_object = rec.rlike(r"^\s*\{") & rec.rlike(r"\}\s*$")
    key = F.xxhash64(rec).cast("string")
    wrapped = F.concat(F.lit('{"'), key, F.lit('":['), rec, F.lit('],"end'), key, F.lit('":[]}'))
    values = F.when(is_object, F.from_json(wrapped, T.MapType(T.StringType(), T.ArrayType(RECORD))))
    accept_repeated_keys(raw.sparkSession)
    held = F.get(F.map_values("_values"), F.lit(0))
    whole = (F.map_keys("_values") == F.array(key, F.concat(F.lit("end"), key))) & (F.size(held) == 1)
    return (raw.select("*", F.inline(F.array(F.struct(values.alias("_values")))))
            .withColumn("_rec", F.when(whole, F.get(held, F.lit(0)))).drop("_values"))


def classify_envelopes(raw: DataFrame) -> DataFrame:
    """Parse each envelope's record and classify the row.

    Adds ``_rec`` (the parsed record), ``_event_time`` (record time in UTC whole
    seconds), ``status`` (processed, skipped or failed) and ``reason``:

    * failed, ``bad_json``: the record is non-empty and not a JSON object;
    * failed, ``bad_time``: the record time is non-empty and not an ISO time;
    * skipped, ``missing_event_id`` / ``missing_event_time`` /
      ``missing_event_source``: the first of EventId, record eventTime and
      EventSource that is null or empty (a null or empty record counts as ``{}``);
    * processed otherwise, with a null reason.
    """
    df = parse_records(raw)
    rec = F.col("EventRecord")
    bad_json = ~blank(rec) & F.col("_rec").isNull()
    et_text = F.col("_rec.eventTime")
    event_time = F.date_trunc("second", iso_time(et_text))
    bad_time = ~blank(et_text) & event_time.isNull()
    reason = (
        F.when(bad_json, F.lit("bad_json"))
        .when(bad_time, F.lit("bad_time"))
        .when(blank(F.col("EventId")), F.lit("missing_event_id"))
        .when(blank(et_text), F.lit("missing_event_time"))
        .when(blank(F.col("EventSource")), F.lit("missing_event_source"))
    )
    df = df.withColumn("_event_time", event_time).withColumn("reason", reason)
    status = (
        F.when(F.col("reason").isin("bad_json", "bad_time"), F.lit(FAILED))
        .when(F.col("reason").isNotNull(), F.lit(SKIPPED))
        .otherwise(F.lit(PROCESSED))
    )
    return df.withColumn("status", status)


def _json_literal(v: Column) -> Column:
    """The JSON text of a variant value: ``true`` for a JSON true, ``"true"`` for text."""
    return F.to_json(v)


def flatten_events(classified: DataFrame, *more: Column) -> DataFrame:
    """Trail columns for every classified row, plus the columns used to pick a winner.

    Envelope fields give operation, service, user name, access key and the epoch
    time; the record gives everything else, the issuer coming from
    ``userIdentity.sessionContext.sessionIssuer``.  Flags are never null.  Rows
    keep their ``status`` so that deduplication can prefer processed copies.
    ``more`` adds columns of the classified rows.
    """
    r = F.col("_rec")
    ui = r.getField("userIdentity")

    def ident(path: str) -> Column:
        return F.try_variant_get(ui, f"$.{path}", "string")

    params = r.getField("requestParameters")
    created = ident("sessionContext.attributes.creationDate")
    mfa = F.try_variant_get(ui, "$.sessionContext.attributes.mfaAuthenticated", "variant")
    include_all = F.when(
        params.contains('"includeAllInstances"'),
        F.from_json(params, "includeAllInstances variant").getField("includeAllInstances"))
    cols = {
        "event_id": F.col("EventId"),
        "event_time": F.col("_event_time"),
        "event_date": F.to_date(F.col("_event_time")),
        "event_time_epoch": F.unix_seconds(F.col("EventTime")),
        "event_name": F.col("EventName"),
        "event_source": F.col("EventSource"),
        "region": r.getField("awsRegion"),
        "user_agent": r.getField("userAgent"),
        "error_code": r.getField("errorCode"),
        "error_message": r.getField("errorMessage"),
        "event_type": r.getField("eventType"),
        "event_category": r.getField("eventCategory"),
        "user_name": F.col("Username"),
        "access_key_id": F.col("AccessKeyId"),
        "identity_type": ident("type"),
        "principal_id": ident("principalId"),
        "identity_arn": ident("arn"),
        "identity_account": ident("accountId"),
        "invoked_by": ident("invokedBy"),
        "issuer_name": ident("sessionContext.sessionIssuer.userName"),
        "issuer_arn": ident("sessionContext.sessionIssuer.arn"),
        "issuer_type": ident("sessionContext.sessionIssuer.type"),
        "issuer_principal_id": ident("sessionContext.sessionIssuer.principalId"),
        "issuer_account": ident("sessionContext.sessionIssuer.accountId"),
        "request_id": r.getField("requestID"),
        "shared_event_id": r.getField("sharedEventID"),
        "recipient_account_id": r.getField("recipientAccountId"),
        "source_ip": r.getField("sourceIPAddress"),
        "vpc_endpoint_id": r.getField("vpcEndpointId"),
        "event_version": r.getField("eventVersion"),
        "read_only": F.coalesce(F.col("ReadOnly").isin(READ_ONLY_TRUE), F.lit(False)),
        "management_event": F.coalesce(_json_literal(r.getField("managementEvent")) == "true",
                                       F.lit(False)),
        "mfa_authenticated": F.coalesce(_json_literal(mfa) == '"true"', F.lit(False)),
        "include_all_instances": F.coalesce(_json_literal(include_all) == "true", F.lit(False)),
        "session_creation_date": F.when(~blank(created), iso_time(created)),
        "request_parameters": F.coalesce(params, F.lit("{}")),
        "response_elements": r.getField("responseElements"),
        "additional_event_data": r.getField("additionalEventData"),
        "service_event_details": r.getField("serviceEventDetails"),
        "tls_details": r.getField("tlsDetails"),
    }
    extra = [
        F.col("status"), F.col("delivered_at"), F.col("page_id"),
        _copy_nulls().alias("_copy_nulls"),
        _copy_hash().alias("_copy_hash"),
        F.col("Resources").alias("_envelope_resources"),
        r.getField("resources").alias("_record_resources"),
    ]
    return classified.select(*[c.alias(n) for n, c in cols.items()], *extra, *more)


# Envelope fields that decide between two copies delivered in the same page.
COPY_FIELDS = ["EventName", "EventSource", "Username", "AccessKeyId", "ReadOnly", "EventRecord"]


def _copy_nulls() -> Column:
    """How many envelope fields of a copy are null: the more complete copy wins a tie."""
    fields = COPY_FIELDS + ["EventTime"]
    return sum((F.col(c).isNull().cast("int") for c in fields), F.lit(0))


def _copy_hash() -> Column:
    """A stable digest of a copy's envelope text, the last tie-breaker between copies."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in COPY_FIELDS]
    parts.append(F.coalesce(F.unix_seconds(F.col("EventTime")).cast("string"), F.lit("")))
    return F.md5(F.concat_ws("\u001f", *parts))


DELIVERY_COLUMNS = ["delivered_at", "page_id", "_envelope_resources", "_record_resources"]


#: What decides between the copies of an event.
CHOICE_COLUMNS = ["event_id", "event_time", "status", "delivered_at", "page_id", "_copy_nulls", "_copy_hash"]


def first_deliveries(flat: DataFrame) -> DataFrame:
    """The winning row per (event_id, event_time) among processed rows, with all its columns.

    The earliest delivery wins, then the smallest page; between copies in the
    same page the most complete one wins, then the smallest envelope digest.  ``row_number() == 1``
    lets Spark keep only the best copy per key inside each map task before the
    shuffle, so even an event delivered a huge number of times sends one row
    per task across the network.  Rows that are not processed sort after every
    processed copy of their key and are dropped after ranking; filtering them
    first would make Spark repeat the record parse inside the filter.
    """
    w = Window.partitionBy("event_id", "event_time").orderBy(
        (F.col("status") == PROCESSED).desc(), F.col("delivered_at").asc(),
        F.col("page_id").asc(), F.col("_copy_nulls").asc(), F.col("_copy_hash").asc())
    return (flat.withColumn("_rank", F.row_number().over(w))
            .filter((F.col("_rank") == 1) & (F.col("status") == PROCESSED)).drop("_rank"))


def dedupe_deliveries(flat: DataFrame, keep_delivery: bool = False) -> DataFrame:
    """The trail columns of the ``first_deliveries``, one row per stored event."""
    return first_deliveries(flat).select(*TRAIL_NAMES, *(DELIVERY_COLUMNS if keep_delivery else []))


def build_trail(raw: DataFrame, keep_delivery: bool = False) -> DataFrame:
    """The trail: one row per stored event, with the columns of the event store."""
    return dedupe_deliveries(flatten_events(classify_envelopes(raw)), keep_delivery)
