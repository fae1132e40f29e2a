"""Incremental loading of the audit feed with Structured Streaming.

Page files land in a folder as the exporter delivers them.  A file stream with
a checkpoint tracks which files are done; each micro-batch runs the same
idempotent page load as a batch run (``load_pages``), so a batch replayed after
a crash stores nothing twice.  Derived tables are refreshed for the days each
batch touched, recomputed from the store, so late and repeated deliveries land
on their own day exactly once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.operators.store import load_pages, stored_events, write_days
from trailscope.plans.common import named
from trailscope.plans.overview import _pulse
from trailscope.plans.common import minutes_between
from trailscope.plans.parameters import is_access_denied
from trailscope.functions.text import join_list
from trailscope.schemas import ENVELOPE, PAGE
from trailscope.session import ensure_utc
from trailscope.sources.feed import unpack_pages

#: Denial partials; stated, since a feed without denials writes no file to take the schema from.
DENIALS = ("source_ip string, events long, arns array<string>, services array<string>, operations array<string>, "
           "first_seen timestamp, last_seen timestamp, event_date date")

DayRefresh = Callable[[SparkSession, str, list], None]


def feed_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                files_per_batch: int | None = None, pages: bool = False) -> DataFrame:
    """The feed folder as a stream of envelope rows, oldest files first.

    With ``pages`` each record of the files is a page that holds its envelopes as a list.
    """
    reader = spark.readStream.schema(PAGE if pages else ENVELOPE).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.load(source)
    return unpack_pages(rows) if pages else rows


def ingest_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                  refresh: Sequence[DayRefresh] = (), fmt: str = "parquet",
                  files_per_batch: int | None = None, available_now: bool = True, pages: bool = False):
    """Load the feed into the store at ``root``; returns the streaming query.

    With ``available_now`` the query processes everything present and stops
    (a scheduled incremental load); otherwise it keeps running.  ``pages`` is for files of
    whole export pages, usually with ``fmt="json"``; ``store.page_report`` then accounts for each.
    """
    ensure_utc(spark)
    stream_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # A batch that is played again after a stop replaces its own report.
        result = load_pages(session, batch, root, load_id=f"{stream_id}-{batch_id}")
        for fn in refresh:
            fn(session, root, list(result.days))

    writer = (feed_stream(spark, source, fmt, files_per_batch, pages).writeStream
              .foreachBatch(on_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _overwrite_days(df: DataFrame, path: str) -> None:
    write_days(df, path, "overwrite")


def _days_of(spark: SparkSession, root: str, days: list) -> DataFrame:
    return stored_events(spark, root).filter(F.col("event_date").isin(days))


def refresh_daily_pulse(spark: SparkSession, root: str, days: list) -> None:
    """Recompute the daily pulse of the touched days into ``<root>/daily_pulse``."""
    if days:
        _overwrite_days(_pulse(_days_of(spark, root, days)), f"{root.rstrip('/')}/daily_pulse")


def refresh_denials(spark: SparkSession, root: str, days: list) -> None:
    """Recompute per (address, day) denial partials of the touched days into
    ``<root>/denial_partials``; the alert merges them over all days."""
    if not days:
        return
    ev = named(_days_of(spark, root, days)).filter(is_access_denied())
    partial = ev.groupBy("event_date", "source_ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.collect_set("identity_arn").alias("arns"),
        F.collect_set("event_source").alias("services"),
        F.collect_set("event_name").alias("operations"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    _overwrite_days(partial, f"{root.rstrip('/')}/denial_partials")


def daily_pulse_table(spark: SparkSession, root: str) -> DataFrame:
    cols = ["event_date", "events", "services", "identities", "requests", "reads", "writes", "pct_reads"]
    return spark.read.parquet(f"{root.rstrip('/')}/daily_pulse").select(*cols)


def denied_by_ip_table(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """The scanning alert from the denial partials: addresses with more than ``threshold`` denials."""
    parts = spark.read.schema(DENIALS).parquet(f"{root.rstrip('/')}/denial_partials")
    agg = parts.groupBy("source_ip").agg(
        F.sum("events").alias("events"),
        F.array_distinct(F.flatten(F.collect_list("arns"))).alias("_arns"),
        F.array_distinct(F.flatten(F.collect_list("services"))).alias("_services"),
        F.array_distinct(F.flatten(F.collect_list("operations"))).alias("_ops"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    ops = F.transform(F.array_sort(F.transform("_ops", lambda x: F.struct(F.lower(x).alias("k"),
                                                                           x.alias("v")))),
                      lambda s: s.getField("v"))
    return agg.filter(F.col("events") > threshold).select(
        "source_ip", F.size("_arns").cast("long").alias("arns"), F.col("events").cast("long").alias("events"),
        F.size("_services").cast("long").alias("services"), join_list(ops, ",").alias("operations"),
        "first_seen", "last_seen", minutes_between(F.col("first_seen"), F.col("last_seen")).alias("span_minutes"))
