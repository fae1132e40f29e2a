"""The day-partitioned event store and the loads that fill it.

Layout under a store folder::

    events/event_date=YYYY-MM-DD/       trail rows (plus the load id, their delivery and raw resource lists)
    resources/event_date=YYYY-MM-DD/    resources named by each stored event
    quarantine/delivered_on=YYYY-MM-DD/ rows that were skipped or failed, with the reason
    pages/load_id=.../                  what became of the envelopes of each page
    batches/load_id=.../                days that complete loads covered, and their last delivery
    ledger/ingested_date=YYYY-MM-DD/    closed days that are fully loaded, written last

Loads are idempotent without a transactional table format: each table takes only
rows it does not hold yet.  Events are told apart by their key (the stored row
wins), resources by their event, quarantined rows by page and content.  A load
that dies at any point is finished by running it again.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailscope.operators.dimensions import extract_resources
from trailscope.operators.trail import (
    CHOICE_COLUMNS, DELIVERY_COLUMNS, PROCESSED, classify_envelopes, dedupe_deliveries, first_deliveries, flatten_events)
from trailscope.schemas import ENVELOPE, TRAIL_COLUMNS, TRAIL_NAMES
from trailscope.session import ensure_utc, run_dir

# Days a late envelope may still arrive after its event day; older days are closed.
LATE_DAYS = 10
# A table whose tasks hold at least so many rows of each of their days is written as it lies.
ROWS_PER_FILE = 2_000
# Days whose files a task keeps open at once; for more, it sorts its rows by day.
OPEN_DAYS = 16
# Up to so many rows of a batch, the marks of its new rows are broadcast (about half a byte a row).
MARKED_ROWS = 400_000_000


def _path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a Parquet data file (a table folder can exist with none)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """A store table, or None before anything was written to it."""
    path = _path(root, table)
    return spark.read.parquet(path) if _exists(spark, path) else None


def stored_events(spark: SparkSession, root: str, delivery: bool = False) -> DataFrame:
    """The store's events with the trail's columns (empty if nothing is stored yet).

    With ``delivery``, also ``delivered_at`` and ``page_id`` of the stored copy and ``_load_id``.
    """
    ev = read_table(spark, root, "events")
    more = [("delivered_at", "timestamp"), ("page_id", "bigint"), ("_load_id", "string")] if delivery else []
    if ev is None:
        return spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in [*TRAIL_COLUMNS, *more]))
    return ev.select(*TRAIL_NAMES, *[n for n, _ in more])


def stored_resources(spark: SparkSession, root: str) -> DataFrame | None:
    return read_table(spark, root, "resources")


def classify(raw: DataFrame) -> DataFrame:
    """Status and reason of every envelope row (repeats included)."""
    return classify_envelopes(raw)


def validate_envelopes(raw: DataFrame) -> DataFrame:
    """(page_id, event_id, status, reason) for every envelope row."""
    return classify(raw).select("page_id", F.col("EventId").alias("event_id"), "status", "reason")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rows that are not stored, with their reason and the raw envelope."""
    return classified.filter(F.col("status") != PROCESSED).select(
        "status", "reason", *[f.name for f in ENVELOPE.fields])


def ingest_metrics(raw: DataFrame) -> DataFrame:
    """Dry-run report: processed, skipped and failed rows; services and error codes seen.

    Nothing is written.
    """
    c = classify(raw)
    ok = F.col("status") == PROCESSED
    code = F.col("_rec.errorCode")
    return c.agg(
        F.count_if(ok).alias("processed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_distinct(F.when(ok & (F.col("EventSource") != ""), F.col("EventSource"))).alias("services"),
        F.count_distinct(F.when(ok & (code != ""), code)).alias("error_codes"))


def cap_per_day(raw: DataFrame, max_events: int | None = None) -> DataFrame:
    """At most ``max_events`` envelopes per UTC day, the newest, before validation.

    Rows need a readable record time.  With a small cap Spark keeps the top rows
    per day inside each task before the shuffle, so a busy day never meets in
    one task whole.
    """
    c = classify(raw).select(
        F.col("EventId").alias("event_id"), "page_id", F.col("_event_time").alias("event_time"),
        F.to_date("_event_time").alias("event_date"), "delivered_at")
    c = c.filter(F.col("event_time").isNotNull())
    if not max_events:
        return c.drop("delivered_at")
    w = Window.partitionBy("event_date").orderBy(
        F.col("event_time").desc(), F.col("event_id").asc_nulls_first(),
        F.col("page_id").asc_nulls_first(), F.col("delivered_at").asc_nulls_first())
    return (c.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= max_events)
            .select("event_id", "page_id", "event_time", "event_date"))


def pending_days(trail: DataFrame, ledger: DataFrame) -> DataFrame:
    """Event days of the trail that the ledger has not recorded, with their event counts."""
    days = trail.groupBy("event_date").agg(F.count(F.lit(1)).alias("n_events"))
    done = ledger.select(F.col("ingested_date").alias("event_date"))
    return days.join(done, "event_date", "left_anti").orderBy("event_date")


def write_days(df: DataFrame, path: str, mode: str = "append", gathered: bool = False) -> None:
    """Write a table partitioned by ``event_date``.

    Rows are rebalanced on the day first, so that each day lands as a few files
    of the advisory partition size (adaptive execution splits a busy day over
    several tasks and merges quiet ones) rather than one small file per task
    and day.  Rows that are ``gathered`` by day already are written by the tasks that hold
    them, without a shuffle or a sort.  An overwrite replaces only the days present in ``df``.
    """
    writer = (df if gathered else df.hint("rebalance", "event_date")).write.mode(mode).partitionBy("event_date").option("compression", "zstd")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, OPEN_DAYS if gathered else before)
    try:
        writer.parquet(path)
    finally:
        conf.set(name, before)


@dataclass
class LoadResult:
    """What one load did.

    ``processed``, ``skipped`` and ``failed`` count envelopes, repeats included; ``inserted`` the events it
    stored and ``ignored`` those that were stored already.  ``days`` are all event days of the batch.
    """

    load_id: str
    inserted: int
    ignored: int
    days: tuple = ()
    processed: int = 0
    skipped: int = 0
    failed: int = 0


def _stage(raw: DataFrame, path: str) -> DataFrame:
    """Parse and flatten a batch once, into a table that the steps of a load read.  ``_row`` numbers its rows, by task."""
    rejected = F.when(F.col("status") != PROCESSED, F.struct("reason", *[f.name for f in ENVELOPE.fields]))
    rows = flatten_events(classify(raw), rejected.alias("_rejected")).withColumn("_row", F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(path)
    return raw.sparkSession.read.schema(rows.schema).parquet(path)


def _account_for_pages(spark: SparkSession, root: str, staged: DataFrame, load_id: str) -> DataFrame:
    """Write and return what became of the envelopes of each page of the batch.  A load that runs again replaces its rows."""
    ok = F.col("status") == PROCESSED
    pages = staged.groupBy("page_id", "delivered_at").agg(
        F.count("*").alias("envelopes"), F.count_if(ok).alias("processed"),
        F.count_if(F.col("status") == "skipped").alias("skipped"), F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_distinct(F.when(ok, F.col("event_source"))).alias("services"),
        F.count_distinct(F.when(ok & (F.col("error_code") != ""), F.col("error_code"))).alias("error_codes"),
        F.current_timestamp().alias("loaded_at"))
    path = f"{_path(root, 'pages')}/load_id={load_id}"
    pages.write.mode("overwrite").parquet(path)
    return spark.read.schema(pages.schema).parquet(path)


def page_report(spark: SparkSession, root: str) -> DataFrame:
    """What became of every page that was loaded: its envelopes by outcome, and how many events it brought.

    ``stored`` events had not been in an earlier page; ``repeated`` processed envelopes had, or occur
    twice in the page.  A page that was loaded several times counts as in its last load.
    """
    counts = ["envelopes", "processed", "skipped", "failed", "services", "error_codes"]
    pages = read_table(spark, root, "pages")
    if pages is None:
        return spark.createDataFrame([], "page_id bigint, delivered_at timestamp, envelopes bigint, processed bigint, skipped bigint, "
                                         "failed bigint, stored bigint, repeated bigint, services bigint, error_codes bigint")
    last = pages.groupBy("page_id", "delivered_at").agg(
        F.max_by(F.struct(*counts), F.struct("loaded_at", "load_id")).alias("last")).select("page_id", "delivered_at", "last.*")
    stored = stored_events(spark, root, delivery=True).groupBy("page_id", "delivered_at").agg(F.count("*").alias("stored"))
    return last.join(stored, ["page_id", "delivered_at"], "left").withColumn("stored", F.coalesce("stored", F.lit(0))).select(
        "page_id", "delivered_at", *counts[:4], "stored", (F.col("processed") - F.col("stored")).alias("repeated"), *counts[4:])


def _add_quarantine(spark: SparkSession, root: str, staged: DataFrame, delivery_days: list, load_id: str) -> None:
    """Append rows that can't be stored, unless the same row of the same page is there.

    Only quarantined rows delivered on the batch's own days are read.
    """
    digest = F.xxhash64(F.to_json(F.struct(*[f.name for f in ENVELOPE.fields])))
    rows = staged.where(F.col("status") != PROCESSED).select("status", "_rejected.*").withColumn("row_digest", digest)
    held = read_table(spark, root, "quarantine")
    if held is not None:
        held = held.where(F.col("delivered_on").isin(delivery_days))
        rows = rows.join(held.select("page_id", "row_digest").distinct(), ["page_id", "row_digest"], "left_anti")
    rows = rows.withColumn("load_id", F.lit(load_id)).withColumn("delivered_on", F.to_date("delivered_at"))
    rows.hint("rebalance", "delivered_on").write.mode("append").partitionBy("delivered_on").parquet(_path(root, "quarantine"))


def missing_events(spark: SparkSession, root: str, table: str, rows: DataFrame, days: list | None) -> DataFrame:
    """Rows whose event ``table`` does not hold; only the given days of it are read, or all if None."""
    held = read_table(spark, root, table)
    if held is None:
        return rows
    keys = (held if days is None else held.filter(F.col("event_date").isin(days))).select("event_id", "event_time").distinct()
    return rows.join(keys, ["event_id", "event_time"], "left_anti")


def _add_events(spark: SparkSession, root: str, processed: DataFrame, load_id: str, staging: str) -> tuple[list, int]:
    """Store the events of a staged batch that the store lacks; returns all event days of the batch and its number of events.

    Only the columns that decide between copies are shuffled.  The rows that they choose are marked, one bit
    each in words of 64 rows, and whole rows go from the staging table straight to the store.  A feed in the order of its delivery
    lies there by day; one whose days are scattered over all tasks is rebalanced first.
    """
    spread = processed.groupBy("event_date").agg(
        F.count("*").alias("rows"), F.count_distinct(F.shiftright("_row", 33)).alias("tasks")).collect()  # one row a day
    days, rows = sorted(row["event_date"] for row in spread), sum(row["rows"] for row in spread)
    if not days:
        return [], 0
    best = first_deliveries(processed.select(*CHOICE_COLUMNS, "_row")).select("event_id", "event_time", "_row")
    held, fresh = read_table(spark, root, "events"), F.lit(True)
    if held is not None:
        keys = held.where(F.col("event_date").isin(days)).select("event_id", "event_time").distinct()
        best, fresh = best.join(keys.withColumn("_held", F.lit(True)), ["event_id", "event_time"], "left"), F.col("_held").isNull()
    bit = F.when(fresh, F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_row") % 64).cast("int")))
    marks = best.groupBy(F.shiftright("_row", 6).alias("_word")).agg(F.bit_or(bit).alias("_new"), F.count("*").alias("events"))
    marks.write.parquet(f"{staging}-marks")
    marks = spark.read.schema(marks.schema).parquet(f"{staging}-marks")
    new = marks.where("_new <> 0").select("_word", "_new")
    chosen = (processed.withColumn("_word", F.shiftright("_row", 6)).join(F.broadcast(new) if rows <= MARKED_ROWS else new, "_word")
              .where(F.getbit("_new", (F.col("_row") % 64).cast("int")) == 1).withColumn("_load_id", F.lit(load_id)))
    write_days(chosen.select(*TRAIL_NAMES, "_load_id", *DELIVERY_COLUMNS), _path(root, "events"),
               gathered=ROWS_PER_FILE * sum(row["tasks"] for row in spread) <= rows <= MARKED_ROWS)
    events = marks.agg(F.sum("events")).first()[0]
    _remove(spark, f"{staging}-marks")
    return days, events


def load_pages(spark: SparkSession, raw: DataFrame, root: str, skip_days: DataFrame | None = None,
               late_days: int = LATE_DAYS, complete: bool = True, load_id: str | None = None) -> LoadResult:
    """Load envelope rows into the store at ``root``; rows it holds already change nothing.

    ``skip_days`` (a ledger with ``ingested_date``) lists days a previous loader
    already stored; their events are not loaded again.  Days of a load that is
    not ``complete`` (a capped one) don't count as loaded.  Ledger rows, one per
    closed day that complete loads covered, are written last.  A load that is run
    again should have the ``load_id`` of its first run, so that its pages are reported once.

    The batch is parsed once, into a staging table in the shared folder; the outcome
    of its rows, the key check and the writes all read that.  It is removed at the end.
    """
    ensure_utc(spark)
    load_id = load_id or uuid.uuid4().hex[:16]
    staging = run_dir(spark, "load")
    staged = _stage(raw, staging)
    pages = _account_for_pages(spark, root, staged, load_id)
    by_delivery = pages.groupBy(F.to_date("delivered_at")).agg(
        F.sum("processed"), F.sum("skipped"), F.sum("failed"), F.max("delivered_at")).collect()  # one row a delivery day
    counts = [sum(row[i] for row in by_delivery) for i in (1, 2, 3)]
    _add_quarantine(spark, root, staged, [row[0] for row in by_delivery], load_id)
    processed = staged.where(F.col("status") == PROCESSED)
    if skip_days is not None:
        processed = processed.join(skip_days.select(F.col("ingested_date").alias("event_date")), "event_date", "left_anti")
    days, distinct = _add_events(spark, root, processed, load_id, staging)
    inserted = 0
    events = read_table(spark, root, "events")
    if events is not None and days:
        of_days = events.filter(F.col("event_date").isin(days))
        inserted = of_days.filter(F.col("_load_id") == load_id).count()
        # Also for events that an earlier load stored without getting to their resources.
        write_days(extract_resources(missing_events(spark, root, "resources", of_days, days)), _path(root, "resources"))
    if complete and by_delivery:
        last = max(row[4] for row in by_delivery)
        spark.createDataFrame([(day, last) for day in days] or [(None, last)],
                              "event_date date, delivered_at timestamp").withColumn("load_id", F.lit(load_id)).write.mode(
            "append").partitionBy("load_id").parquet(_path(root, "batches"))
    _record_closed_days(spark, root, late_days)
    _remove(spark, staging)
    return LoadResult(load_id, inserted, distinct - inserted, tuple(map(str, days)), *counts)


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _closed(days: DataFrame, as_of, late_days: int) -> DataFrame:
    """Those of ``days`` whose late envelopes have had their time by the delivery ``as_of``."""
    return days.filter(F.date_add(F.col("event_date"), late_days) < F.to_date(F.lit(as_of)))


def _record_closed_days(spark: SparkSession, root: str, late_days: int) -> None:
    """Add the closed days of all complete loads that the ledger lacks."""
    batches = read_table(spark, root, "batches")
    if batches is None:
        return
    as_of = batches.agg(F.max("delivered_at")).first()[0]
    closed = _closed(batches.select("event_date").distinct(), as_of, late_days)
    ledger = read_table(spark, root, "ledger")
    if ledger is not None:
        closed = closed.join(ledger.select(F.col("ingested_date").alias("event_date")), "event_date",
                             "left_anti")
    _write_ledger(closed, root, "append")


def _write_ledger(days: DataFrame, root: str, mode: str) -> None:
    """Write a ledger row for each of ``days``; an overwrite replaces only their rows."""
    (days.select(F.col("event_date").alias("ingested_date"), F.current_timestamp().alias("execution_time"))
     .write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("ingested_date").parquet(_path(root, "ledger")))


def ingest_trail(spark: SparkSession, raw: DataFrame, ledger: DataFrame, root: str) -> DataFrame:
    """The whole load: every envelope, days in ``ledger`` skipped; returns the stored events."""
    load_pages(spark, raw, root, skip_days=ledger)
    return stored_events(spark, root)


def merge_late_pages(spark: SparkSession, late_raw: DataFrame, root: str) -> LoadResult:
    """Upsert late pages: new keys are inserted, stored keys keep their row.

    Only the days the late rows fall on are read for the key check and appended to.
    """
    return load_pages(spark, late_raw, root)


def reload_days(spark: SparkSession, raw: DataFrame, root: str, days: list) -> DataFrame:
    """Replace the listed days' events, resources and ledger rows from the current input.

    Other days are untouched; a listed day with no events any more ends empty.
    Returns the store's rows for the listed days.
    """
    ensure_utc(spark)
    wanted = sorted({str(d) for d in days})
    day_list = spark.createDataFrame([(str(d),) for d in wanted], "d string").select(
        F.col("d").cast("date").alias("event_date"))
    load_id = uuid.uuid4().hex[:16]
    # All copies of an event have its day, so other days need not be compared.
    trail = dedupe_deliveries(flatten_events(classify(raw)).where(F.col("event_date").cast("string").isin(wanted)), keep_delivery=True).withColumn(
        "_load_id", F.lit(load_id))
    events = _path(root, "events")
    write_days(trail.select(*TRAIL_NAMES, "_load_id", *DELIVERY_COLUMNS), events, "overwrite")
    written = spark.read.parquet(events).filter(F.col("_load_id") == load_id)
    resources = _path(root, "resources")
    write_days(extract_resources(written), resources, "overwrite")
    # Both before anything is cleared, which replaces files that these still read.
    current = {events: _days_of(written)}
    if _exists(spark, resources):
        current[resources] = _days_of(spark.read.parquet(resources).join(
            written.select("event_id", "event_time"), ["event_id", "event_time"], "left_semi"))
    for path, present in current.items():
        _clear_days(spark, path, [day for day in wanted if day not in present])
    as_of = raw.agg(F.max("delivered_at")).first()[0]
    _write_ledger(_closed(day_list, as_of, LATE_DAYS), root, "overwrite")
    # Named in a filter, so that no other day is read.
    return stored_events(spark, root).where(F.col("event_date").isin([datetime.date.fromisoformat(day) for day in wanted]))


def _days_of(df: DataFrame) -> set[str]:
    return {str(row[0]) for row in df.select("event_date").distinct().collect()}


def _clear_days(spark: SparkSession, table: str, days: list) -> None:
    """Empty the partitions of ``days`` (Spark replaces their files)."""
    schema = spark.read.parquet(table).drop("event_date").schema
    for day in days:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{table}/event_date={day}")


def select_days(ev: DataFrame, today, days: int = 1) -> DataFrame:
    """Rows whose UTC event day lies from ``today - days`` to ``today`` inclusive (days + 1 days).

    A filter on the day column, so a store read prunes to those partitions.
    """
    end = F.lit(today).cast("date")
    return ev.filter(F.col("event_date").between(F.date_sub(end, days), end))


def ingest(spark: SparkSession, raw: DataFrame, root: str, ledger: DataFrame | None = None,
           today=None, days: int | None = 1, max_events: int | None = None,
           force: bool = False, dry_run: bool = False):
    """The whole load in one call: by default of today's events and those of the day before.

    * ``today``/``days``: only envelopes whose record day is ``today`` (UTC; the current day if not given)
      or one of the ``days`` before it; ``days=None`` loads every day;
    * ``max_events``: a quick partial load of the newest N envelopes per day
      (capped days are not written to the ledger);
    * ``force``: reload the selected days, replacing what is stored;
    * ``dry_run``: only report what a load would do (``ingest_metrics``), write nothing.

    Returns the metrics DataFrame for a dry run, else the stored events.
    """
    ensure_utc(spark)
    if days is not None:
        end = F.current_date() if today is None else F.lit(today).cast("date")
        raw = classify(raw).filter(F.to_date("_event_time").between(F.date_sub(end, days), end)).select(
            *[f.name for f in ENVELOPE.fields])
    if max_events:
        kept = cap_per_day(raw, max_events).select("event_id", "page_id", "event_time")
        c = classify(raw).withColumn("event_time", F.col("_event_time"))
        raw = (c.join(kept.withColumnRenamed("event_id", "EventId"), ["EventId", "page_id", "event_time"],
                      "left_semi").select(*[f.name for f in ENVELOPE.fields]))
    if dry_run:
        return ingest_metrics(raw)
    if force:
        wanted = [r[0] for r in build_trail_days(raw).collect()]
        return reload_days(spark, raw, root, wanted)
    load_pages(spark, raw, root, skip_days=ledger, complete=not max_events)
    return stored_events(spark, root)


def build_trail_days(raw: DataFrame) -> DataFrame:
    """Distinct UTC event days of the trail built from ``raw`` (small: one row per day)."""
    return dedupe_deliveries(flatten_events(classify(raw))).select("event_date").distinct()


def scheduled_loads(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Catch up on daily loads over a past feed: the store as if ``ingest`` had run at the end of each UTC day.

    A run sees what was delivered by then, and loads its own day and the day before, which is then closed and
    entered in the ledger.  So an event is stored by the run of its day or, if it came later, of the day it
    first came, and never if it came later than the day after its own.  That decides all runs in
    one pass, however many days there are.

    Rows that are skipped or failed are quarantined.  Returns the stored events with ``loaded_on``, the day of their run.
    """
    ensure_utc(spark)
    staging = run_dir(spark, "scheduled-loads")
    staged = _stage(raw, staging)
    load_id = uuid.uuid4().hex[:16]
    delivered = [row[0] for row in staged.select(F.to_date("delivered_at")).distinct().collect()]
    _add_quarantine(spark, root, staged, delivered, load_id)
    first = dedupe_deliveries(staged, keep_delivery=True)
    in_time = first.where(F.to_date("delivered_at") <= F.date_add("event_date", 1)).withColumn("_load_id", F.lit(load_id))
    ledger = read_table(spark, root, "ledger")
    if ledger is not None:
        in_time = in_time.join(ledger.select(F.col("ingested_date").alias("event_date")), "event_date", "left_anti")
    new = missing_events(spark, root, "events", in_time, None)
    write_days(new.select(*TRAIL_NAMES, "_load_id", *DELIVERY_COLUMNS), _path(root, "events"))
    events = stored_events(spark, root, delivery=True).withColumn(
        "loaded_on", F.greatest("event_date", F.to_date("delivered_at")))
    stored = read_table(spark, root, "events")
    if stored is not None:
        write_days(extract_resources(missing_events(spark, root, "resources", stored, None)), _path(root, "resources"))
        # The run of the last delivery day closes the day before it.
        closed = events.select("event_date").distinct().where(F.col("event_date") < F.lit(max(delivered)))
        if ledger is not None:
            closed = closed.join(ledger.select(F.col("ingested_date").alias("event_date")), "event_date", "left_anti")
        _write_ledger(closed, root, "append")
    _remove(spark, staging)
    return events.drop("delivered_at", "page_id", "_load_id")


def days_to_reload(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledgered days that events reached only after the day's load had finished.

    ``events`` are trail rows with ``delivered_at``, the first delivery of each (``stored_events(..., delivery=True)``
    or ``build_trail(..., keep_delivery=True)``), so a repeat of an event that was in time is not late.
    Events are counted by day and delivery time before they meet the ledger.
    """
    arrivals = events.groupBy(F.col("event_date").alias("ingested_date"), "delivered_at").agg(F.count("*").alias("n"))
    late = F.col("delivered_at") > F.col("execution_time")
    return (arrivals.join(ledger.select("ingested_date", "execution_time"), "ingested_date")
            .groupBy("ingested_date", "execution_time").agg(
                F.sum("n").alias("day_events"), F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_events"),
                F.min(F.when(late, F.col("delivered_at"))).alias("first_late"),
                F.max(F.when(late, F.col("delivered_at"))).alias("last_late"))
            .where("late_events > 0"))
