"""Page files as a stream: the store of a batch load, pages accounted for, also after a stop."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.envelopes import envelope, raw_df, record
from trailscope.operators import store
from trailscope.operators.trail import build_trail
from trailscope.schemas import PAGE, TRAIL_NAMES
from trailscope.sources.feed import read_pages, trail_events
from trailscope.streaming.feed import ingest_stream


def land(raw, folder):
    envelope_fields = [f.name for f in PAGE["Events"].dataType.elementType.fields]
    raw.groupBy("page_id", "delivered_at").agg(F.collect_list(F.struct(*envelope_fields)).alias("Events")).coalesce(1).write.mode(
        "append").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_page_files_give_the_store_of_a_batch_load(spark, data_dir, monkeypatch):
    raw = trail_events(spark, data_dir)
    pages, root, checkpoint = (tempfile.mkdtemp(prefix="trailscope-pages-") for _ in range(3))
    half = raw.agg(F.percentile_approx(F.unix_seconds("delivered_at"), 0.5)).first()[0]
    land(raw.where(F.unix_seconds("delivered_at") <= half), pages)
    assert rows(read_pages(spark, pages)) == rows(raw.where(F.unix_seconds("delivered_at") <= half))
    # The first run stops after its events are stored and before its batch is noted as done.
    with monkeypatch.context() as patch:
        patch.setattr(store, "_record_closed_days", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            ingest_stream(spark, pages, root, checkpoint, fmt="json", pages=True).awaitTermination()
    for _ in range(2):
        ingest_stream(spark, pages, root, checkpoint, fmt="json", pages=True).awaitTermination()
        land(raw.where(F.unix_seconds("delivered_at") > half), pages) if _ == 0 else None
    assert rows(store.stored_events(spark, root)) == rows(build_trail(raw).select(*TRAIL_NAMES))
    report = store.page_report(spark, root)
    total = report.agg(*[F.sum(c) for c in ("envelopes", "stored")], F.count("*")).first()
    assert tuple(total) == (raw.count(), build_trail(raw).count(), raw.select("page_id", "delivered_at").distinct().count())
    assert report.where("processed + skipped + failed <> envelopes or stored + repeated <> processed").count() == 0


def test_load_reports_what_became_of_its_rows(spark):
    made_up = [envelope(event_id="a"), envelope(event_id="a"), envelope(event_id="b", page=2), envelope(event_id=None), envelope(rec="{"),
               envelope(event_id="c", page=2, rec=record(errorCode="Denied"))]
    root = tempfile.mkdtemp(prefix="trailscope-report-")
    first = store.load_pages(spark, raw_df(spark, made_up), root)
    assert (first.processed, first.skipped, first.failed, first.inserted, first.ignored) == (4, 1, 1, 3, 0)
    again = store.load_pages(spark, raw_df(spark, made_up), root)
    assert (again.processed, again.inserted, again.ignored) == (4, 0, 3)
    assert spark.read.parquet(f"{root}/quarantine").count() == 2
    none = store.load_pages(spark, raw_df(spark, []), root)
    assert (none.processed, none.skipped, none.failed, none.inserted, none.days) == (0, 0, 0, 0, ())
    got = [tuple(r)[2:] for r in store.page_report(spark, root).orderBy("page_id").collect()]
    assert got == [(4, 2, 1, 1, 1, 1, 1, 0), (2, 2, 0, 0, 2, 0, 1, 1)]


def test_default_window_is_the_day_and_the_day_before(spark):
    at = lambda day: envelope(event_id=str(day), rec=record(eventTime=f"2026-10-{day:02d}T10:00:00Z"))
    raw = raw_df(spark, [at(day) for day in range(3, 8)])
    stored = store.ingest(spark, raw, tempfile.mkdtemp(prefix="trailscope-window-"), today=dt.date(2026, 10, 6))
    assert sorted(r.event_id for r in stored.collect()) == ["5", "6"]


def test_daily_loads_at_once_equal_daily_loads(spark):
    """Against one load a day; deliveries made up for the test."""
    day = lambda d, h=1: dt.datetime(2026, 10, d, h)
    at = lambda name, on, delivered, page=1: envelope(event_id=name, rec=record(eventTime=f"2026-10-{on:02d}T10:00:00Z"), delivered=delivered, page=page)
    raw = raw_df(spark, [at("same day", 5, day(5, 12)), at("next day", 5, day(6)), at("too late", 5, day(7)), at("again", 6, day(6, 12)),
                         at("again", 6, day(7), 2), at("early", 7, day(5)), at("last", 8, day(8, 11)), envelope(event_id=None, delivered=day(6))])
    root, daily = tempfile.mkdtemp(prefix="trailscope-daily-"), {}
    found = {r.event_id: r.loaded_on.day for r in store.scheduled_loads(spark, raw, root).collect()}
    closed = set()
    for run in range(5, 10):
        seen = build_trail(raw.where(F.to_date("delivered_at") <= dt.date(2026, 10, run)))
        for row in seen.collect():
            if row.event_date.day in (run - 1, run) and row.event_date.day not in closed:
                daily.setdefault(row.event_id, run)
        closed.add(run - 1)
    assert found == daily
    assert {r[0].day for r in spark.read.parquet(f"{root}/ledger").select("ingested_date").collect()} == {5, 6, 7}
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
