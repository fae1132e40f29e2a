"""Store invariants: loading twice equals once, a resumed load equals one run,
a reload touches only its days and empties a day with no events."""

import tempfile

from pyspark.sql import functions as F

from tests.envelopes import envelope, raw_df, record
from trailscope.operators import store
from trailscope.operators.trail import build_trail
from trailscope.schemas import TRAIL_NAMES
from trailscope.sources.feed import load_ledger, trail_events


def fresh_root():
    return tempfile.mkdtemp(prefix="trailscope-store-")


def rows(df):
    return sorted((tuple(r) for r in df.select(*TRAIL_NAMES).collect()), key=str)


def test_load_twice_equals_once(spark, data_dir):
    raw = trail_events(spark, data_dir)
    root = fresh_root()
    first = store.load_pages(spark, raw, root)
    again = store.load_pages(spark, raw, root)
    assert first.inserted > 0 and again.inserted == 0
    assert rows(store.stored_events(spark, root)) == rows(build_trail(raw))


def test_resume_equals_uninterrupted(spark, data_dir):
    raw = trail_events(spark, data_dir)
    ledger = load_ledger(spark, data_dir)
    one = fresh_root()
    store.load_pages(spark, raw, one, skip_days=ledger)
    mid = raw.agg(F.percentile_approx(F.unix_seconds("delivered_at"), 0.4)).first()[0]
    two = fresh_root()
    store.load_pages(spark, raw.filter(F.unix_seconds("delivered_at") <= mid), two, skip_days=ledger)
    store.load_pages(spark, raw, two, skip_days=ledger)
    assert rows(store.stored_events(spark, one)) == rows(store.stored_events(spark, two))


def test_merge_counts_inserted_and_ignored(spark, data_dir):
    raw = trail_events(spark, data_dir)
    mid = raw.agg(F.percentile_approx(F.unix_seconds("delivered_at"), 0.5)).first()[0]
    root = fresh_root()
    store.load_pages(spark, raw.filter(F.unix_seconds("delivered_at") <= mid), root)
    late = raw.filter(F.unix_seconds("delivered_at") > mid)
    before = store.stored_events(spark, root).count()
    res = store.merge_late_pages(spark, late, root)
    after = store.stored_events(spark, root).count()
    assert after - before == res.inserted
    assert res.inserted + res.ignored == build_trail(late).count()
    assert rows(store.stored_events(spark, root)) == rows(build_trail(raw))


def test_reload_replaces_only_listed_days(spark, data_dir):
    raw = trail_events(spark, data_dir)
    root = fresh_root()
    store.load_pages(spark, raw, root)
    before = store.stored_events(spark, root)
    days = sorted(r[0] for r in before.select("event_date").distinct().collect())
    keep, target = days[0], days[1]
    kept_before = rows(before.filter(F.col("event_date") == keep))
    # Reload the target day from an input that no longer has it: the day ends empty.
    without = raw.filter(F.to_date(F.col("EventTime")) != F.lit(target))
    trail_without = build_trail(without)
    if trail_without.filter(F.col("event_date") == target).count() == 0:
        store.reload_days(spark, without, root, [target, target])
        after = store.stored_events(spark, root)
        assert after.filter(F.col("event_date") == target).count() == 0
        assert rows(after.filter(F.col("event_date") == keep)) == kept_before
    # Reloading from the full input restores it.
    store.reload_days(spark, raw, root, [target])
    restored = store.stored_events(spark, root).filter(F.col("event_date") == target)
    assert rows(restored) == rows(build_trail(raw).filter(F.col("event_date") == target))
    ledger = spark.read.parquet(f"{root}/ledger").filter(F.col("ingested_date") == target)
    assert ledger.count() == 1


def test_dry_run_metrics_add_up(spark, data_dir):
    raw = trail_events(spark, data_dir)
    m = store.ingest_metrics(raw).first()
    assert m["processed"] + m["skipped"] + m["failed"] == raw.count()


def test_select_days_keeps_window(spark, data_dir):
    from trailscope.jobs import trail
    ev = trail(spark, data_dir)
    last = ev.agg(F.max("event_date")).first()[0]
    got = {r[0] for r in store.select_days(ev, last, 2).select("event_date").distinct().collect()}
    want = {r[0] for r in ev.select("event_date").distinct().collect()
            if 0 <= (last - r[0]).days <= 2}
    assert got == want and len(got) == 3


def test_ingest_dry_run_writes_nothing(spark, data_dir):
    import os
    root = fresh_root()
    out = store.ingest(spark, trail_events(spark, data_dir), root, days=None, dry_run=True)
    assert out.first()["processed"] > 0
    assert os.listdir(root) == []


def test_capped_ingest_keeps_at_most_n_per_day(spark, data_dir):
    root = fresh_root()
    ev = store.ingest(spark, trail_events(spark, data_dir), root, days=None, max_events=5)
    per_day = ev.groupBy("event_date").count().collect()
    assert per_day and max(r["count"] for r in per_day) <= 5
    import glob
    assert glob.glob(f"{root}/ledger/**/*.parquet", recursive=True) == []


def table(spark, root, name, *drop):
    return sorted(spark.read.parquet(f"{root}/{name}").drop("_load_id", "load_id", "execution_time", *drop).toJSON().collect())


def test_redelivery_under_new_pages_stores_nothing(spark, data_dir):
    raw = trail_events(spark, data_dir)
    root = fresh_root()
    stored = store.load_pages(spark, raw, root).inserted
    again = store.load_pages(spark, raw.withColumn("page_id", F.col("page_id") + 1_000_000), root)
    assert (again.inserted, again.ignored) == (0, stored)


def test_page_split_over_two_loads_is_stored_whole(spark, data_dir):
    raw = trail_events(spark, data_dir)
    root = fresh_root()
    half = F.pmod(F.xxhash64("EventId"), F.lit(2)) == 0
    store.load_pages(spark, raw.filter(half), root)
    store.load_pages(spark, raw.filter(~half | half.isNull()), root)
    assert store.stored_events(spark, root).count() == build_trail(raw).count()


def test_full_load_after_a_capped_one_is_complete(spark, data_dir):
    raw = trail_events(spark, data_dir)
    root = fresh_root()
    store.ingest(spark, raw, root, days=None, max_events=5)
    assert store.read_table(spark, root, "ledger") is None
    store.ingest(spark, raw, root, days=None)
    assert store.stored_events(spark, root).count() == build_trail(raw).count()


def test_load_that_stopped_after_its_events_is_finished_by_another(spark, data_dir, monkeypatch):
    raw = trail_events(spark, data_dir)
    whole, broken = fresh_root(), fresh_root()
    store.load_pages(spark, raw, whole)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "extract_resources", stop)
        try:
            store.load_pages(spark, raw, broken)
        except RuntimeError:
            pass
    store.load_pages(spark, raw, broken)
    assert rows(store.stored_events(spark, whole)) == rows(store.stored_events(spark, broken))
    for name in ("resources", "quarantine", "ledger"):
        assert table(spark, whole, name) == table(spark, broken, name), name


def test_reload_leaves_the_ledger_of_other_days(spark, data_dir):
    raw = trail_events(spark, data_dir)
    root = fresh_root()
    store.load_pages(spark, raw, root)
    before = table(spark, root, "ledger")
    assert len(before) > 1
    store.reload_days(spark, raw, root, [str(spark.read.parquet(f"{root}/ledger").first()["ingested_date"])])
    assert table(spark, root, "ledger") == before


def test_successive_loads_give_the_ledger_of_one(spark, data_dir):
    raw = trail_events(spark, data_dir)
    one, many = fresh_root(), fresh_root()
    store.load_pages(spark, raw, one)
    cuts = raw.agg(F.percentile_approx("page_id", [0.3, 0.6])).first()[0]
    for part in (f"page_id <= {cuts[0]}", f"page_id > {cuts[0]} and page_id <= {cuts[1]}", f"page_id > {cuts[1]}"):
        store.load_pages(spark, raw.filter(part), many)
    assert table(spark, one, "ledger") == table(spark, many, "ledger")


def test_a_load_sends_whole_rows_straight_to_their_days(spark, monkeypatch):
    """Copies are told apart by a few columns, so the store's rows aren't shuffled, and a repeated load adds nothing."""
    written, write = [], store.write_days

    def watched(df, path, *args, **kwargs):
        if path.endswith("/events"):
            written.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(store, "write_days", watched)
    monkeypatch.setattr(store, "ROWS_PER_FILE", 0)
    first = [envelope(f"e{i}", rec=record(eventTime=f"2026-10-{i % 20 + 1:02}T12:00:00Z"), page=i // 50) for i in range(200)]
    raw = raw_df(spark, [*first, *first[::3], envelope("bad", rec="{")])
    root = fresh_root()
    loads = [store.load_pages(spark, part, root) for part in (raw.where("page_id < 2"), raw)]
    assert [(x.inserted, x.ignored) for x in loads] == [(100, 0), (100, 100)]
    assert rows(store.stored_events(spark, root)) == rows(build_trail(raw))
    assert len(written) == 2 and not any("hashpartitioning" in plan or "REBALANCE" in plan for plan in written)


def test_reloaded_days_are_read_without_the_other_days(spark, data_dir):
    raw, root = trail_events(spark, data_dir), fresh_root()
    store.load_pages(spark, raw, root)
    day = store.stored_events(spark, root).agg(F.min("event_date")).first()[0]
    got = store.reload_days(spark, raw, root, [day])
    assert {row[0] for row in got.select("event_date").distinct().collect()} == {day}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "event_date" in plan
