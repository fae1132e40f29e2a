"""The stored star: ids that stay, loads that only add, and the way back to the trail."""

import tempfile

from pyspark.sql import functions as F

from tests.envelopes import envelope, raw_df, record
from trailscope.operators import dimensions, star, store
from trailscope.operators.trail import build_trail
from trailscope.schemas import TRAIL_NAMES
from trailscope.sources.feed import known_identities, trail_events


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_two_loads_keep_ids_and_rebuild_the_trail(spark, odd_dir):
    raw, known = trail_events(spark, odd_dir), known_identities(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="trailscope-star-")
    half = raw.agg(F.percentile_approx("page_id", 0.4)).first()[0]
    tables, before = (star.values, star.identities, star.issuers), None
    for part in (F.col("page_id") <= half, F.col("page_id") > half):
        store.load_pages(spark, raw.where(part), root)
        star.load_star(spark, root, known)
        now = [set(rows(table(spark, root))) for table in tables]
        if before:
            assert all(old <= new for old, new in zip(before, now))  # rows are added, none is changed
            assert len(before[1]) < len(now[1])
        before = now
    star.load_star(spark, root, known)  # nothing new
    assert [set(rows(table(spark, root))) for table in tables] == before
    for table, key in ((star.identities, dimensions.IDENTITY_KEY), (star.issuers, dimensions.ISSUER_KEY)):
        held = table(spark, root)
        assert held.count() == held.select("id").distinct().count() == held.select(*key).distinct().count()
    assert set(rows(known.select(*dimensions.IDENTITY_COLUMNS))) <= before[1]
    assert rows(star.stored_trail(spark, root)) == rows(build_trail(raw).select(*TRAIL_NAMES))


def test_load_that_stopped_before_its_facts_is_finished(spark, data_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="trailscope-star-")
    store.load_pages(spark, trail_events(spark, data_dir), root)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(star, "write_days", stop)
        try:
            star.load_star(spark, root)
        except RuntimeError:
            pass
    ids = rows(star.identities(spark, root))
    star.load_star(spark, root)
    assert rows(star.identities(spark, root)) == ids
    assert star.stored_trail(spark, root).count() == store.stored_events(spark, root).count()


def test_new_events_go_to_the_star_without_a_shuffle(spark, monkeypatch):
    """Also after a reload, which stores events anew that the star has already."""
    written, write = [], star.write_days

    def watched(df, path, *args):
        written.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, *args)

    monkeypatch.setattr(star, "write_days", watched)
    raw = raw_df(spark, [envelope(f"e{i}", rec=record(eventTime=f"2026-10-{i % 5 + 1:02}T12:00:00Z"), page=i // 20) for i in range(60)])
    root = tempfile.mkdtemp(prefix="trailscope-star-")
    for part in (raw.where("page_id < 2"), raw):
        store.load_pages(spark, part, root)
        star.load_star(spark, root)
        assert rows(star.stored_trail(spark, root)) == rows(store.stored_events(spark, root))
    assert len(written) == 2 and not any("hashpartitioning" in plan or "REBALANCE" in plan for plan in written)
    more = raw.union(raw_df(spark, [envelope("late", rec=record(eventTime="2026-10-02T13:00:00Z"), page=9)]))
    store.reload_days(spark, more, root, ["2026-10-02"])
    star.load_star(spark, root)
    assert rows(star.stored_trail(spark, root)) == rows(build_trail(more))


def test_upsert_keeps_known_identities_and_adds_new_ones(spark):
    # Identities made up for the test; the second has the known key without any value.
    person = {"type": "IAMUser", "principalId": "AIDANEW", "arn": "arn:new", "accountId": "2"}
    ev = build_trail(raw_df(spark, [
        envelope(event_id="a", rec=record(userIdentity=person), key=None, user="first"),
        envelope(event_id="b", rec=record(userIdentity=person, eventTime="2026-10-05T13:00:00Z"), key=None, user="later"),
        envelope(event_id="c", rec=record(userIdentity={"type": "AWSService"}), key=None)]))
    known = spark.createDataFrame([(7, None, "AWSService", None, None, None, None, "x"), (9, "u", "IAMUser", "P", "A", "1", "K", None)],
                                  star.IDENTITIES)
    got = {row.id: row for row in dimensions.upsert_identities(ev, known).collect()}
    assert {7, 9} < set(got) and len(got) == 3
    new = got[max(got)]
    assert new.id > 9 and (new.user_name, new.principal_id, new.arn, new.access_key_id) == ("first", "AIDANEW", "arn:new", None)
