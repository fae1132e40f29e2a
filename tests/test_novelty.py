"""New access and unusual days, on hand-built events."""

from tests.envelopes import envelope, raw_df, record
from trailscope.operators.trail import build_trail
from trailscope.plans import novelty


def event(name, day, who, source="s3.amazonaws.com"):
    """A made-up call by ``who`` at noon of a day of October 2026."""
    return envelope(event_id=f"{name}{day}{who}", name=name, source=source, rec=record(
        eventTime=f"2026-10-{day:02}T12:00:00Z", userIdentity={"type": "IAMUser", "arn": who}, sourceIPAddress="10.0.0.1"))


def test_access_is_new_from_the_end_of_the_learning_period(spark):
    ev = build_trail(raw_df(spark, [event("Get", 1, "a"), event("Put", 7, "a"), event("List", 8, "a"), event("List", 8, "b"),
                                    event("List", 9, "a"), event("Put", 15, "b"), event("Drop", 15, "b")]))
    found = {(r.actor, r.value.split(":")[1]): (r.events, r.known_to) for r in novelty.first_time_access(novelty.first_uses(ev)).collect()}
    assert found == {("a", "List"): (2, 0), ("b", "Put"): (1, 1), ("b", "Drop"): (1, 0)}


def test_days_without_events_count_as_zero(spark):
    # The 5th of October 2026 is a Monday.
    rows = [event("Get", day, f"u{i}") for day, n in ((5, 2), (6, 4), (7, 3), (9, 12)) for i in range(n)]
    found = {r.event_date.day: (r.events, r.usual, r.spread, r.score) for r in
             novelty.unusual_activity_days(build_trail(raw_df(spark, rows))).where("event_source is null").collect()}
    assert found == {5: (2, 3.0, 1.0, -1.0), 6: (4, 3.0, 1.0, 1.0), 7: (3, 3.0, 1.0, 0.0), 8: (0, 3.0, 1.0, -3.0), 9: (12, 3.0, 1.0, 9.0)}


def test_no_events(spark):
    ev = build_trail(raw_df(spark, [event("Get", 1, "a")])).where("false")
    assert novelty.first_time_access(novelty.first_uses(ev)).count() == 0
    assert novelty.unusual_activity_days(ev).count() == 0
