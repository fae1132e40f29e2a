"""Parsing, classification, flags and deduplication on hand-built envelopes."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.envelopes import DELIVERED, envelope, raw_df, record
from trailscope.operators.trail import build_trail, classify_envelopes


def statuses(spark, rows):
    c = classify_envelopes(raw_df(spark, rows))
    return {r["EventId"] if r["EventId"] else f"row{r['page_id']}": (r["status"], r["reason"])
            for r in c.collect()}


def test_classification_reasons_in_order(spark):
    rows = [
        envelope(event_id=None, rec=record(eventTime=None), page=1),
        envelope(event_id="no-record", rec=None, page=2),
        envelope(event_id="empty-record", rec="", page=3),
        envelope(event_id=None, rec='{"eventTime":"2026-10-05T12:00:00Z","oops', page=4),
        envelope(event_id="bad-time", rec=record(eventTime="not-a-date"), page=5),
        envelope(event_id="epoch-time", rec=record(eventTime="1761955200"), page=6),
        envelope(event_id="no-source", source="", page=7),
        envelope(event_id="array", rec="[1,2]", page=8),
        envelope(event_id="ok", page=9),
        envelope(event_id="empty-time", rec=record(eventTime=""), page=10),
    ]
    rows[1] = rows[1][:8] + (None,) + rows[1][9:]
    got = statuses(spark, rows)
    assert got["row1"] == ("skipped", "missing_event_id")
    assert got["no-record"] == ("skipped", "missing_event_time")
    assert got["empty-record"] == ("skipped", "missing_event_time")
    assert got["row4"] == ("failed", "bad_json")
    assert got["bad-time"] == ("failed", "bad_time")
    assert got["epoch-time"] == ("failed", "bad_time")
    assert got["no-source"] == ("skipped", "missing_event_source")
    assert got["array"] == ("failed", "bad_json")
    assert got["ok"] == ("processed", None)
    assert got["empty-time"] == ("skipped", "missing_event_time")


def test_record_must_be_one_json_object(spark):
    # Records made up for the test: text after the object, two objects, blanks around it, a repeated key.
    rec = record()
    repeated = rec.replace('"userIdentity":{', '"userIdentity":{"type":"Root",')
    cases = {"tail": rec + " xyz", "two": rec + rec, "list": rec + "," + rec, "brace": rec + "}", "cut": rec[:-1],
             "newline": "\n" + rec + "\n", "repeated": repeated, "null": "null", "blank": " ",
             "lists": rec + '] [{"a":1}', "keys": rec + '],"more":[{"a":1}', "objects": rec + ']} {"more":[{"a":1}'}
    got = statuses(spark, [envelope(event_id=name, rec=text) for name, text in cases.items()])
    assert {name for name, (status, _) in got.items() if status == "processed"} == {"newline", "repeated"}
    assert {reason for status, reason in got.values() if status == "failed"} == {"bad_json"}
    assert len(got) == len(cases)
    trail = build_trail(raw_df(spark, [envelope(rec=repeated)]))
    assert trail.first()["identity_type"] == "IAMUser"


def test_flags(spark):
    rows = [
        envelope(event_id="a", read_only="true"),
        envelope(event_id="b", read_only="TRUE"),
        envelope(event_id="c", read_only="tRuE"),
        envelope(event_id="d", read_only=None),
        envelope(event_id="e", rec=record(managementEvent="true", userIdentity={
            "type": "AssumedRole", "sessionContext": {"attributes": {"mfaAuthenticated": True}}})),
        envelope(event_id="f", rec=record(managementEvent=True, userIdentity={
            "type": "AssumedRole", "sessionContext": {"attributes": {"mfaAuthenticated": "true",
                                                                     "creationDate": ""}}})),
        envelope(event_id="g", rec=record(requestParameters={"includeAllInstances": True})),
        envelope(event_id="h", rec=record(requestParameters={"includeAllInstances": "true"})),
        envelope(event_id="i", rec=record(requestParameters=None)),
    ]
    t = {r["event_id"]: r for r in build_trail(raw_df(spark, rows)).collect()}
    assert [t[k]["read_only"] for k in "abcd"] == [True, True, False, False]
    assert (t["e"]["management_event"], t["e"]["mfa_authenticated"]) == (False, False)
    assert (t["f"]["management_event"], t["f"]["mfa_authenticated"]) == (True, True)
    assert t["f"]["session_creation_date"] is None
    assert (t["g"]["include_all_instances"], t["h"]["include_all_instances"]) == (True, False)
    assert t["i"]["request_parameters"] == "{}"


def test_issuer_comes_from_session_issuer(spark):
    rec = record(userIdentity={"type": "AssumedRole", "principalId": "AROATEST:sess-1",
                               "arn": "arn:aws:sts::1:assumed-role/AppRole/sess-1",
                               "sessionContext": {"sessionIssuer": {"type": "Role", "userName": "AppRole",
                                                                    "arn": "arn:aws:iam::1:role/AppRole"}}})
    t = build_trail(raw_df(spark, [envelope(rec=rec, user="sess-1")])).first()
    assert (t["issuer_name"], t["issuer_arn"], t["user_name"]) == (
        "AppRole", "arn:aws:iam::1:role/AppRole", "sess-1")


def test_dedupe_keeps_earliest_delivery_and_second_time(spark):
    later = DELIVERED + dt.timedelta(days=2)
    rows = [
        envelope(event_id="x", page=5, delivered=later, user="late-copy"),
        envelope(event_id="x", page=3, delivered=DELIVERED, user="first"),
        envelope(event_id="x", page=3, delivered=DELIVERED, user="first"),
        envelope(event_id="x", page=4, rec=record(eventTime="2026-10-05T13:00:00Z")),
    ]
    t = build_trail(raw_df(spark, rows)).orderBy("event_time").collect()
    assert len(t) == 2
    assert t[0]["user_name"] == "first"
    assert t[1]["event_time"] == dt.datetime(2026, 10, 5, 13, 0, 0)


def test_times_are_utc_whole_seconds(spark):
    rows = [envelope(event_id="frac", rec=record(eventTime="2026-10-05T23:30:00.750+02:00"))]
    t = build_trail(raw_df(spark, rows)).first()
    assert t["event_time"] == dt.datetime(2026, 10, 5, 21, 30, 0)
    assert t["event_date"] == dt.date(2026, 10, 5)


def test_subtrees_stay_json_text(spark):
    params = {"z": 1, "a": {"k": [1, "two"]}, "note": "é ✓"}
    rows = [envelope(event_id="j", rec=record(requestParameters=params))]
    t = build_trail(raw_df(spark, rows)).first()
    assert json.loads(t["request_parameters"]) == params
    assert list(json.loads(t["request_parameters"]).keys()) == ["z", "a", "note"]


def test_trail_over_table_keeps_one_row_per_key(spark, odd_dir):
    from trailscope.jobs import trail
    t = trail(spark, odd_dir)
    assert t.count() == t.select("event_id", "event_time").distinct().count()
    assert t.filter(F.col("event_id").isNull() | F.col("event_time").isNull()).count() == 0
