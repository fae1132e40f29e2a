"""Rule branches and boundaries of the reports, on hand-built events."""

import datetime as dt

from tests.envelopes import envelope, raw_df, record
from trailscope.operators.trail import build_trail
from trailscope.plans import overview, parameters, services, spans, tracing, views


def trail_of(spark, rows):
    return build_trail(raw_df(spark, rows))


def test_pct_rounds_half_up(spark):
    rows = [envelope(event_id=f"e{i}", read_only="true" if i == 0 else "false") for i in range(16)]
    out = overview.daily_pulse(trail_of(spark, rows)).first()
    assert out["pct_reads"] == 6.3
    assert (out["reads"], out["writes"], out["events"]) == (1, 15, 16)


def test_span_errors_of_any_caller(spark):
    def call(name, second, request, **fields):
        return envelope(event_id=name, name="Invoke", source="apigateway.amazonaws.com", rec=record(
            eventTime=f"2026-10-05T12:00:{second:02}Z", requestID=request, **fields))

    ev = trail_of(spark, [
        call("first", 10, "r1"), call("last", 20, "r1", errorCode="Throttled", requestParameters={"functionName": "f"}),
        call("foreign", 15, "r0", errorCode="AccessDenied"), call("fine", 16, "r0"),
        call("before", 9, "r0", errorCode="AccessDenied")])
    for bounds in (spans.request_bounds(ev, "r1"), spans.latest_entry_bounds(ev)):
        out = {r["event_id"]: (r["error_code"], r["function_name"]) for r in spans.span_errors(ev, bounds).collect()}
        assert out == {"last": ("Throttled", "f"), "foreign": ("AccessDenied", None)}
    assert spans.span_errors(ev, spans.request_bounds(ev, "unknown")).count() == 0


def test_service_pattern_ignores_attach_for_read_only(spark):
    rows = [envelope(event_id="a", name="AttachVolume", source="x.amazonaws.com"),
            envelope(event_id="b", name="GetThing", source="x.amazonaws.com")]
    sc = views.service_classification(trail_of(spark, rows)).first()
    assert sc["write_operations"] == 1 and sc["service_pattern"] == "ReadOnly"


def test_off_hours_boundaries(spark):
    # Friday 2026-10-09 18:59:59 is inside business hours; 19:00:00 and Saturday noon are outside.
    times = {"fri-1859": "2026-10-09T18:59:59Z", "fri-1900": "2026-10-09T19:00:00Z",
             "sat-1200": "2026-10-10T12:00:00Z"}
    rows = [envelope(event_id=k, name="PutObject", read_only="false", rec=record(eventTime=v))
            for k, v in times.items()]
    out = {r["event_id"]: r for r in parameters.off_hours_writes(trail_of(spark, rows)).collect()}
    assert set(out) == {"fri-1900", "sat-1200"}
    assert out["sat-1200"]["day_name"] == "Saturday"


def test_policy_weekend_call_is_in_neither(spark):
    rec = record(eventTime="2026-10-10T12:00:00Z", requestParameters={"instanceType": "t3.micro"},
                 sourceIPAddress="192.168.1.1")
    ev = trail_of(spark, [envelope(event_id="w", name="RunInstances", rec=rec)])
    assert parameters.policy_compliant(ev).count() == 0
    assert parameters.policy_violations(ev).count() == 0


def test_policy_reasons_in_order(spark):
    rec = record(eventTime="2026-10-08T22:00:00Z", requestParameters={"instanceType": "m5.large"},
                 sourceIPAddress="203.0.113.9")
    v = parameters.policy_violations(trail_of(spark, [envelope(event_id="v", name="RunInstances",
                                                                rec=rec)])).first()
    assert v["reasons"] == "instanceType invalido; IP no corporativa; Fuera de horario; "


def test_denied_by_ip_threshold(spark):
    rows = [envelope(event_id=f"a{i}", rec=record(errorCode="AccessDenied", sourceIPAddress="10.0.0.1",
                                                   eventTime=f"2026-10-05T12:0{i}:00Z")) for i in range(5)]
    rows += [envelope(event_id=f"b{i}", rec=record(errorCode="accessdenied", sourceIPAddress="10.0.0.2",
                                                    eventTime=f"2026-10-05T12:0{i}:30Z")) for i in range(6)]
    out = parameters.denied_by_ip(trail_of(spark, rows)).collect()
    assert [r["source_ip"] for r in out] == ["10.0.0.2"]
    assert out[0]["span_minutes"] == 5


def test_sorted_lists_ignore_case(spark):
    rows = [envelope(event_id="s", rec=record(sourceIPAddress="10.1.1.1",
                                              userIdentity={"type": "AWSService", "invokedBy": "x"})),
            envelope(event_id="r", rec=record(sourceIPAddress="10.1.1.1",
                                              userIdentity={"type": "AssumedRole", "principalId": "AROA:x"}))]
    out = parameters.source_ip_profile(trail_of(spark, rows)).first()
    assert out["identity_types"] == "AssumedRole,AWSService"


def test_create_then_missing_strict_bounds(spark):
    rows = [envelope(event_id="c", name="CreateBucket", rec=record(eventTime="2026-10-05T12:00:00Z"))]
    for gap in (0, 1, 59, 60):
        t = (dt.datetime(2026, 10, 5, 12, 0, 0) + dt.timedelta(seconds=gap)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append(envelope(event_id=f"g{gap}", name="GetBucketAcl",
                             rec=record(eventTime=t, errorCode="NoSuchBucket")))
    out = services.create_then_missing(trail_of(spark, rows)).collect()
    assert sorted(r["gap_seconds"] for r in out) == [1, 59]


def test_pagination_counts_lower_case_token_only_in_with_token(spark):
    rows = [envelope(event_id=f"p{i}", name="ListThings", rec=record(requestParameters={"nextToken": "t"},
                                                                       eventTime=f"2026-10-05T12:00:0{i}Z"))
            for i in range(6)]
    out = services.pagination_usage(trail_of(spark, rows)).first()
    assert (out["events"], out["with_token"], out["pct_next_token"]) == (6, 6, 0.0)


def test_temporal_context_band_is_inclusive(spark):
    base = dt.datetime(2026, 10, 5, 12, 0, 0)
    rows = [envelope(event_id="anchor", rec=record(requestID="req-a"))]
    for d in (-6, -5, 5, 6):
        t = (base + dt.timedelta(seconds=d)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append(envelope(event_id=f"d{d}", rec=record(eventTime=t, requestID=f"other{d}")))
    out = tracing.temporal_context(trail_of(spark, rows), "req-a").collect()
    assert sorted(r["delta_seconds"] for r in out) == [-5, 0, 5]
    assert tracing.temporal_context(trail_of(spark, rows), "missing").count() == 0


def test_step_latencies_first_step_is_very_slow(spark):
    times = ["2026-10-05T12:00:00Z", "2026-10-05T12:00:00Z", "2026-10-05T12:00:02Z"]
    rows = [envelope(event_id=f"s{i}", rec=record(eventTime=t, requestID="r")) for i, t in enumerate(times)]
    out = sorted(tracing.step_latencies(trail_of(spark, rows), "r").collect(), key=lambda r: r["step"])
    assert [r["latency_ms"] for r in out] == [None, 0, 2000]
    assert out[0]["label"].endswith("Muy lento o timeout") and out[1]["label"].endswith("Rapido (cached)")


def test_actor_mix_null_type_is_one_group(spark):
    rows = [envelope(event_id="n1", rec=record(userIdentity={"principalId": "p"})),
            envelope(event_id="n2", rec=record(userIdentity={"principalId": "q"}))]
    out = overview.actor_mix(trail_of(spark, rows)).collect()
    assert len(out) == 1 and out[0]["actor"] is None and out[0]["pct"] == 100.0
