"""Write-parameter profile against a brute-force Python version of the same rules."""

import json
from collections import Counter

import pytest

from tests.envelopes import envelope, raw_df, record
from trailscope.jobs import trail
from trailscope.operators.trail import build_trail
from trailscope.plans import parameters

KEYS = ["event_name", "event_source", "instance_type", "bucket_name", "function_name",
        "repository_name", "tag_spec"]
SCALAR_PATHS = ["instanceType", "bucketName", "functionName", "repositoryName"]


def _scalar(value):
    """Text of a JSON value as the profile reports it (numbers keep their source text)."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    return str(value)


def _canonical(value):
    if value is None:
        return None
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def brute_force(rows, limit=20):
    counts = Counter()
    for r in rows:
        if r["event_name"] is None or r["read_only"]:
            continue
        text = r["request_parameters"]
        try:
            as_text = json.loads(text, parse_float=str, parse_int=str)
            as_value = json.loads(text)
        except (TypeError, ValueError):
            as_text = as_value = None
        if not isinstance(as_text, dict):
            as_text, as_value = {}, {}
        key = (r["event_name"], r["event_source"], *[_scalar(as_text.get(k)) for k in SCALAR_PATHS],
               _canonical(as_value.get("tagSpecificationSet")))
        counts[key] += 1
    kept = [(k, n) for k, n in counts.items() if n >= 2]
    kept.sort(key=lambda kn: (-kn[1], [(v is not None, v or "") for v in kn[0]]))
    return [(*k, n) for k, n in kept[:limit]]


def spark_rows(df):
    return [tuple(r[c] for c in KEYS) + (r["events"],) for r in df.collect()]


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_profile_matches_brute_force_on_tables(spark, request, which):
    ev = trail(spark, request.getfixturevalue(which))
    rows = ev.select("event_name", "event_source", "read_only", "request_parameters").collect()
    got = spark_rows(parameters.write_parameter_profile(ev))
    assert got and got == brute_force(rows)


def test_tag_specs_compare_as_json_values(spark):
    # Made-up write calls: the same tag specification with keys in another order and
    # spacing must group together; a different value, a null and a missing one stay apart.
    spec_a = '{"items":[{"resourceType":"instance","tags":[{"key":"env","value":"dev"}]}]}'
    spec_b = '{ "items" : [ { "tags" : [ { "value" : "dev", "key" : "env" } ], "resourceType" : "instance" } ] }'
    spec_c = '{"items":[{"resourceType":"volume","tags":[{"key":"env","value":"dev"}]}]}'
    params = [spec_a, spec_b, spec_a, spec_c, spec_c, "null", "null", None, None, None]
    rows = []
    for n, spec in enumerate(params):
        body = '{"instanceType":"t3.micro"' + ("" if spec is None else f',"tagSpecificationSet":{spec}') + "}"
        rec = record(eventTime=f"2026-10-05T12:00:{n:02d}Z", requestParameters=json.loads(body))
        rows.append(envelope(event_id=f"w{n}", name="RunInstances", source="ec2.amazonaws.com",
                             rec=rec, read_only="false"))
    ev = build_trail(raw_df(spark, rows))
    got = spark_rows(parameters.write_parameter_profile(ev))
    want = brute_force(ev.select("event_name", "event_source", "read_only", "request_parameters").collect())
    assert got == want
    assert [r[-1] for r in got] == [5, 3, 2]
