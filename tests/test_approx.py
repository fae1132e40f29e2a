"""Sketch-based distinct counts stay within 5% of the exact counts."""

from pyspark.sql import functions as F

from trailscope.jobs import trail
from trailscope.plans import overview, parameters


def test_daily_pulse_approx_within_bound(spark, odd_dir):
    ev = trail(spark, odd_dir)
    exact = {r["event_date"]: r for r in overview._pulse(ev).collect()}
    for r in overview.daily_pulse_approx(ev).collect():
        e = exact[r["event_date"]]
        assert (r["events"], r["reads"], r["writes"], r["pct_reads"]) == (
            e["events"], e["reads"], e["writes"], e["pct_reads"])
        for c in ("services", "identities", "requests"):
            assert abs(r[c] - e[c]) <= 0.05 * e[c]


def test_source_ip_profile_approx_within_bound(spark, odd_dir):
    ev = trail(spark, odd_dir)
    exact = {r["source_ip"]: r for r in ev.filter(F.col("source_ip").isNotNull()).groupBy("source_ip").agg(
        F.count_distinct("event_source").alias("services"),
        F.count_distinct("principal_id").alias("principals")).collect()}
    got = parameters.source_ip_profile_approx(ev).collect()
    assert len(got) == len(exact)
    for r in got:
        for c in ("services", "principals"):
            assert abs(r[c] - exact[r["source_ip"]][c]) <= 0.05 * exact[r["source_ip"]][c]


def test_sketch_counts_empty_strings_and_skips_nulls(spark):
    from trailscope.functions.sketch import approx_distinct
    df = spark.createDataFrame([("g", None), ("g", ""), ("g", "a"), ("g", "a"), ("h", None)], "k string, v string")
    got = {r["k"]: r["n"] for r in df.groupBy("k").agg(approx_distinct(F.col("v")).alias("n")).collect()}
    assert got == {"g": 2, "h": 0}


def test_sketch_within_bound_on_many_values(spark):
    from trailscope.functions.sketch import approx_distinct
    df = spark.range(200_000).select((F.col("id") % 7).alias("k"), (F.col("id") % 150_001).cast("string").alias("v"))
    exact = {r["k"]: r["n"] for r in df.groupBy("k").agg(F.count_distinct("v").alias("n")).collect()}
    for r in df.groupBy("k").agg(approx_distinct(F.col("v")).alias("n")).collect():
        assert abs(r["n"] - exact[r["k"]]) <= 0.05 * exact[r["k"]]
