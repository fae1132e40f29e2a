"""Physical plans: pruned scans, partition pruning, one parse per scan, no Python UDFs or Cartesian products."""

import re
import tempfile

from pyspark.sql import functions as F

from trailscope import jobs
from trailscope.operators import store
from trailscope.sources.feed import trail_events


def plan(df):
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_schema(p):
    return [line for line in p.split("\n") if line.startswith("ReadSchema: ")][0]


def test_report_scan_skips_unused_columns(spark, data_dir):
    schema = read_schema(plan(jobs.service_verbosity(spark, data_dir)))
    assert "Resources" not in schema and "EventRecord" in schema


def test_store_reads_prune_day_partitions(spark, data_dir):
    root = tempfile.mkdtemp(prefix="trailscope-plan-")
    store.load_pages(spark, trail_events(spark, data_dir), root)
    ev = store.stored_events(spark, root)
    day = ev.agg(F.min("event_date")).first()[0]
    p = plan(ev.filter(F.col("event_date") == F.lit(day)).groupBy("event_source").count())
    assert "PartitionFilters: [isnotnull(event_date" in p
    assert "request_parameters" not in read_schema(p)


def test_no_python_udf_or_cartesian(spark, data_dir):
    for name in ("daily_pulse", "request_investigation", "create_then_missing", "config_drift",
                 "health_check_loops", "span_trace", "temporal_context"):
        p = plan(getattr(jobs, name)(spark, data_dir))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name
        assert "CartesianProduct" not in p, name


def _parses_and_scans(df):
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    return optimized.count("from_json("), optimized.count("Relation [")


def _scans_run(df):
    """Scans in the plans as they ran, subqueries included, without those that were reused."""
    df.collect()
    ran = re.findall(r"== Final Plan ==(.*?)== Initial Plan ==", plan(df), re.DOTALL)
    return sum(part.count("Scan parquet") for part in ran)


def test_reports_read_the_feed_as_rarely_as_they_can(spark, data_dir):
    # One pass for all views; one to find a request's bounds, and one for its span.
    assert _scans_run(jobs.view_counts(spark, data_dir)) == 1
    for name in ("span_trace", "span_roles", "span_parameters", "span_errors"):
        assert _scans_run(getattr(jobs, name)(spark, data_dir)) == 2, name


def test_each_scan_parses_the_record_once(spark, data_dir):
    # Filters on columns derived from the record (time, status, flags) must not
    # be rewritten into extra parses of the record.
    for name in ("off_hours_writes", "policy_compliant", "session_trail", "recent_calls_by_client",
                 "create_then_missing", "config_drift"):
        parses, scans = _parses_and_scans(getattr(jobs, name)(spark, data_dir))
        assert parses == scans, name
    quarantine = store.quarantine_rows(store.classify(trail_events(spark, data_dir)))
    assert _parses_and_scans(quarantine) == (1, 1)
