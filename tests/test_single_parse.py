"""Reports that read the trail several times parse the feed once."""

import pytest

from trailscope import jobs


@pytest.mark.parametrize("name", ["span_trace", "span_roles", "span_parameters", "span_errors"])
def test_records_are_parsed_before_the_report_reads_them(spark, data_dir, name):
    report = getattr(jobs, name)(spark, data_dir)
    assert "EventRecord" not in report._jdf.queryExecution().optimizedPlan().toString()
