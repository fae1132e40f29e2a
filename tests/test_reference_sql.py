"""Every report with reference SQL equals it, over the sample and the odd copy."""

import pytest

from tests.compare import diff, duckdb_connection
from trailscope import jobs
from trailscope.sql import oracle_queries

# Queries whose reference SQL covers a stream run (tested with the stream jobs).
STREAMED = {"ingest_stream", "stream_daily_pulse", "stream_denied_by_ip"}
CASES = sorted(set(oracle_queries()) - STREAMED)


@pytest.fixture(scope="module")
def connections(data_dir, odd_dir):
    return {d: duckdb_connection(d) for d in (data_dir, odd_dir)}


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_dir, odd_dir, connections, name):
    sql = oracle_queries()[name]
    for folder in (data_dir, odd_dir):
        result = getattr(jobs, name)(spark, folder)
        problem = diff(result, connections[folder], sql)
        assert problem is None, f"{name} over {folder}: {problem}"
