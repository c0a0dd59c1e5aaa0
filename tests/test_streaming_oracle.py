"""Streaming jobs over the stored tables agree with independent SQL statements of their final result."""

import pytest

from compare import assert_same
from velomart.plans.oracle_sql import ORACLE_SQL
from velomart.streaming import jobs

JOBS = {
    "stream_fact_trips": jobs.stream_fact_trips,
    "stream_snapshot_trips": jobs.stream_snapshot_trips,
    "stream_hourly_departures": jobs.stream_hourly_departures,
    "stream_ingest_trips": jobs.stream_ingest_trips,
    "stream_ingest_weather": jobs.stream_ingest_weather,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, sf_mid, name):
    assert_same(JOBS[name](spark, sf_mid), sf_mid, ORACLE_SQL[name])
