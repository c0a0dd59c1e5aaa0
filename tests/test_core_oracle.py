"""The core mart queries agree with independent SQL statements of their rules."""

import pytest

from compare import assert_same
from velomart.plans import gold, reports, staging
from velomart.plans.analytics import bike_daily_usage
from velomart.plans.oracle_sql import ORACLE_SQL

JOBS = {
    "stage_trips": staging.stage_trips_job,
    "band_trips": gold.band_trips,
    "stage_weather": staging.stage_weather_job,
    "build_dim_weather": gold.build_dim_weather,
    "match_trip_weather": gold.match_trip_weather,
    "load_fact_trips": gold.load_fact_trips,
    "report_kpis": reports.report_kpis,
    "report_trips_by_age": reports.report_trips_by_age,
    "report_trips_by_distance": reports.report_trips_by_distance,
    "report_trips_by_duration": reports.report_trips_by_duration,
    "report_trips_by_period": reports.report_trips_by_period,
    "report_trips_by_weather": reports.report_trips_by_weather,
    "report_trips_trend": reports.report_trips_trend,
    "calendar_drill": reports.calendar_drill,
    "measure_query_slice": reports.measure_query_slice,
    "age_band_by_gender": reports.age_band_by_gender,
    "trips_by_weather_and_period": reports.trips_by_weather_and_period,
    "user_type_share_by_month": reports.user_type_share_by_month,
    "bike_daily_usage": bike_daily_usage,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_mid(spark, sf_mid, name):
    assert_same(JOBS[name](spark, sf_mid), sf_mid, ORACLE_SQL[name])


@pytest.mark.parametrize("name", ["stage_trips", "stage_weather", "match_trip_weather", "load_fact_trips",
                                  "report_trips_by_weather", "calendar_drill"])
def test_matches_sql_odd(spark, odd_dir, name):
    assert_same(JOBS[name](spark, odd_dir), odd_dir, ORACLE_SQL[name])
