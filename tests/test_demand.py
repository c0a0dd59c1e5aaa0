"""Bikes and docks that stations need, and the hourly table for demand models."""

from datetime import date, datetime

import pytest

from compare import assert_same
from velomart.plans import demand
from velomart.plans.oracle_sql import ORACLE_SQL
from velomart.sources.tables import TRIP_COLUMNS


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", ["station_dock_need", "hourly_demand_table"])
def test_matches_sql(spark, request, name, where):
    tables = request.getfixturevalue(where)
    assert_same(getattr(demand, name)(spark, tables), tables, ORACLE_SQL[name])


def test_moves_at_one_instant_count_together(spark):
    trip = lambda start, begin, end, stop: {"start_station_id": start, "starttime": begin and f"2019-05-01 {begin}", "end_station_id": end, "stoptime": stop and f"2019-05-0{stop}"}
    trips = [trip("1.0", "08:00:00", "2", "1 08:30:00"), trip("2", "08:30:00", "1", "1 09:00:00"), trip("1", "09:00:00", "1", "2 00:10:00"),
             trip("1", "10:00:00", None, "1 11:00:00"), trip("x", "10:00:00", "2", None)]
    rows = demand.dock_need(spark.createDataFrame(trips, ", ".join(f"{c} string" for c in TRIP_COLUMNS))).collect()
    assert {(r.station_id, r.date): tuple(r)[2:] for r in rows} == {
        (1, date(2019, 5, 1)): (3, 1, 2, 0), (2, date(2019, 5, 1)): (1, 1, 0, 0), (1, date(2019, 5, 2)): (0, 1, 0, 1)}


def test_hours_without_observations_take_what_is_near(spark):
    trips = spark.createDataFrame([("2019-01-01 01:59:59.9999",), ("2018-12-31 23:59:59",), ("bad",)], "starttime string")
    seen = spark.createDataFrame([(datetime(2019, 1, 1, 1, 30), 10.0, None), (datetime(2019, 1, 1, 3, 30), 14.0, "Rain"), (datetime(2019, 1, 1, 4), 0.0, "Snow")],
                                 "at timestamp_ntz, celsius double, weather_main string")
    rows = demand.hourly_demand(trips, seen).orderBy("hour_start").collect()
    assert len(rows) == 8760 and [tuple(r)[1:] for r in rows[:6]] == [
        (0, 10.0, None, False), (1, 10.0, None, False), (0, 11.0, None, False), (0, 13.0, None, False), (0, 0.0, "Snow", True), (0, 0.0, "Snow", False)]
    assert {tuple(r)[1:] for r in demand.hourly_demand(trips.limit(0), seen.limit(0)).collect()} == {(0, None, None, False)}
