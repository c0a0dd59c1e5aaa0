"""Published star, exported points, repaired history and bike moves."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from velomart.plans import analytics, publish, reports, snapshot, staging
from velomart.plans.gold import build_mart
from velomart.plans.oracle_sql import ORACLE_SQL
from velomart.session import new_work_dir
from velomart.sources.sinks import replace_partitions, write_table
from velomart.sources.tables import TRIP_KEYS

JOBS = {
    "publish_gold_tables": publish.publish_gold_tables,
    "export_trip_points": staging.export_trip_points,
    "repair_trip_history": snapshot.repair_trip_history,
    "station_bike_moves": analytics.station_bike_moves,
}


@pytest.mark.parametrize("where", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, request, name, where):
    tables = request.getfixturevalue(where)
    assert_same(JOBS[name](spark, tables), tables, ORACLE_SQL[name])


def test_a_repaired_history_has_no_conflicts_and_stays_as_it_is(spark, odd_dir):
    once = snapshot.repair_trip_history(spark, odd_dir)
    again = snapshot.repair_current_versions(once, TRIP_KEYS)
    assert snapshot.current_conflicts(once, TRIP_KEYS).isEmpty()
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()


def test_emptied_partitions_leave_the_files_of_others_alone(spark):
    path = f"{new_work_dir(spark, 'partitions')}/table"
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "n int, day string")
    write_table(rows, path, partition_by=["day"])
    files = lambda: {r.day: r.file for r in spark.read.schema(rows.schema).parquet(path).select("day", F.input_file_name().alias("file")).collect()}
    before = files()
    fresh = write_table(spark.createDataFrame([(5, "a")], rows.schema), f"{path}-new")
    replace_partitions(fresh, path, "day", {"a", "b", None})
    assert {(r.n, r.day) for r in spark.read.schema(rows.schema).parquet(path).collect()} == {(5, "a"), (3, "c")}
    assert files()["c"] == before["c"]


@pytest.mark.parametrize("report", [reports.report_trips_by_weather, reports.report_trips_trend, reports.report_kpis])
def test_reports_read_a_published_star(spark, sf_small, report):
    built, folder = build_mart(spark, sf_small), new_work_dir(spark, "published")
    publish.publish_star(built.dim_date, built.dim_weather, built.fact(), folder)
    assert_same(report(spark, folder), sf_small, ORACLE_SQL[report.__name__])
