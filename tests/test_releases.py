"""Tables that change all at once: broken releases, partial ones, and the fact that follows corrections."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from velomart.plans import mart, reports
from velomart.plans.corrections import release_fact
from velomart.plans.gold import build_mart
from velomart.plans.publish import publish_star
from velomart.plans.snapshot import write_history
from velomart.session import new_work_dir
from velomart.sources.releases import ReleasedTables
from velomart.sources.tables import TRIP_COLUMNS, history_columns, read_table


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_release_that_breaks_leaves_the_earlier_star(spark, sf_small):
    built, folder = build_mart(spark, sf_small), new_work_dir(spark, "broken-star")
    publish_star(built.dim_date, built.dim_weather, built.fact(), folder)
    before = rows_of(reports.report_trips_by_weather(spark, folder))
    broken = built.fact().withColumn("trip_count", F.raise_error(F.lit("broken off")).cast("long"))
    with pytest.raises(PySparkException):
        publish_star(built.dim_date, built.dim_weather.limit(0), broken, folder)
    assert rows_of(reports.report_trips_by_weather(spark, folder)) == before and len(before) > 3
    publish_star(built.dim_date, built.dim_weather.limit(0), built.fact(), folder)
    assert len(rows_of(reports.report_trips_by_weather(spark, folder))) == 1


def test_partitions_are_replaced_together(spark):
    released = ReleasedTables(spark, new_work_dir(spark, "partial"))
    assert released.latest() is None and released.read_all() == {}
    with pytest.raises(ValueError):
        released.read("t")
    table = lambda *rows: spark.createDataFrame(list(rows), "n int, day string, at timestamp_ntz")
    now = datetime(2019, 1, 1)
    released.release({"t": table((1, "01", now), (2, "02", now), (3, None, now)), "other": table((9, "x", now))}, partition_by={"t": "day"})
    released.release({"t": table((4, "01", now), (5, "04", now))}, partition_by={"t": "day"}, only={"t": ["01", None]})
    assert rows_of(released.read("t")) == rows_of(table((2, "02", now), (4, "01", now), (5, "04", now)))
    assert released.name_tables() == ["t", "other"]
    named = spark.table("t")
    released.release({"t": table()}, partition_by={"t": "day"})
    assert released.read("t").count() == 0 and named.count() == 3 and spark.sql("SELECT n FROM other").first().n == 9


def test_late_and_corrected_trips_reach_the_fact(spark, sf_small):
    history = read_table(spark, sf_small, "trip_history").select(*history_columns(TRIP_COLUMNS))
    dim = build_mart(spark, sf_small).dim_weather
    released = ReleasedTables(spark, new_work_dir(spark, "late"))
    stored = lambda rows: write_history(rows, f"{new_work_dir(spark, 'late-history')}/trips", "starttime", keep_date=True)
    files = lambda: {r.dim_date_id_trip: r.files for r in released.read("fact_trips").withColumn("file", F.input_file_name())
                     .groupBy("dim_date_id_trip").agg(F.sort_array(F.collect_set("file")).alias("files")).collect()}
    release_fact(released, stored(history), dim)
    before = files()
    assert len(before) > 30 and release_fact(released, stored(history), dim) == set() and files() == before

    on = lambda day: F.col("starttime").startswith(day)
    kept = history.where(~(on("2019-01-15") & F.col("scd_is_current")))  # a day loses its trips
    late = history.where(on("2019-02-03")).limit(1).withColumns({"bikeid": F.lit("99999"), "scd_key": F.lit("late"), "scd_is_current": F.lit(True)})
    lost = history.where(on("2017") & F.col("scd_is_current")).limit(1).select("scd_key")  # outside the calendar
    changed = stored(kept.unionByName(late).join(lost, "scd_key", "left_anti").select(*history.columns))
    expected = {"20190115", "20190203"} | ({None} if lost.count() else set())
    assert release_fact(released, changed, dim) == expected
    after = files()
    assert "20190115" not in after and all(after[day] == before[day] for day in after if day not in expected)
    full = build_mart(spark, sf_small, trip_history=changed.drop("scd_event_date")).fact()
    rounded = lambda df: df.select(*[F.round(c, 6) if c == "trip_distance_sum_km" else c for c in mart.FACT_COLUMNS])
    assert rows_of(rounded(released.read("fact_trips"))) == rows_of(rounded(full))
