"""Loads write what they bring, once: rows of earlier loads stay in place, and rows are dealt out by key only once."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from velomart.operators.scd2 import compare_with_current, scd2_apply
from velomart.plans.bronze import START_HOUR, bronze_trips
from velomart.plans.nightly import NightlyMart
from velomart.plans.snapshot import merged_trip_history
from velomart.plans.staging import stage_trips
from velomart.session import new_work_dir
from velomart.sources.tables import TRIP_COLUMNS, TRIP_KEYS
from velomart.streaming.jobs import stream_snapshot_to
from velomart.streaming.landing import follow_folder

TRIPS = ", ".join(f"{c} string" for c in TRIP_COLUMNS)
HISTORY = f"scd_key string, {TRIPS}, scd_start_timestamp timestamp_ntz, scd_end_timestamp timestamp_ntz, scd_is_current boolean"


def trip(spark, file, bike, duration):
    return spark.createDataFrame([{"starttime": "2019-05-01 10:00:00", "bikeid": bike, "tripduration": duration, "meta_filename": file}], TRIPS)


def listing(spark, *names):
    return spark.createDataFrame([(f"in/{n}", n, "trips") for n in names], "file_path string, file_name string, container string")


def written(folder):
    return {(str(f), f.stat().st_mtime_ns) for f in Path(folder.replace("file:", "")).rglob("part-*.parquet")}


def test_files_that_follow_leave_the_rows_of_the_same_day_in_place(spark, tmp_path):
    root, before = new_work_dir(spark, "follow-once"), set()
    for n in "ab":
        (tmp_path / f"{n}.csv").write_text(f"bikeid,starttime,usertype\n7,2019-05-01 10:00:00,{n}\n")
        bronze = follow_folder(spark, str(tmp_path), f"{root}/bronze", f"{root}/checkpoint")
        assert before <= written(bronze.table)
        before = written(bronze.table)
    assert [r.usertype for r in bronze.read().collect()] == ["b"]


def test_a_streamed_history_stays_readable_while_the_next_batch_is_written(spark):
    work, seen = new_work_dir(spark, "stream-once"), []
    for n in "ab":
        trip(spark, f"{n}.csv", "7", n).write.parquet(f"{work}/landed-{n}")
        seen.append(stream_snapshot_to(spark, f"{work}/landed-{n}", None, listing(spark, "a.csv", "b.csv"), spark.createDataFrame([], HISTORY),
                                       f"{work}/run", datetime(2020, 2, 1), trip(spark, "", "", "").schema, checkpoint=f"{work}/checkpoint-{n}"))
    assert [sorted(r.tripduration for r in history.collect()) for history in seen] == [["a"], ["a", "b"]]


def test_a_nightly_history_stays_readable_after_the_next_night(spark, sf_small):
    from velomart.sources.tables import read_table
    nightly = NightlyMart(spark, new_work_dir(spark, "night-once"))
    raw, landing, weather, history = (read_table(spark, sf_small, n) for n in ("trip_raw", "landing_files", "weather_raw", "trip_history"))
    nightly.start(history, datetime(2019, 4, 20))
    earlier = nightly.history.read("trips")
    assert earlier.count() == history.count()
    nightly.refresh(raw, landing, weather, None, datetime(2019, 7, 1))
    assert earlier.count() == history.count() < nightly.history.read("trips").count()


def test_versions_and_source_are_each_dealt_out_once(spark):
    source = trip(spark, "a.csv", "7", "1")
    history = source.select(F.lit("k").alias("scd_key"), "*")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = compare_with_current(history, source, TRIP_KEYS, TRIP_COLUMNS)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2


def test_merged_trips_are_staged_where_they_lie(spark, tmp_path):
    run, old = datetime(2020, 2, 1), datetime(2019, 6, 1)
    # Made-up trips: (start, bike, duration), among them one bike written in two ways, unreadable values and missing keys.
    held = [("2019-05-01 10:00:00", "1", "5"), ("2019-05-01 10:00:00", "2", "5"), ("2019-05-01 10:59:59.9999", "3", "5"), ("2019-05-01 11:00:00", "3", "5"),
            ("soon", "4", "5"), ("soon", "x", "5"), (None, "6", "5"), ("2019-05-01 10:00:00", None, "5"), ("2019-05-02 09:00:00", "7", "5")]
    landed = [("2019-05-01 10:00:00", "1", "5"), ("2019-05-01 10:00:00", "2", "6"), ("2019-05-01 10:00:00", "2.0", "7"), ("soon", "4", "8"), ("soon", "x", "5"),
              ("soon", "y", "5"), (None, "6", "9"), ("2019-05-03 08:00:00", "8", "5")]

    def trips(rows, file):
        return [{"starttime": start, "bikeid": bike, "tripduration": duration, "meta_filename": file} for start, bike, duration in rows]

    versions = [row | {"scd_key": f"k{n}", "scd_start_timestamp": old, "scd_is_current": True} for n, row in enumerate(trips(held, "a.csv"))]
    closed = versions[0] | {"scd_key": "k", "tripduration": "4", "scd_end_timestamp": old, "scd_is_current": False}
    again = trips([("2019-05-03 08:00:00", "8", "6")], "b.csv")
    tables = {"trip_history": spark.createDataFrame([*versions, closed], HISTORY), "landing_files": listing(spark, "a.csv", "b.csv"),
              "trip_raw": spark.createDataFrame(trips(landed, "a.csv") + again, TRIPS)}
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")

    joined = scd2_apply(tables["trip_history"], bronze_trips(tables["trip_raw"], tables["landing_files"]), TRIP_KEYS, run,
                        on_missing="keep", replacement_offset_ms=0)
    merged = merged_trip_history(spark, str(tmp_path), run, by_hour=True)
    assert sorted(merged.drop(START_HOUR).collect(), key=str) == sorted(joined.collect(), key=str)
    staged = stage_trips(merged)
    assert sorted(staged.collect(), key=str) == sorted(stage_trips(joined).collect(), key=str)
    plan = stage_trips(merged)._jdf.queryExecution().executedPlan().toString()
    dealt = plan.count("Exchange hashpartitioning(") - plan.count("Exchange hashpartitioning(file_name")
    assert dealt == plan.count(f"Exchange hashpartitioning({START_HOUR}") == 3  # current versions, those without a whole key, landed trips


def test_reloaded_trips_are_computed_once(spark):
    from velomart.plans import mart
    from velomart.plans.incremental import load_fact_incremental
    from velomart.sources.sinks import write_table
    seen = spark.sparkContext.accumulator(0)

    def watch(time):
        seen.add(1)
        return time

    starts = [datetime(2019, 4, 10, 8), datetime(2019, 4, 19, 8), datetime(2019, 4, 20, 8), datetime(2019, 4, 21, 8), datetime(2031, 1, 1), None]
    trips = spark.createDataFrame([(time,) for time in starts], "start_time timestamp_ntz").repartition(2).withColumns(
        {c: F.lit(None).cast("string") for c in mart.FACT_KEYS} | {"trip_distance_meters": F.lit(1.0), "dim_date_id_trip": mart.calendar_key(F.to_date("start_time"))})
    marks = spark.createDataFrame([("fact_trips", None, datetime(2019, 4, 20, 12), "SECOND", datetime(2019, 4, 21))],
                                  "entity_name string, last_extracted_date date, last_extracted_timestamp timestamp_ntz, increment_unit string, last_updated_at timestamp_ntz")
    work = new_work_dir(spark, "reload-once")
    earlier = spark.createDataFrame([(9, "20190410"), (9, "20190419"), (9, "20190420"), (9, None)], "trip_count long, dim_date_id_trip string")
    fact = mart.fact_trips(trips.limit(0)).unionByName(earlier, allowMissingColumns=True)
    write_table(fact, f"{work}/fact", partition_by=["dim_date_id_trip"])
    watched = trips.withColumn("start_time", F.udf(watch, "timestamp_ntz").asNondeterministic()("start_time"))
    loaded, _ = load_fact_incremental(spark, f"{work}/fact", watched, marks, datetime(2020, 2, 1), work,
                                      extra_days=spark.createDataFrame([("20190419",)], "dim_date_id_trip string"))
    assert {r.dim_date_id_trip: r.trip_count for r in loaded.collect()} == {"20190410": 9, "20190419": 1, "20190420": 9, "20190421": 1, None: 2}
    assert seen.value == len(starts)


def test_merged_rows_are_not_stored_beside_the_history(spark):
    from velomart.plans.bucketed import BucketedHistory, merge_landed_trips
    folder = new_work_dir(spark, "buckets-once")
    history = BucketedHistory(spark, folder, TRIP_KEYS, buckets=2)
    history.start(spark.createDataFrame([], HISTORY))
    raw = trip(spark, "a.csv", "7", "1").unionByName(trip(spark, "b.csv", "7", "2")).unionByName(trip(spark, "c.csv", "7", "3"))
    raw = raw.unionByName(trip(spark, "b.csv", "8", "4"))
    landing = listing(spark, "a.csv", "b.csv", "c.csv")
    merged = merge_landed_trips(history, raw, landing, listing(spark, "b.csv"), datetime(2020, 2, 1))
    assert [(r.bikeid, r.tripduration) for r in merged.collect()] == [("8", "4")]  # the file after it holds the valid row of the other bike
    assert merge_landed_trips(history, raw, landing, landing.limit(0), datetime(2020, 2, 2)).count() == 1
    tables = {path.name.split("_")[0] for path in Path(folder.replace("file:", "")).iterdir() if not path.name.startswith(("_", "."))}
    assert tables == {"history"}
