"""Refreshes: snapshots side by side, counts from the load itself, histories merged without a shuffle."""

import threading
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from velomart.operators.audit import RowCounts
from velomart.operators.scd2 import TimeWindow, scd2_apply
from velomart.operators.watermarks import WATERMARK_COLUMNS, step_extract
from velomart.plans import refresh
from velomart.plans.bronze import bronze_trips, load_bronze_trips
from velomart.plans.bucketed import BucketedHistory, merge_landed_trips
from velomart.plans.gold import build_mart
from velomart.plans.mart import FACT_COLUMNS
from velomart.plans.nightly import NightlyMart
from velomart.plans.staging import weather_window
from velomart.session import new_work_dir
from velomart.sources.tables import TRIP_COLUMNS, TRIP_KEYS, history_columns, read_table

RUN = datetime(2020, 2, 1)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_two_snapshots_run_together_and_a_failure_stops_the_rest():
    both, begun = threading.Barrier(2, timeout=20), []

    def work(item):
        begun.append(item["n"])
        if item["n"] < 2:
            both.wait()  # breaks unless two run at once
        if item["n"] == 1:
            raise ValueError("no such table")
        threading.Event().wait(0.3)
        return item

    assert refresh.run_together(lambda item: item, [{"n": n} for n in range(5)], 2) == [{"n": n} for n in range(5)]
    with pytest.raises(ValueError):
        refresh.run_together(work, [{"n": n} for n in range(8)], 2)
    assert len(begun) < 8


def test_a_missing_table_is_logged_and_fails_the_refresh(spark, sf_small):
    tables = new_work_dir(spark, "missing")
    for name in ("snapshot_specs", "landing_files", "weather_raw", "trip_history"):
        read_table(spark, sf_small, name).write.parquet(f"{tables}/{name}.parquet")
    with pytest.raises(Exception, match="trip_raw"):
        refresh.snapshot_all_specs(spark, tables)


def test_counts_come_from_the_load(spark, sf_small):
    work, context = new_work_dir(spark, "counted"), {}
    _, paths = refresh.snapshot_specs_run(spark, sf_small, work, RUN, context=context)
    assert set(context) == set(paths) == {"trip_raw", "weather_raw", "landing_files"}
    assert context["weather_raw"] == {"rows_read": spark.read.parquet(f"{work}/bronze/weather_raw").count(),
                                      "rows_written": spark.read.parquet(paths["weather_raw"]).count()}
    from velomart.plans.snapshot import snapshot_change_metrics
    metrics = snapshot_change_metrics(spark, sf_small).first()
    trips = context["trip_raw"]
    assert (trips["new_keys"], trips["changed_keys"], trips["unchanged_rows"]) == (metrics.new_keys, metrics.changed_keys, metrics.unchanged_rows)
    assert trips["rows_read"] == load_bronze_trips(spark, sf_small).count() and trips["new_keys"] > 0


def test_counting_reads_no_further_columns(spark, sf_small):
    from velomart.plans.incremental import count_fact
    rows = RowCounts()
    fact = count_fact(build_mart(spark, sf_small).trips(), rows)
    assert "start_station_name" not in fact._jdf.queryExecution().executedPlan().toString()
    written = fact.count()
    assert rows.get() == {"rows_read": build_mart(spark, sf_small).staged.count(), "rows_written": written}


def test_nothing_to_count_counts_as_zero(spark):
    from pyspark.sql import Observation

    from velomart.operators.audit import observed_counts
    rows, seen = RowCounts(), Observation()
    left, right = (spark.createDataFrame([("1", "a", n)], "starttime string, bikeid string, x int").where("x > 5").repartition(2) for n in (1, 2))
    pairs = left.join(right.drop("x"), ["starttime", "bikeid"]).observe(seen, F.count(F.lit(1)).alias("pairs"))
    rows.watch("rows", pairs).write.parquet(f"{new_work_dir(spark, 'none')}/none")
    assert observed_counts(seen, ["pairs"]) == {"pairs": 0} and rows.get() == {"rows": 0}


def test_a_bucketed_history_is_not_shuffled(spark, sf_small):
    history = read_table(spark, sf_small, "trip_history").select(*history_columns(TRIP_COLUMNS))
    bronze, folder = load_bronze_trips(spark, sf_small), new_work_dir(spark, "bucketed")
    store = BucketedHistory(spark, folder, TRIP_KEYS, buckets=4)
    store.start(history)
    expected = scd2_apply(history, bronze, TRIP_KEYS, RUN, on_missing="keep", replacement_offset_ms=0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = store.merged(store._store(bronze, "source", deal=True), RUN)
        assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rows_of(store.merge(bronze, RUN)) == rows_of(expected)
    for name in [t.name for t in spark.catalog.listTables() if t.name.startswith("history_")]:
        spark.sql(f"DROP TABLE {name}")  # as in a new session, whose catalog knows none of them
    again = BucketedHistory(spark, folder, TRIP_KEYS, buckets=4)
    assert rows_of(again.merge(bronze, RUN + timedelta(days=1))) == rows_of(expected)


def test_merging_only_new_files_gives_the_whole_history(spark, sf_small):
    history = read_table(spark, sf_small, "trip_history").select(*history_columns(TRIP_COLUMNS)).limit(0)  # each night has something to version
    raw, landing = read_table(spark, sf_small, "trip_raw"), read_table(spark, sf_small, "landing_files")
    early, first_night = F.col("modified_at") < F.lit(datetime(2019, 7, 1)), datetime(2019, 7, 1)
    store = BucketedHistory(spark, new_work_dir(spark, "bucketed"), TRIP_KEYS, buckets=4)
    store.start(history)
    merge_landed_trips(store, raw, landing.where(early), landing.where(early), first_night)
    merged = rows_of(merge_landed_trips(store, raw, landing, landing.where(~early), RUN))
    expected = history
    for files, run in ((landing.where(early), first_night), (landing, RUN)):
        expected = scd2_apply(expected, bronze_trips(raw, files), TRIP_KEYS, run, on_missing="keep", replacement_offset_ms=0)
    assert merged == rows_of(expected)
    assert {first_night, RUN} <= {row.scd_start_timestamp for row in store.read().select("scd_start_timestamp").distinct().collect()}


def test_the_slice_of_a_watermark_step(spark):
    marks = spark.createDataFrame([("daily", date(2019, 5, 1), None, " day", None), ("hourly", None, datetime(2019, 5, 1, 10), "HOUR", None),
                                   ("unset", None, None, "HOUR", None)],
                                  "entity_name string, last_extracted_date date, last_extracted_timestamp timestamp_ntz, increment_unit string, last_updated_at timestamp_ntz")
    times = [datetime(2019, 5, 1), datetime(2019, 5, 1, 0, 0, 1), datetime(2019, 5, 1, 10), datetime(2019, 5, 1, 11), datetime(2019, 5, 1, 11, 0, 1), datetime(2019, 5, 2), datetime(2019, 5, 2, 1)]
    df = spark.createDataFrame([(t,) for t in times] + [(None,)], "at timestamp_ntz")
    taken = lambda entity: sorted(r.at for r in step_extract(df, "at", marks.select(*WATERMARK_COLUMNS), entity).collect())
    assert taken("daily") == times[1:6] and taken("hourly") == [times[3]]
    for entity in ("unset", "unknown"):
        with pytest.raises(ValueError):
            taken(entity)


def test_the_second_night_continues_from_the_first(spark, sf_small):
    raw, landing, weather, history = (read_table(spark, sf_small, name) for name in ("trip_raw", "landing_files", "weather_raw", "trip_history"))
    nightly, cursor = NightlyMart(spark, new_work_dir(spark, "nights")), datetime(2019, 4, 20)
    nightly.start(history, cursor)
    expected = history.select(*history_columns(TRIP_COLUMNS))
    for run in (datetime(2019, 7, 1), RUN):
        seen = landing.where(F.col("modified_at") < F.lit(run)) if run != RUN else landing
        fact = nightly.refresh(raw, seen, weather, weather_window(spark, sf_small), run)
        window = TimeWindow("starttime", cursor, (run - cursor) / timedelta(days=1))
        expected = scd2_apply(expected, bronze_trips(raw, seen), TRIP_KEYS, run, window).checkpoint()
        start = F.col("starttime").try_cast("timestamp_ntz")
        cursor = expected.where(start <= F.lit(run).cast("timestamp_ntz")).agg(F.max(start)).first()[0]
        assert nightly.cursor() == cursor
    rounded = lambda df: df.select(*[F.round(c, 6) if c == "trip_distance_sum_km" else c for c in FACT_COLUMNS])
    assert rows_of(rounded(fact)) == rows_of(rounded(build_mart(spark, sf_small, trip_history=expected).fact()))
    steps = [r.step_status for r in spark.read.parquet(f"{nightly.root}/execution_log").collect()]
    assert sorted(steps) == ["STARTED"] * 6 + ["SUCCESS"] * 6
