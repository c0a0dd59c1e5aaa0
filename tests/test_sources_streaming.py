"""CSV landing reads and streaming ingestion on small files the tests write themselves."""

import os
import tempfile

import pytest

from velomart.plans.bronze import bronze_trips, bronze_weather
from velomart.sources.csv import csv_scan, csv_scan_glob, read_landed_trips
from velomart.sources.tables import TRIP_COLUMNS, WEATHER_COLUMNS
from velomart.streaming.ingest import stream_ingest_trips_to, stream_ingest_weather_to

RAW_TRIP_SCHEMA = ", ".join(f"`{c}` string" for c in TRIP_COLUMNS)


def _trip(start, bike, duration="600", name="A St", file="f.csv"):
    return (duration, start, None, "72.0", name, "40.7", "-74.0", "73", "B St", "40.71", "-74.0", bike,
            "Subscriber", "1990", "1", file)


def test_csv_binds_by_header_and_keeps_names(spark):
    root = tempfile.mkdtemp(prefix="velomart-csv-")
    os.makedirs(f"{root}/2019/05")
    with open(f"{root}/2019/05/rides a+b.csv", "w") as fh:
        fh.write('bikeid,starttime,start station name\n7,2019-05-01 10:00:00.0000,"Main St, \\"North\\""\n')
    with open(f"{root}/2019/rides_c.csv", "w") as fh:
        fh.write('"Start_Station Name",bikeid,tip,starttime\nElm,8,1.5,2019-05-02 11:00:00.0000\n')
    with open(f"{root}/2019/header_only.csv", "w") as fh:
        fh.write("bikeid,starttime,start station name\n")
    with open(f"{root}/manifest.json", "w") as fh:
        fh.write("{}")
    with open(f"{root}/2019/short.csv", "w") as fh:
        fh.write("starttime\n2019-05-03 12:00:00.0000\n")
    df = csv_scan_glob(spark, root, ["bikeid", "starttime", "start station name"], file_name="meta_filename")
    rows = sorted((tuple(r) for r in df.collect()), key=lambda row: row[1])
    assert rows == [("7", "2019-05-01 10:00:00.0000", 'Main St, "North"', "rides a+b.csv"),
                    ("8", "2019-05-02 11:00:00.0000", "Elm", "rides_c.csv"),
                    (None, "2019-05-03 12:00:00.0000", None, "short.csv")]
    assert read_landed_trips(spark, root, ["bikeid", "starttime", "start station name"]).count() == 3
    with pytest.raises(Exception):
        csv_scan(spark, f"{root}/2019/rides_c.csv", ["starttime", "bikeid", "start station name"]).collect()


def _landing(spark, names):
    return spark.createDataFrame([(f"landing/trips/{n}", n, "trips", 1, None) for n in names],
                                 "file_path string, file_name string, container string, size_bytes bigint, "
                                 "modified_at timestamp_ntz")


def test_stream_ingest_trips_restart_equals_batch(spark):
    src = tempfile.mkdtemp(prefix="velomart-land-")
    work = tempfile.mkdtemp(prefix="velomart-stream-")
    files = {
        "a.csv": [_trip("2019-05-01 10:00:00.0000", "1", file="a.csv"), _trip("2019-05-01 11:00:00.0000", "2", file="a.csv"),
                  _trip(None, "3", file="a.csv")],
        "b.csv": [_trip("2019-05-01 10:00:00.0000", "1", duration="700", file="b.csv")],
        "c.csv": [_trip("2019-05-02 09:00:00.0000", "4", file="c.csv"), _trip("2019-05-01 11:00:00.0000", "2", name="Z", file="c.csv")],
    }
    landing = _landing(spark, list(files))
    schema = spark.createDataFrame([], RAW_TRIP_SCHEMA).schema
    for i, name in enumerate(sorted(files)):
        spark.createDataFrame(files[name], RAW_TRIP_SCHEMA).coalesce(1).write.parquet(f"{src}/{i:03d}-{name}")
        # Stop and restart after every landed file: the checkpoint must neither skip nor reload files.
        bronze = stream_ingest_trips_to(spark, src, landing, f"{work}/bronze", f"{work}/ckpt",
                                        max_files_per_trigger=1, schema=schema)
    got = sorted(tuple(r) for r in bronze.read().select(*TRIP_COLUMNS).collect())
    raw = spark.createDataFrame([r for rows in files.values() for r in rows], RAW_TRIP_SCHEMA)
    want = sorted(tuple(r) for r in bronze_trips(raw, landing).collect())
    assert got == want and len(got) == 3
    assert spark.read.parquet(bronze.quarantine).count() == 1


def test_stream_ingest_weather_any_batching(spark):
    src = tempfile.mkdtemp(prefix="velomart-wland-")
    work = tempfile.mkdtemp(prefix="velomart-wstream-")
    schema_sql = ", ".join(f"`{c}` string" for c in WEATHER_COLUMNS)

    def row(t, city, temp, fname, rownum, modified):
        return (t, "X", "US", city, "X,US", "40.7", "-74.0", None, "clear sky", "Clear", temp, "50", "1000",
                "3", "90", fname, rownum, modified)
    # The revised delivery lands first here, so the older file must not overwrite it later.
    batches = [[row("2019-01-01 00:00:00", "1", "270", "r2.csv", "1", "2019-02-10 00:00:00.000")],
               [row("2019-01-01 00:00:00", "1", "260", "m.csv", "5", "2019-02-01 00:00:00.000"),
                row("2019-01-01 01:00:00", "2", "261", "m.csv", "6", "2019-02-01 00:00:00.000"),
                row(None, "2", "261", "m.csv", "7", "2019-02-01 00:00:00.000")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema_sql).coalesce(1).write.parquet(f"{src}/{i:03d}")
    bronze = stream_ingest_weather_to(spark, src, f"{work}/b", f"{work}/ckpt", max_files_per_trigger=1,
                                      schema=spark.createDataFrame([], schema_sql).schema)
    got = sorted(tuple(r) for r in bronze.read().select(*WEATHER_COLUMNS).collect())
    raw = spark.createDataFrame([r for b in batches for r in b], schema_sql)
    assert got == sorted(tuple(r) for r in bronze_weather(raw).collect())
    assert {r[10] for r in got} == {"270", "261"}


def test_stream_snapshot_versions_per_batch(spark):
    from datetime import datetime

    from velomart.streaming.jobs import stream_snapshot_to

    src = tempfile.mkdtemp(prefix="velomart-sland-")
    work = tempfile.mkdtemp(prefix="velomart-snap-")
    files = {"a.csv": [_trip("2019-05-01 10:00:00.0000", "1", file="a.csv")],
             "b.csv": [_trip("2019-05-01 10:00:00.0000", "1", duration="700", file="b.csv"),
                       _trip("2019-05-03 10:00:00.0000", "2", file="b.csv")]}
    landing = _landing(spark, list(files))
    schema = spark.createDataFrame([], RAW_TRIP_SCHEMA).schema
    hist_schema = ("scd_key string, " + RAW_TRIP_SCHEMA +
                   ", scd_start_timestamp timestamp_ntz, scd_end_timestamp timestamp_ntz, scd_is_current boolean")
    old = _trip("2019-04-01 08:00:00.0000", "9", file="old.csv")
    history = spark.createDataFrame([("k9", *old, datetime(2019, 4, 2), None, True)], hist_schema)
    for i, name in enumerate(sorted(files)):
        spark.createDataFrame(files[name], RAW_TRIP_SCHEMA).coalesce(1).write.parquet(f"{src}/{i:03d}-{name}")
    run = datetime(2020, 2, 1)
    out = stream_snapshot_to(spark, src, None, landing, history, work, run, schema, max_files_per_trigger=1)
    rows = sorted(out.collect(), key=lambda r: (r["bikeid"], r["scd_start_timestamp"]))
    bike1 = [r for r in rows if r["bikeid"] == "1"]
    # First batch opens bike 1; the corrected delivery in the second batch closes it and opens a new version.
    assert [(r["tripduration"], r["scd_is_current"]) for r in bike1] == [("600", False), ("700", True)]
    assert bike1[0]["scd_end_timestamp"] == bike1[1]["scd_start_timestamp"]
    assert [r["scd_is_current"] for r in rows if r["bikeid"] == "2"] == [True]
    # A key absent from every batch keeps its version untouched.
    assert [(r["scd_key"], r["scd_is_current"]) for r in rows if r["bikeid"] == "9"] == [("k9", True)]


def test_second_checkpoint_over_a_filled_history_and_fact(spark, sf_small):
    from datetime import datetime

    from velomart.plans.gold import build_mart
    from velomart.streaming.jobs import stream_fact_to, stream_snapshot_to

    work = tempfile.mkdtemp(prefix="velomart-second-")
    landing = _landing(spark, ["a.csv", "b.csv"])
    schema = spark.createDataFrame([], RAW_TRIP_SCHEMA).schema
    nothing = spark.createDataFrame([], "scd_key string, " + RAW_TRIP_SCHEMA + ", scd_start_timestamp timestamp_ntz, "
                                    "scd_end_timestamp timestamp_ntz, scd_is_current boolean")
    dim = build_mart(spark, sf_small).dim_weather
    for n, name in enumerate(["a.csv", "b.csv"]):
        trips = [_trip(f"2019-05-0{n + 1} 10:00:00.0000", "1", file=name), _trip("2019-05-05 10:00:00.0000", "2", duration=f"{n + 5}00", file=name)]
        spark.createDataFrame(trips, RAW_TRIP_SCHEMA).coalesce(1).write.parquet(f"{work}/trips-{n}")
        history = stream_snapshot_to(spark, f"{work}/trips-{n}", None, landing, nothing, f"{work}/history", datetime(2020, 2, 1), schema,
                                     checkpoint=f"{work}/history-checkpoint-{n}")
        fact = stream_fact_to(spark, f"{work}/trips-{n}", None, landing, dim, f"{work}/fact", schema, checkpoint=f"{work}/fact-checkpoint-{n}")
    current = history.where("scd_is_current").collect()
    assert {(r.bikeid, r.starttime[:10], r.tripduration) for r in current} == {("1", "2019-05-01", "600"), ("1", "2019-05-02", "600"), ("2", "2019-05-05", "600")}
    assert history.count() == 4 == history.select("scd_key").distinct().count()
    assert {r.dim_date_id_trip: r.trip_count for r in fact.collect()} == {"20190501": 1, "20190502": 1, "20190505": 1}


def test_second_checkpoint_over_a_filled_table_loads_its_files(spark):
    work = tempfile.mkdtemp(prefix="velomart-second-")
    landing = _landing(spark, ["a.csv", "b.csv"])
    weather_schema = ", ".join(f"`{c}` string" for c in WEATHER_COLUMNS)
    for n, name in enumerate(["a.csv", "b.csv"]):
        trips = [_trip(f"2019-05-0{n + 1} 10:00:00.0000", "1", file=name), _trip(None, "3", file=name)]
        spark.createDataFrame(trips, RAW_TRIP_SCHEMA).write.parquet(f"{work}/trips-{n}")
        weather = [{"time_readable": time, "metadata_filename": name} for time in (f"2019-05-0{n + 1} 10:00:00", None)]
        spark.createDataFrame(weather, weather_schema).write.parquet(f"{work}/weather-{n}")
        bronze = stream_ingest_trips_to(spark, f"{work}/trips-{n}", landing, f"{work}/bronze", f"{work}/trips-checkpoint-{n}")
        observed = stream_ingest_weather_to(spark, f"{work}/weather-{n}", f"{work}/observed", f"{work}/weather-checkpoint-{n}")
    assert {r.meta_filename for r in bronze.read().collect()} == {"a.csv", "b.csv"}
    assert {r.metadata_filename for r in observed.read().collect()} == {"a.csv", "b.csv"}
    assert spark.read.parquet(bronze.quarantine).count() == spark.read.parquet(observed.quarantine).count() == 2
