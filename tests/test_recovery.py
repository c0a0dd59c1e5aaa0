"""Loads that run again: histories keep their versions, and replayed or late files change nothing wrongly."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from velomart.functions.scalar import to_timestamp_ms
from velomart.plans.refresh import snapshot_catchup, snapshot_specs_run
from velomart.plans.bronze import load_bronze_trips
from velomart.session import new_work_dir
from velomart.sources.tables import TRIP_KEYS, read_table


def test_spec_without_window_keeps_closed_versions(spark, sf_small):
    tables, work = new_work_dir(spark, "no-window"), new_work_dir(spark, "no-window-run")
    for name in ("trip_raw", "landing_files", "trip_history", "snapshot_specs"):
        df = read_table(spark, sf_small, name)
        if name == "snapshot_specs":
            df = df.where("source_table_name = 'trip_raw'").withColumn("extract_range_in_days", F.lit(0))
        df.write.parquet(f"{tables}/{name}.parquet")
    _, paths = snapshot_specs_run(spark, tables, work, datetime(2020, 2, 1))
    closed = read_table(spark, tables, "trip_history").where("not scd_is_current").select("scd_key")
    assert closed.count() > 0 and closed.exceptAll(spark.read.parquet(paths["trip_raw"]).select("scd_key")).count() == 0


def test_catchup_from_the_stored_history_reaches_every_trip(spark, sf_small):
    spec = read_table(spark, sf_small, "snapshot_specs").where("source_table_name = 'trip_raw'").first()
    bronze = load_bronze_trips(spark, sf_small).where(F.col("starttime").try_cast("timestamp_ntz") >= F.lit(spec.extract_timestamp_from))
    current = snapshot_catchup(spark, sf_small).where("scd_is_current")
    assert bronze.select(*TRIP_KEYS).join(current, TRIP_KEYS, "left_anti").count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_rounding_does_not_depend_on_the_session_time_zone(spark, zone):
    texts = ["2019-03-10 02:30:00.0004", "2019-05-01 23:59:59.9996", "2019-05-01 10:00:00.1235", "bad", None]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_timestamp_ms("t").cast("string").alias("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.t for r in rows] == ["2019-03-10 02:30:00", "2019-05-02 00:00:00", "2019-05-01 10:00:00.124", None, None]
