"""Silver staging: typed, deduplicated, enriched rows from the current history versions.

Typing is forgiving: unreadable text becomes NULL rather than failing the
run; `quality.quarantine_bad_trips` reports such rows separately.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions import scalar as fx
from velomart.operators.dedup import latest_per_key
from velomart.operators.scd2 import TimeWindow, make_window, scd2_initial
from velomart.plans.bronze import START_HOUR, bronze_weather, start_hour
from velomart.plans.specs import spec_row
from velomart.session import new_work_dir
from velomart.sources.sinks import write_table
from velomart.sources.tables import WEATHER_KEYS, read_table

#: Run time of the nightly refresh the stored tables describe.
DEFAULT_RUN_TS = datetime(2020, 2, 1)

TYPED_TRIP_COLUMNS = [
    "trip_duration_seconds", "start_time", "stop_time", "start_station_id", "start_station_name",
    "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
    "end_station_latitude", "end_station_longitude", "bike_id", "user_type", "birth_year", "gender_code",
]


def cast_trips(df: DataFrame, *carried: Column) -> DataFrame:
    """Types and renames raw trip text, with what else to carry; the end station id comes from its own column."""
    return df.select(
        fx.float_text_to_int("tripduration").alias("trip_duration_seconds"),
        fx.to_timestamp_ms("starttime").alias("start_time"),
        fx.to_timestamp_ms("stoptime").alias("stop_time"),
        fx.float_text_to_int("start_station_id").alias("start_station_id"),
        F.col("start_station_name"),
        fx.text_to_decimal("start_station_latitude").alias("start_station_latitude"),
        fx.text_to_decimal("start_station_longitude").alias("start_station_longitude"),
        fx.float_text_to_int("end_station_id").alias("end_station_id"),
        F.col("end_station_name"),
        fx.text_to_decimal("end_station_latitude").alias("end_station_latitude"),
        fx.text_to_decimal("end_station_longitude").alias("end_station_longitude"),
        fx.float_text_to_int("bikeid").alias("bike_id"),
        F.col("usertype").alias("user_type"),
        fx.float_text_to_int("birth_year").alias("birth_year"),
        fx.float_text_to_int("gender").alias("gender_code"),
        F.col("scd_key"),
        F.col("scd_start_timestamp"),
        *carried,
    )


#: Tie-breakers after the version time: every typed column but the station names, which the
#: mart never reads, so that the scan can prune those wide text columns.
TRIP_TIE_BREAK = ["trip_duration_seconds", "stop_time", "start_station_id", "start_station_latitude",
                  "start_station_longitude", "end_station_id", "end_station_latitude", "end_station_longitude",
                  "user_type", "birth_year", "gender_code", "scd_key"]


def dedup_trips(typed: DataFrame) -> DataFrame:
    """One row per typed (start_time, bike_id), NULL a value, newest version first.

    Trips are dealt out by their start hour, which costs no shuffle where they carry it and lie so already.
    """
    if START_HOUR not in typed.columns:
        typed = typed.withColumn(START_HOUR, start_hour(F.col("start_time"), F.col("bike_id")))
    return latest_per_key(typed.repartition(START_HOUR), [START_HOUR, "start_time", "bike_id"],
                          [F.col("scd_start_timestamp").desc_nulls_last()], tie_break=TRIP_TIE_BREAK).drop(START_HOUR)


def derive_trips(df: DataFrame) -> DataFrame:
    """Date, duration forms, month key, period, distance, cell, age and gender label."""
    return df.withColumns({
        "start_date": fx.event_date("start_time"),
        "trip_duration_min": fx.duration_minutes("trip_duration_seconds"),
        "trip_duration": fx.duration_clock("trip_duration_seconds"),
        "start_time_year_month": fx.year_month("start_time"),
        "period_of_day": fx.period_of_day("start_time"),
        "trip_distance_meters": fx.great_circle_m("start_station_latitude", "start_station_longitude",
                                                  "end_station_latitude", "end_station_longitude"),
        "start_lat_bucket": fx.geo_cell("start_station_latitude"),
        "start_lon_bucket": fx.geo_cell("start_station_longitude"),
        "age": fx.rider_age("start_time", "birth_year"),
        "gender": fx.gender_label("gender_code"),
    })


def stage_trips(history: DataFrame) -> DataFrame:
    """Current trip versions, typed, deduplicated and enriched (all staged columns)."""
    current = history.filter(F.col("scd_is_current"))
    hour = [F.col(START_HOUR)] if START_HOUR in history.columns else []
    return derive_trips(dedup_trips(cast_trips(current, *hour))).drop("scd_key")


STAGED_TRIP_OUTPUT = [
    "bike_id", "start_time", "start_date", "trip_duration_seconds", "trip_duration_min", "trip_duration",
    "start_time_year_month", "period_of_day", "trip_distance_meters", "start_lat_bucket", "start_lon_bucket",
    "age", "gender", "user_type",
]


def cast_weather(df: DataFrame) -> DataFrame:
    """Types weather text; the raw location text is dropped and rebuilt later."""
    return df.select(
        fx.text_to_timestamp("time_readable").alias("time_readable"),
        "city_name", "country",
        fx.float_text_to_int("city_id").alias("city_id"),
        "city_findname",
        fx.text_to_decimal("city_latitude").alias("city_latitude"),
        fx.text_to_decimal("city_longitude").alias("city_longitude"),
        "weather_description", "weather_main",
        F.col("temperature").try_cast("double").alias("temperature"),
        fx.float_text_to_int("humidity").alias("humidity"),
        F.col("pressure").try_cast("double").alias("pressure"),
        F.col("wind_speed").try_cast("double").alias("wind_speed"),
        F.col("wind_deg").try_cast("double").alias("wind_deg"),
        "metadata_filename",
        fx.float_text_to_int("metadata_file_row_number").alias("metadata_file_row_number"),
        fx.text_to_timestamp("metadata_file_last_modified").alias("metadata_file_last_modified"),
    )


def stage_weather(history: DataFrame) -> DataFrame:
    """Current weather versions typed, one per observation time, location rebuilt."""
    typed = cast_weather(history.filter(F.col("scd_is_current")))
    best = latest_per_key(typed, ["time_readable"], [F.col("metadata_file_last_modified").desc_nulls_last(),
                                                     F.col("metadata_file_row_number").desc_nulls_last()])
    return best.withColumn("city_location", fx.wkt_point("city_longitude", "city_latitude"))


STAGED_WEATHER_OUTPUT = [
    "time_readable", "city_id", "city_name", "weather_main", "weather_description", "temperature", "humidity",
    "pressure", "wind_speed", "wind_deg", "city_latitude", "city_longitude", "city_location",
]


# Jobs over a folder of stored tables -------------------------------------------------------------

def weather_window(spark: SparkSession, tables_dir: str) -> TimeWindow | None:
    spec = spec_row(read_table(spark, tables_dir, "snapshot_specs"), "weather_raw")
    return make_window(spec["timestamp_column_name"], spec["extract_timestamp_from"], spec["extract_range_in_days"])


def weather_history_initial(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                            raw: DataFrame | None = None) -> DataFrame:
    """First weather snapshot: bronze weather inside the spec window, all current."""
    raw = read_table(spark, tables_dir, "weather_raw") if raw is None else raw
    return scd2_initial(bronze_weather(raw), WEATHER_KEYS, run_ts, weather_window(spark, tables_dir))


def staged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_trips(read_table(spark, tables_dir, "trip_history"))


def staged_weather(spark: SparkSession, tables_dir: str, raw: DataFrame | None = None) -> DataFrame:
    return stage_weather(weather_history_initial(spark, tables_dir, raw=raw))


def stage_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_trips(spark, tables_dir).select(*STAGED_TRIP_OUTPUT)


def stage_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_weather(spark, tables_dir).select(*STAGED_WEATHER_OUTPUT)


def trip_points(history: DataFrame) -> DataFrame:
    """Each staged trip with its start and end as map points, the coordinates written as stored."""
    points = {f"{end}_location": fx.text_point(f"{end}_station_longitude", f"{end}_station_latitude") for end in ("start", "end")}
    typed = cast_trips(history.filter(F.col("scd_is_current")), *[point.alias(name) for name, point in points.items()])
    return dedup_trips(typed).select("bike_id", "start_time", "stop_time", "start_station_id", "start_location",
                                     "end_station_id", "end_location")


def export_trip_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips' map points, written as a table for mapping tools."""
    return write_table(trip_points(read_table(spark, tables_dir, "trip_history")), f"{new_work_dir(spark, 'export')}/trip_points")
