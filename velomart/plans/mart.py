"""Gold mart: calendar, weather dimension, trip-to-weather match and the trip fact.

The match attaches to each trip one observation of its whole-degree cell and
date: the earliest (by minute, then weather key) within +/-31 minutes of the
start, else the earliest of the whole day, else none.

Plan: the weather side is reduced to one row per (cell, date, start hour)
holding the observations that can fall within 31 minutes of a start in that
hour, plus the day's first observation.  The trips then take a single
many-to-one left join on (cell, date, hour) and pick their observation with
array expressions, so there is no fan-out and no per-trip regrouping.  The
slot table grows with cells x days x 24, not with trips; it is broadcast
only after its size is checked, otherwise the join shuffles on the
three keys and adaptive execution splits hot (cell, date, hour) partitions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions import scalar as fx
from velomart.operators.joins import BROADCAST_BYTES, broadcast_if_small, materialize

#: Calendar range deployed for the mart: 2018-01-01 to 2020-01-31 (761 days).
CALENDAR_START = date(2018, 1, 1)
CALENDAR_END = date(2020, 1, 31)
#: Minutes either side of a trip start within which an observation counts as near.
MATCH_MINUTES = 31

FACT_KEYS = ["dim_date_id_trip", "scd_dim_weather_id", "trip_duration_min_range", "period_of_day",
             "trip_distance_range", "user_type", "age_range", "gender"]
FACT_COLUMNS = ["trip_count", "dim_date_id_trip", "max_start_time", "scd_dim_weather_id",
                "trip_duration_min_range", "period_of_day", "trip_distance_range", "trip_distance_sum_km",
                "user_type", "age_range", "gender"]
#: Stored fact schema; reading with it keeps the date-key partition values as text.
FACT_SCHEMA = ("trip_count bigint, dim_date_id_trip string, max_start_time timestamp_ntz, scd_dim_weather_id string, "
               "trip_duration_min_range string, period_of_day string, trip_distance_range string, "
               "trip_distance_sum_km double, user_type string, age_range string, gender string")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """A stored trip fact, its partition column read as text."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


# Calendar --------------------------------------------------------------------------------------

def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per day, both ends included: key yyyyMMdd, month, year, English month name, quarter."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("date")).select(
        F.date_format("date", "yyyyMMdd").alias("dim_date_id"), "date",
        F.month("date").alias("month"), F.year("date").alias("year"),
        F.date_format("date", "MMMM").alias("month_name"), F.quarter("date").alias("quarter"))


def calendar_key(date_col, start: date = CALENDAR_START, end: date = CALENDAR_END):
    """The calendar's key for a date, NULL outside it.

    The calendar is a contiguous day range, so its lookup is an expression
    rather than a join.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.when(d.between(F.lit(start), F.lit(end)), F.date_format(d, "yyyyMMdd"))


# Weather dimension -----------------------------------------------------------------------------

DIM_WEATHER_COLUMNS = [
    "scd_dim_weather_id", "date_readable", "time_readable", "country", "city_name", "weather_main",
    "weather_detail", "temperature_celsius", "humidity", "wind_speed", "city_latitude", "city_lat_bucket",
    "city_longitude", "city_lon_bucket", "city_location", "temperature_kelvin", "pressure", "wind_deg",
    "city_id", "city_findname", "scd_valid_from", "scd_valid_to", "scd_current_flag",
]
BUILD_DIM_WEATHER_OUTPUT = [
    "scd_dim_weather_id", "date_readable", "time_readable", "city_id", "weather_main", "weather_detail",
    "temperature_celsius", "temperature_kelvin", "humidity", "pressure", "wind_speed", "wind_deg",
    "city_lat_bucket", "city_lon_bucket", "scd_valid_from", "scd_valid_to", "scd_current_flag",
]


def dim_weather(staged: DataFrame) -> DataFrame:
    """Dimension rows from staged weather: surrogate key, date, Celsius, cell, validity."""
    return staged.select(
        fx.weather_key("city_id", "time_readable").alias("scd_dim_weather_id"),
        fx.event_date("time_readable").alias("date_readable"),
        "time_readable", "country", "city_name", "weather_main",
        fx.sentence_case("weather_description").alias("weather_detail"),
        fx.kelvin_to_celsius("temperature").alias("temperature_celsius"),
        "humidity", "wind_speed", "city_latitude",
        fx.geo_cell("city_latitude").alias("city_lat_bucket"),
        "city_longitude",
        fx.geo_cell("city_longitude").alias("city_lon_bucket"),
        "city_location",
        F.col("temperature").alias("temperature_kelvin"),
        "pressure", "wind_deg", "city_id", "city_findname",
        F.col("time_readable").alias("scd_valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("scd_valid_to"),
        F.lit("Y").alias("scd_current_flag"),
    )


# Trip to weather match -------------------------------------------------------------------------

def weather_slots(dim: DataFrame, minutes: int = MATCH_MINUTES) -> DataFrame:
    """One row per (cell, date, start hour) of every cell-day with observations.

    `near` lists (minute, key, time) of the day's observations that can lie
    within `minutes` of a start in that hour; `day_first` is the day's
    earliest observation by (minute, key).  Both are bounded by the cell's
    reporting rate, never by trip volume.
    """
    obs = dim.select(
        F.col("city_lat_bucket").alias("lat_b"), F.col("city_lon_bucket").alias("lon_b"),
        F.col("date_readable").alias("d"), F.col("time_readable").alias("t"),
        F.col("scd_dim_weather_id").alias("wid"),
    ).filter(F.col("lat_b").isNotNull() & F.col("lon_b").isNotNull() & F.col("d").isNotNull()
             & F.col("t").isNotNull())
    obs = obs.withColumn("o", F.struct(F.date_trunc("minute", "t").cast("timestamp_ntz").alias("m"),
                                       F.col("wid").alias("id"), F.col("t").alias("t")))
    span = F.expr(f"INTERVAL {minutes} MINUTES")
    day_start = F.col("d").cast("timestamp_ntz")
    day_end = F.date_add("d", 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")
    lo_h = F.hour(F.greatest(F.col("t") - span, day_start))
    hi_h = F.hour(F.least(F.col("t") + span, day_end))
    near = (obs.withColumn("h", F.explode(F.sequence(lo_h, hi_h)))
            .groupBy("lat_b", "lon_b", "d", "h").agg(F.collect_list("o").alias("near")))
    first = obs.groupBy("lat_b", "lon_b", "d").agg(F.min("o").alias("day_first"))
    hours = first.withColumn("h", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return hours.join(near, ["lat_b", "lon_b", "d", "h"], "left")


def match_weather(trips: DataFrame, dim: DataFrame, minutes: int = MATCH_MINUTES,
                  calendar: tuple[date, date] = (CALENDAR_START, CALENDAR_END),
                  broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Staged trips with `dim_date_id_trip`, `scd_dim_weather_id`, `trip_weather_time_diff`
    and the chosen observation time `weather_time` (NULL without a candidate)."""
    slots = broadcast_if_small(materialize(weather_slots(dim, minutes)), broadcast_bytes)
    s = F.col("start_time")
    keyed = trips.withColumns({"__lat_b": F.col("start_lat_bucket"), "__lon_b": F.col("start_lon_bucket"),
                               "__d": F.col("start_date"), "__h": F.hour(s)})
    joined = keyed.join(slots, (keyed["__lat_b"] == slots["lat_b"]) & (keyed["__lon_b"] == slots["lon_b"])
                        & (keyed["__d"] == slots["d"]) & (keyed["__h"] == slots["h"]), "left")
    span = F.expr(f"INTERVAL {minutes} MINUTES")
    lo, hi = s - span, s + span
    in_reach = F.filter("near", lambda o: o["t"].between(lo, hi))
    chosen = F.coalesce(F.array_min(in_reach), F.col("day_first"))
    out = joined.withColumn("__chosen", chosen).withColumns({
        "dim_date_id_trip": calendar_key("start_date", *calendar),
        "scd_dim_weather_id": F.col("__chosen.id"),
        "trip_weather_time_diff": F.timestamp_diff(
            "MINUTE", F.date_trunc("minute", s).cast("timestamp_ntz"), F.col("__chosen.m")).cast("int"),
        "weather_time": F.col("__chosen.t"),
    })
    return out.drop("__lat_b", "__lon_b", "__d", "__h", "lat_b", "lon_b", "d", "h", "near", "day_first", "__chosen")


MATCH_OUTPUT = ["bike_id", "start_time", "dim_date_id_trip", "scd_dim_weather_id", "trip_weather_time_diff"]


# Bands and fact --------------------------------------------------------------------------------

def band_trips(staged: DataFrame) -> DataFrame:
    """Duration, distance and age bands as the fact groups them."""
    return staged.withColumns({
        "trip_duration_min_range": fx.duration_band("trip_duration_min"),
        "trip_distance_range": fx.distance_band("trip_distance_meters"),
        "age_range": fx.age_band("age"),
    })


BAND_OUTPUT = ["bike_id", "start_time", "trip_duration_min_range", "trip_distance_range", "age_range"]


def fact_trips(matched_banded: DataFrame) -> DataFrame:
    """The pre-aggregated fact: trips, latest start and kilometres per 8-key group.

    NULLs group together; partial aggregation runs before the shuffle.
    """
    return matched_banded.groupBy(*FACT_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.max("start_time").alias("max_start_time"),
        (F.sum("trip_distance_meters") / F.lit(1000.0)).alias("trip_distance_sum_km"),
    ).select(*FACT_COLUMNS)


def trips_for_fact(staged: DataFrame, dim: DataFrame, **kw) -> DataFrame:
    """Staged trips banded and matched: the rows the fact aggregates."""
    return match_weather(band_trips(staged), dim, **kw)
