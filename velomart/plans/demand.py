"""What a day asks of the stations and of the whole fleet: bikes and docks at midnight, trips by hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.functions import scalar as fx
from velomart.operators.dedup import latest_per_key
from velomart.plans.bronze import load_bronze_trips, weather_winner_order
from velomart.session import new_work_dir
from velomart.sources.sinks import write_table
from velomart.sources.tables import read_table

#: Whole-degree cell in which most stations lie.
CITY_CELL = (41, -74)
DEMAND_YEAR = 2019


def dock_need(trips: DataFrame) -> DataFrame:
    """Per station and day its departures and arrivals, and the bikes and free docks it needs at midnight.

    A station runs through the day's departures and arrivals in order of time;
    those at one instant count together, so they are added up first.  What its
    balance falls below zero must stand there as bikes, what it rises above zero
    must be free as docks.  A departure or arrival without a readable time or
    station is left out, its other half still counts.
    """
    def moves(end: str, time: str, departures: int) -> DataFrame:
        return trips.select(fx.float_text_to_int(f"{end}_station_id").alias("station_id"), fx.text_to_timestamp(time).alias("at"),
                            F.lit(departures).alias("departed"), F.lit(1 - departures).alias("arrived"))

    instants = (moves("start", "starttime", 1).unionByName(moves("end", "stoptime", 0)).dropna(subset=["station_id", "at"])
                .groupBy("station_id", "at").agg(F.sum("departed").alias("departed"), F.sum("arrived").alias("arrived"))
                .withColumn("date", F.to_date("at")))
    so_far = Window.partitionBy("station_id", "date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (instants.withColumn("balance", F.sum(F.col("arrived") - F.col("departed")).over(so_far)).groupBy("station_id", "date")
            .agg(F.sum("departed").alias("departures"), F.sum("arrived").alias("arrivals"),
                 F.greatest(-F.min("balance"), F.lit(0)).alias("bikes_needed"), F.greatest(F.max("balance"), F.lit(0)).alias("docks_needed")))


def station_dock_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dock_need(load_bronze_trips(spark, tables_dir))


def cell_observations(raw_weather: DataFrame, cell: tuple[int, int] = CITY_CELL) -> DataFrame:
    """The cell's observations, one per time, from the file modified last: at, celsius, weather_main."""
    rounded = [fx.geo_cell(fx.text_to_decimal(f"city_{axis}")) for axis in ("latitude", "longitude")]
    rows = raw_weather.where((rounded[0] == cell[0]) & (rounded[1] == cell[1])).withColumns({
        "at": fx.text_to_timestamp("time_readable"), "celsius": F.col("temperature").try_cast("double") - 273.15})
    return latest_per_key(rows.dropna(subset=["at", "celsius"]), ["at"], weather_winner_order()).select("at", "celsius", "weather_main")


def hourly_demand(trips: DataFrame, observations: DataFrame, year: int = DEMAND_YEAR) -> DataFrame:
    """One row per hour of a year: trips started, temperature and weather at its beginning, and whether that was observed.

    The temperature lies on the line between the observations around the hour's
    beginning, the weather is that of the last one; before the first and after
    the last observation the nearest one counts.
    """
    first, hours = datetime(year, 1, 1), (datetime(year + 1, 1, 1) - datetime(year, 1, 1)) // timedelta(hours=1)
    calendar = trips.sparkSession.range(hours).select(
        F.timestamp_add("HOUR", F.col("id").cast("int"), F.lit(first).cast("timestamp_ntz")).cast("timestamp_ntz").alias("at"))
    started = (trips.select(F.date_trunc("hour", fx.text_to_timestamp("starttime")).cast("timestamp_ntz").alias("at"))
               .where(F.year("at") == year).groupBy("at").agg(F.count(F.lit(1)).alias("trips")))
    # Hours and one cell's observations in one line: as many rows as a year has hours and reports, whatever the number of trips.
    line = calendar.join(started, "at", "left").select("at", F.coalesce("trips", F.lit(0)).alias("trips"), F.lit(None).alias("seen")).union(
        observations.select("at", F.lit(None), F.struct("at", "celsius", "weather_main")))
    in_time = Window.orderBy("at")
    around = line.withColumns({
        "before": F.last("seen", ignorenulls=True).over(in_time.rangeBetween(Window.unboundedPreceding, 0)),
        "after": F.first("seen", ignorenulls=True).over(in_time.rangeBetween(0, Window.unboundedFollowing))}).where("trips is not null")
    seconds = lambda start, end: F.timestamp_diff("SECOND", start, end)
    passed = seconds(F.col("before.at"), F.col("at")) / F.nullif(seconds(F.col("before.at"), F.col("after.at")), F.lit(0))
    between = F.col("before.celsius") + (F.col("after.celsius") - F.col("before.celsius")) * passed
    return around.select(
        F.col("at").alias("hour_start"), "trips", F.coalesce(between, "before.celsius", "after.celsius").alias("temperature_celsius"),
        F.when(F.col("before").isNotNull(), F.col("before.weather_main")).otherwise(F.col("after.weather_main")).alias("weather_main"),
        F.coalesce(F.col("before.at") == F.col("at"), F.lit(False)).alias("observed"))


def hourly_demand_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table that demand models learn from, written."""
    demand = hourly_demand(load_bronze_trips(spark, tables_dir), cell_observations(read_table(spark, tables_dir, "weather_raw")))
    return write_table(demand, f"{new_work_dir(spark, 'demand')}/hourly_demand")
