"""Gold loads over a folder of stored tables: weather dimension, match, bands and trip fact.

Each job reads the trip history and the landed weather, derives the staged
inputs with Spark, and builds its gold output.  Jobs that load a table write
it under the session's checkpoint folder (shared storage on a cluster) and
then move the entity's watermark, data first and watermark last, so a rerun
after a crash repairs the load.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators import watermarks as wm
from velomart.plans import mart
from velomart.plans.staging import (DEFAULT_RUN_TS, stage_trips, stage_weather, staged_trips,
                                    weather_history_initial)
from velomart.session import new_work_dir
from velomart.sources.sinks import write_table
from velomart.sources.tables import read_table


@dataclass
class Mart:
    """Lazily built mart frames of one set of stored tables."""
    staged: DataFrame
    weather_history: DataFrame
    dim_weather: DataFrame
    dim_date: DataFrame

    def trips(self) -> DataFrame:
        """Staged trips, banded and matched to weather."""
        return mart.trips_for_fact(self.staged, self.dim_weather)

    def fact(self) -> DataFrame:
        return mart.fact_trips(self.trips())


def build_mart(spark: SparkSession, tables_dir: str, weather_raw: DataFrame | None = None,
               trip_history: DataFrame | None = None) -> Mart:
    raw = read_table(spark, tables_dir, "weather_raw") if weather_raw is None else weather_raw
    hist = weather_history_initial(spark, tables_dir, raw=raw)
    staged = staged_trips(spark, tables_dir) if trip_history is None else stage_trips(trip_history)
    return Mart(staged=staged, weather_history=hist,
                dim_weather=mart.dim_weather(stage_weather(hist)), dim_date=mart.dim_date(spark))


def weather_watermark_values(history: DataFrame) -> DataFrame:
    """The dim_weather high-water mark: greatest observation time over all history versions."""
    return history.agg(F.max(F.col("time_readable").try_cast("timestamp_ntz")).alias("new_timestamp")).select(
        F.lit("dim_weather").alias("entity_name"), "new_timestamp")


def fact_watermark_values(fact: DataFrame) -> DataFrame:
    return fact.agg(F.max("max_start_time").alias("new_timestamp")).select(
        F.lit("fact_trips").alias("entity_name"), "new_timestamp")


def load_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed calendar, 2018-01-01 to 2020-01-31."""
    return mart.dim_date(spark)


def build_dim_weather(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """First load of the weather dimension, written, then its watermark moved."""
    m = build_mart(spark, tables_dir)
    work = new_work_dir(spark, "dim_weather")
    dim = write_table(m.dim_weather, f"{work}/dim_weather")
    marks = read_table(spark, tables_dir, "extract_marks")
    write_table(wm.commit_watermarks(marks, weather_watermark_values(m.weather_history), run_ts),
                f"{work}/extract_marks")
    return dim.select(*mart.BUILD_DIM_WEATHER_OUTPUT)


def match_trip_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = build_mart(spark, tables_dir)
    return mart.match_weather(m.staged, m.dim_weather).select(*mart.MATCH_OUTPUT)


def band_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart.band_trips(staged_trips(spark, tables_dir)).select(*mart.BAND_OUTPUT)


def fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact over the stored tables (not written)."""
    return build_mart(spark, tables_dir).fact()


def load_fact_trips(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build the fact, write it partitioned by date key, then move the fact watermark."""
    fact = fact_table(spark, tables_dir)
    work = new_work_dir(spark, "fact_trips")
    written = write_table(fact, f"{work}/fact_trips", partition_by=["dim_date_id_trip"])
    marks = read_table(spark, tables_dir, "extract_marks")
    write_table(wm.commit_watermarks(marks, fact_watermark_values(written), run_ts), f"{work}/extract_marks")
    return written.select(*mart.FACT_COLUMNS)
