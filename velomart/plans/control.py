"""Control jobs over the watermark table: commit, seed, step, freshness and late rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.scalar import text_to_timestamp
from velomart.operators import watermarks as wm
from velomart.plans.gold import build_mart, fact_watermark_values, weather_watermark_values
from velomart.plans.staging import DEFAULT_RUN_TS, staged_trips, weather_history_initial
from velomart.sources.tables import read_table

#: Entities seeded by `initialize_watermarks`.
SEEDED_ENTITIES = ["dim_weather", "fact_trips", "dim_date"]


def commit_watermarks(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """New high-water marks of the weather history and the trip fact, upserted by entity."""
    m = build_mart(spark, tables_dir)
    values = weather_watermark_values(m.weather_history).unionByName(fact_watermark_values(m.fact()))
    return wm.commit_watermarks(read_table(spark, tables_dir, "extract_marks"), values, run_ts)


def initialize_watermarks(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Seed the loaded entities' watermarks where none exists; existing rows stay as they are."""
    return wm.initialize_watermarks(read_table(spark, tables_dir, "extract_marks"), SEEDED_ENTITIES, run_ts)


def step_watermark(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every watermark moved one unit forward, or flagged 'error' when unit and value do not fit."""
    return wm.step_watermarks(read_table(spark, tables_dir, "extract_marks"), run_ts)


def incremental_extract_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips strictly after the fact watermark: what a fact load must still process."""
    mark = wm.watermark_of(read_table(spark, tables_dir, "extract_marks"), "fact_trips")
    return wm.incremental_extract(staged_trips(spark, tables_dir), "start_time", mark).select("bike_id", "start_time")


def freshness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each entity's watermark lags the newest event of its source, in hours."""
    marks = read_table(spark, tables_dir, "extract_marks")
    weather_max = weather_history_initial(spark, tables_dir).agg(
        F.max(text_to_timestamp("time_readable")).alias("source_max")).select(
        F.lit("dim_weather").alias("__e"), "source_max")
    trips_max = staged_trips(spark, tables_dir).agg(F.max("start_time").alias("source_max")).select(
        F.lit("fact_trips").alias("__e"), "source_max")
    sources = weather_max.unionByName(trips_max)
    out = marks.select("entity_name", wm.watermark_expr().alias("watermark")).join(
        sources, F.col("entity_name") == F.col("__e"), "left")
    lag = F.timestamp_diff("MICROSECOND", F.col("watermark"), F.col("source_max")) / F.lit(3_600_000_000.0)
    return out.select("entity_name", "watermark", "source_max", lag.alias("lag_hours"))


def late_trip_rows(spark: SparkSession, tables_dir: str, entity: str = "fact_trips") -> DataFrame:
    """Trip rows landed after the last fact load but not newer than its watermark."""
    marks = read_table(spark, tables_dir, "extract_marks").filter(F.col("entity_name") == entity)
    row = marks.select(wm.watermark_expr().alias("w"), "last_updated_at").limit(1).collect()
    if not row:
        return spark.createDataFrame([], "starttime string, bikeid string, meta_filename string, modified_at timestamp_ntz")
    mark, loaded_at = row[0]["w"] or wm.NO_WATERMARK, row[0]["last_updated_at"]
    raw = read_table(spark, tables_dir, "trip_raw")
    files = read_table(spark, tables_dir, "landing_files").select("file_name", "modified_at")
    j = raw.join(files, raw["meta_filename"] == files["file_name"], "inner")
    ts = text_to_timestamp("starttime")
    return j.filter((F.col("modified_at") > F.lit(loaded_at).cast("timestamp_ntz")) & ts.isNotNull()
                    & (ts <= F.lit(mark).cast("timestamp_ntz"))).select(
        "starttime", "bikeid", "meta_filename", F.col("modified_at").cast("timestamp_ntz"))
