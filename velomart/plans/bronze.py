"""Bronze layer: landed trip and weather rows upserted into one row per key.

Trips are keyed by `(starttime, bikeid)` as exact text; a row from a file
later in landing-path order replaces an earlier one.  Weather is keyed by
`time_readable` alone (two cities reporting at one instant leave one row);
the row from the latest-modified file, then the highest file row number, wins.
Rows with a NULL key part are quarantined rather than loaded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions import scalar as fx
from velomart.operators.dedup import drop_null_keys, latest_per_key
from velomart.sources.tables import TRIP_COLUMNS, TRIP_KEYS, WEATHER_COLUMNS, WEATHER_KEYS, read_table


#: Number of the hour in which a trip starts; see `start_hour`.
START_HOUR = "start_hour"


def start_hour(start_time: Column, bike_id: Column) -> Column:
    """Hours from 1970 to a typed start time; trips without a readable one are told apart by bike.

    The trip key determines it, as text and typed.  Rows dealt out by it need no other
    shuffle to be compared by key, and trips of one hour fall into few groups of the fact.
    """
    return F.coalesce(F.timestamp_diff("HOUR", F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz"), start_time), bike_id)


def with_start_hour(trips: DataFrame) -> DataFrame:
    """Landed or versioned trip rows with their `START_HOUR`."""
    return trips.withColumn(START_HOUR, start_hour(fx.to_timestamp_ms("starttime"), fx.float_text_to_int("bikeid")))


def trip_files(landing: DataFrame) -> DataFrame:
    """Landed trip data files: container 'trips', name ending '.csv' (case-sensitive)."""
    return landing.filter((F.col("container") == "trips") & F.col("file_name").endswith(".csv"))


def weather_files(landing: DataFrame) -> DataFrame:
    return landing.filter(F.col("container") == "weather")


def with_file_order(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each trip row's landing path (its load order); rows of unlisted files are left out.

    The listing has one row per file, so it is small next to the rows; the
    join is left to the planner (broadcast when the listing is small enough).
    """
    order = files.groupBy("file_name").agg(F.max("file_path").alias("__file_path"))
    return raw.join(order, raw["meta_filename"] == order["file_name"], "inner").drop("file_name")


def bronze_trips(raw: DataFrame, landing: DataFrame, by_hour: bool = False) -> DataFrame:
    """Final bronze trips after every landed file was upserted in path order.

    One row per non-NULL `(starttime, bikeid)`, from the file latest in path
    order (a deterministic choice between differing rows of one file); the 16
    text columns unchanged.  `by_hour` deals the rows out by their start hour,
    which is then a further column, and sorts none of them before the shuffle.
    """
    rows = with_file_order(raw.select(*TRIP_COLUMNS), trip_files(landing))
    rows, _ = drop_null_keys(rows, TRIP_KEYS)
    hour = [START_HOUR] if by_hour else []
    if by_hour:
        rows = with_start_hour(rows).repartition(START_HOUR)
    best = latest_per_key(rows, [*hour, *TRIP_KEYS], [F.col("__file_path").desc()], tie_break=TRIP_COLUMNS)
    return best.select(*TRIP_COLUMNS, *hour)


def weather_winner_order():
    """Latest file modification time first, then the highest row number (typed)."""
    return [F.col("metadata_file_last_modified").try_cast("timestamp_ntz").desc_nulls_last(),
            F.col("metadata_file_row_number").try_cast("int").desc_nulls_last()]


def bronze_weather(raw: DataFrame) -> DataFrame:
    """Bronze weather: one row per non-NULL `time_readable`, 18 text columns unchanged."""
    rows, _ = drop_null_keys(raw.select(*WEATHER_COLUMNS), WEATHER_KEYS)
    return latest_per_key(rows, WEATHER_KEYS, weather_winner_order(), tie_break=WEATHER_COLUMNS)


def pending_files(files: DataFrame, raw: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """Trip files still to load: data files with rows and no bronze row naming them.

    Re-aimed from one probe per file to one anti join.  Header-only files
    have no rows and are never pending, so they cannot block later files.
    """
    counts = raw.groupBy("meta_filename").agg(F.count(F.lit(1)).alias("rows_in_file"))
    data = trip_files(files).join(counts, files["file_name"] == counts["meta_filename"], "inner").drop("meta_filename")
    if bronze is not None:
        loaded = bronze.select(F.col("meta_filename").alias("__loaded")).distinct()
        data = data.join(loaded, data["file_name"] == loaded["__loaded"], "left_anti")
    return data.select("file_path", "file_name", F.col("modified_at").cast("timestamp_ntz"), "rows_in_file")


def rows_per_file(bronze: DataFrame) -> DataFrame:
    """Bronze rows each source file contributes after all upserts."""
    return bronze.groupBy("meta_filename").agg(F.count(F.lit(1)).alias("row_count"))


def landing_file_status(landing: DataFrame, raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each landed trip file as loaded, superseded, empty or not data, with row counts."""
    files = landing.filter(F.col("container") == "trips").select("file_path", "file_name")
    landed = raw.groupBy(F.col("meta_filename").alias("__n1")).agg(F.count(F.lit(1)).alias("landed_rows"))
    held = bronze.groupBy(F.col("meta_filename").alias("__n2")).agg(F.count(F.lit(1)).alias("bronze_rows"))
    out = (files.join(landed, files["file_name"] == landed["__n1"], "left")
           .join(held, files["file_name"] == held["__n2"], "left"))
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("long")
    bronze_rows = F.coalesce("bronze_rows", F.lit(0)).cast("long")
    status = (F.when(~F.col("file_name").endswith(".csv"), "not_data")
              .when(landed_rows == 0, "empty")
              .when(bronze_rows > 0, "loaded")
              .otherwise("superseded"))
    return out.select("file_path", "file_name", landed_rows.alias("landed_rows"),
                      bronze_rows.alias("bronze_rows"), status.alias("status"))


def duplicate_trip_versions(raw: DataFrame) -> DataFrame:
    """Trip keys delivered more than once, and how many distinct versions they came in.

    Two-level aggregation: rows collapse to distinct (key, content) first,
    map-side, so a key delivered many times never travels as many rows.
    """
    content = [c for c in TRIP_COLUMNS if c != "meta_filename"]
    rows, _ = drop_null_keys(raw, TRIP_KEYS)
    per_file = rows.groupBy(*content, "meta_filename").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_file.groupBy(*TRIP_KEYS).agg(
        F.sum("n").alias("deliveries"),
        F.count_distinct("meta_filename").alias("files"),
        F.count_distinct(F.struct(*content)).alias("versions"),
    )
    return per_key.filter(F.col("deliveries") >= 2).select(
        *TRIP_KEYS, F.col("deliveries").cast("long"), F.col("files").cast("long"), F.col("versions").cast("long"))


def weather_key_collisions(raw: DataFrame) -> DataFrame:
    """Observation times several differing rows compete for, and the city kept."""
    rows = raw.filter(F.col("time_readable").isNotNull()).select(*WEATHER_COLUMNS)
    stats = rows.groupBy("time_readable").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("city_id").alias("cities"),
        F.count_distinct(F.struct(*WEATHER_COLUMNS)).alias("versions"),
    ).filter((F.col("row_count") >= 2) & (F.col("versions") >= 2))
    kept = bronze_weather(raw).select("time_readable", F.col("city_id").alias("kept_city_id"))
    return stats.join(kept, "time_readable", "left").select(
        "time_readable", F.col("row_count").cast("long"), F.col("cities").cast("long"), "kept_city_id")


# Jobs over a folder of stored tables -------------------------------------------------------------

def load_bronze_trips(spark: SparkSession, tables_dir: str, by_hour: bool = False) -> DataFrame:
    return bronze_trips(read_table(spark, tables_dir, "trip_raw"), read_table(spark, tables_dir, "landing_files"), by_hour)


def load_bronze_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_weather(read_table(spark, tables_dir, "weather_raw"))


def rows_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rows_per_file(load_bronze_trips(spark, tables_dir))


def landing_file_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_file_status(read_table(spark, tables_dir, "landing_files"),
                               read_table(spark, tables_dir, "trip_raw"), load_bronze_trips(spark, tables_dir))


def duplicate_trip_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_trip_versions(read_table(spark, tables_dir, "trip_raw"))


def weather_key_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_key_collisions(read_table(spark, tables_dir, "weather_raw"))
