"""Streaming jobs over the stored tables: ingestion, live history and fact, hourly departures.

Each job reads a stored table as a file stream (the landed rows arrive as
files), checkpoints under the session's checkpoint folder and runs with an
available-now trigger, so it processes everything landed and stops; run on
a schedule or with a processing-time trigger it keeps the tables current.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.scalar import float_text_to_int, text_to_timestamp, to_timestamp_ms
from velomart.operators.dedup import drop_null_keys, latest_per_key
from velomart.operators.scd2 import scd2_apply
from velomart.operators.upsert import upsert
from velomart.plans import mart
from velomart.plans.bronze import trip_files
from velomart.plans.gold import build_mart
from velomart.plans.ingest import BRONZE_DATE, TripBronze
from velomart.plans.snapshot import EVENT_DATE, with_event_date
from velomart.plans.staging import DEFAULT_RUN_TS, TRIP_TIE_BREAK, cast_trips, derive_trips
from velomart.session import new_work_dir
from velomart.sources.releases import ReleasedTables
from velomart.sources.sinks import in_partitions, overwrite_partitions, partition_values, rebalanced, stored_meanwhile, write_table
from velomart.sources.tables import TRIP_COLUMNS, TRIP_KEYS, WEATHER_COLUMNS, history_columns, read_table
from velomart.streaming.ingest import (file_stream, run_batches, stream_ingest_trips_to, stream_ingest_weather_to,
                                       upsert_trip_batch)


def _table_schema(spark: SparkSession, tables_dir: str, name: str):
    return read_table(spark, tables_dir, name).schema


def stream_ingest_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed trip rows into bronze trips, each file once."""
    work = new_work_dir(spark, "stream_trips")
    landing = read_table(spark, tables_dir, "landing_files")
    bronze = stream_ingest_trips_to(spark, f"{tables_dir}/trip_raw.parquet", landing, f"{work}/bronze", f"{work}/_checkpoint",
                                    schema=_table_schema(spark, tables_dir, "trip_raw"))
    return bronze.read().select(*TRIP_COLUMNS)


def stream_ingest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed weather rows into bronze weather by observation time."""
    work = new_work_dir(spark, "stream_weather")
    bronze = stream_ingest_weather_to(spark, f"{tables_dir}/weather_raw.parquet", f"{work}/bronze", f"{work}/_checkpoint",
                                      schema=_table_schema(spark, tables_dir, "weather_raw"))
    return bronze.read().select(*WEATHER_COLUMNS)


def restage_bronze_dates(bronze: TripBronze, dates: DataFrame, landing: DataFrame) -> DataFrame:
    """Typed, deduplicated, enriched trips of the given bronze dates (NULL-safe).

    Bronze holds one row per text key; where two texts type to the same
    (start_time, bike_id), the row from the file later in landing order wins.
    """
    rows = bronze.read(in_partitions(BRONZE_DATE, partition_values(dates, "__date")))
    versioned = rows.withColumn("scd_key", F.col("meta_filename")).withColumn(
        "scd_start_timestamp", F.lit(None).cast("timestamp_ntz"))
    order = trip_files(landing).groupBy("file_name").agg(F.max("file_path").alias("__file_path"))
    typed = cast_trips(versioned).join(order, F.col("scd_key") == F.col("file_name"), "left").drop("file_name")
    best = latest_per_key(typed, ["start_time", "bike_id"], [F.col("__file_path").desc_nulls_last()],
                          tie_break=TRIP_TIE_BREAK)
    return derive_trips(best.drop("__file_path")).drop("scd_key")


def stream_fact_to(spark: SparkSession, source_dir: str, glob: str | None, landing: DataFrame, dim: DataFrame,
                   root: str, schema, checkpoint: str | None = None) -> DataFrame:
    """Keep the trip fact current from a stream of landed trip rows against a static dimension.

    Each micro-batch upserts bronze, re-stages the bronze dates it touched and
    replaces the fact partitions of their date keys.  Dates outside the
    calendar share the NULL key, so touching one re-stages them all.  The
    weather match derives its slot table from `dim` and checks its size
    before broadcasting it.  A new `checkpoint` is a new stream over the tables
    under `root`, and all of its files are loaded.
    """
    bronze = TripBronze(spark, f"{root}/bronze")
    fact_path = f"{root}/fact_trips"
    lo, hi = mart.CALENDAR_START, mart.CALENDAR_END

    def apply(batch: DataFrame, run_id: str) -> None:
        upsert_trip_batch(bronze, batch, landing, run_id)
        touched = batch.select(F.to_date(to_timestamp_ms("starttime")).alias("__date")).distinct()
        outside = F.col("__date").isNull() | ~F.col("__date").between(F.lit(lo), F.lit(hi))
        if not touched.filter(outside).isEmpty():
            every = bronze.deliveries().select(F.col(BRONZE_DATE).alias("__date")).distinct()
            touched = touched.unionByName(every.filter(outside)).distinct()
        trips = mart.trips_for_fact(restage_bronze_dates(bronze, touched, landing), dim)
        overwrite_partitions(mart.fact_trips(trips), fact_path, ["dim_date_id_trip"])

    run_batches(file_stream(spark, source_dir, schema, glob), checkpoint or f"{root}/_checkpoint", apply)
    return mart.read_fact(spark, fact_path)


def stream_fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact kept current as landed trip rows stream in."""
    work = new_work_dir(spark, "stream_fact")
    dim = write_table(build_mart(spark, tables_dir).dim_weather, f"{work}/dim_weather")
    return stream_fact_to(spark, f"{tables_dir}/trip_raw.parquet", None, read_table(spark, tables_dir, "landing_files"),
                          dim, work, _table_schema(spark, tables_dir, "trip_raw"))


def hourly_departures(stream: DataFrame) -> DataFrame:
    """Distinct trips started per hour and start station, repeats of a key counted once.

    Streaming deduplication keeps every key seen in state (a late repeat of a
    key, however late, must still count once); the session's RocksDB state
    store keeps that state on local disk rather than in executor memory.
    """
    valid = stream.filter(text_to_timestamp("starttime").isNotNull() & float_text_to_int("bikeid").isNotNull()
                          & float_text_to_int("start_station_id").isNotNull())
    distinct = valid.dropDuplicates(["starttime", "bikeid"])
    return distinct.groupBy(
        F.date_trunc("hour", text_to_timestamp("starttime")).cast("timestamp_ntz").alias("hour_start"),
        float_text_to_int("start_station_id").alias("start_station_id")).agg(F.count(F.lit(1)).alias("trips"))


def merge_hourly_counts(spark: SparkSession, changed: DataFrame, table: str, run_id: str) -> None:
    """Replace the counts of the changed (hour, station) groups in the day-partitioned result table.

    `changed` holds each changed group's new total, so re-applying a batch
    after a failure gives the same table.  Only the days the batch touched
    are read and rewritten.
    """
    day = "__day"
    attempt = f"{run_id}-{uuid.uuid4().hex[:8]}"
    with stored_meanwhile(changed.withColumn(day, F.to_date("hour_start")), f"{table}__batch-{attempt}") as staged:
        try:
            current = spark.read.schema(staged.schema).parquet(table)
        except AnalysisException:
            rebalanced(staged, [day]).write.partitionBy(day).parquet(table)
            return
        old = current.where(in_partitions(day, partition_values(staged, day)))
        with stored_meanwhile(upsert(old, staged, ["hour_start", "start_station_id"]), f"{table}__merged-{attempt}", [day]) as merged:
            overwrite_partitions(merged, table, [day], arranged=True)


def stream_hourly_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming count of trips per hour and start station over the landed trip rows.

    The aggregation runs in update mode: each micro-batch emits only the
    groups whose count changed, and those are merged into the result table,
    so a batch's cost follows what it touched, not the size of the result.
    """
    work = new_work_dir(spark, "stream_departures")
    stream = file_stream(spark, f"{tables_dir}/trip_raw.parquet", _table_schema(spark, tables_dir, "trip_raw"))
    out_path = f"{work}/hourly_departures"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_hourly_counts(spark, batch, out_path, f"epoch-{epoch_id}")

    q = (hourly_departures(stream).writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", f"{work}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(out_path).select("hour_start", "start_station_id", F.col("trips").cast("long"))


def stream_snapshot_to(spark: SparkSession, source_dir: str, glob: str | None, landing: DataFrame,
                       history: DataFrame, root: str, run_ts: datetime, schema,
                       max_files_per_trigger: int | None = None, checkpoint: str | None = None) -> DataFrame:
    """Apply merge-form SCD2 to the trip history one micro-batch of landed rows at a time.

    Each batch is upserted into bronze, then the bronze rows of the dates that
    it touches are versioned into the history.  Only those dates are read and
    rewritten; keys absent from a batch equal their version and stay as they are.
    The first micro-batch runs at `run_ts`, or right after the newest version if
    that is later, and each further one a second after the last, so versions
    opened by later batches sort after earlier ones.  A new `checkpoint` is a new
    stream over the tables under `root`, and all of its files are loaded.
    """
    bronze, stored = TripBronze(spark, f"{root}/bronze"), ReleasedTables(spark, f"{root}/history")
    if stored.latest() is None:  # a restart goes on with the history it finds
        stored.release({"trips": with_event_date(history.select(*history_columns(TRIP_COLUMNS)), "starttime")}, {"trips": EVENT_DATE}, shuffled=False)
    newest = stored.read("trips").agg(F.max("scd_start_timestamp")).first()[0]
    first_run = run_ts if newest is None else max(run_ts, newest + timedelta(seconds=1))
    run_times = (first_run + timedelta(seconds=n) for n in count())

    def apply(batch: DataFrame, run_id: str) -> None:
        upsert_trip_batch(bronze, batch, landing, run_id)
        event_date = F.to_date(text_to_timestamp("starttime"))
        dates = partition_values(drop_null_keys(batch, TRIP_KEYS)[0].select(event_date.alias(EVENT_DATE)), EVENT_DATE)
        if not dates:
            return
        # The bronze date of a time rounded up may be the next one.
        near = in_partitions(BRONZE_DATE, dates | {day + timedelta(days=1) for day in dates if day})
        source, table = bronze.read(near & in_partitions(event_date, dates)), stored.read("trips")
        new = scd2_apply(table.where(in_partitions(EVENT_DATE, dates)).drop(EVENT_DATE), source, TRIP_KEYS, next(run_times), on_missing="keep",
                         replacement_offset_ms=0)
        stored.release({"trips": with_event_date(new, "starttime")}, {"trips": EVENT_DATE}, {"trips": dates})

    run_batches(file_stream(spark, source_dir, schema, glob, max_files_per_trigger), checkpoint or f"{root}/_checkpoint", apply)
    return stored.read("trips").drop(EVENT_DATE)


def stream_snapshot_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip history kept current by streaming every landed trip file through SCD2."""
    work = new_work_dir(spark, "stream_snapshot")
    return stream_snapshot_to(spark, f"{tables_dir}/trip_raw.parquet", None, read_table(spark, tables_dir, "landing_files"),
                              read_table(spark, tables_dir, "trip_history"), work, DEFAULT_RUN_TS,
                              _table_schema(spark, tables_dir, "trip_raw"))
