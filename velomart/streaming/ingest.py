"""Streaming ingestion: newly landed files upserted into bronze, each exactly once.

The file source's checkpoint records which files were processed, so a stop
and restart neither skips nor reloads a file.  Every micro-batch is applied
with `foreachBatch` and recorded in the table's load log by its stream and epoch; a
replayed epoch is skipped, and the upsert itself is idempotent, so a replay
changes nothing either way.  A new checkpoint is a new stream: its epochs start
at 0 again, and all of them are loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions.scalar import text_to_timestamp
from velomart.operators.dedup import drop_null_keys, latest_per_key
from velomart.plans.bronze import weather_winner_order
from velomart.plans.ingest import BRONZE_DATE, TripBronze, run_recorded
from velomart.sources.sinks import append_rows, in_partitions, overwrite_partitions, partition_values, stored_meanwhile, write_table
from velomart.sources.tables import WEATHER_COLUMNS, WEATHER_KEYS, table_exists


def file_stream(spark: SparkSession, source_dir: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing anywhere under `source_dir` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def run_batches(stream: DataFrame, checkpoint: str, apply: Callable[[DataFrame, str], None]) -> None:
    """Apply every batch landed so far (available-now trigger), each with a run id of its own.

    The id joins the stream's, which its checkpoint keeps over restarts, and the
    epoch: a replayed batch has the same one, and no batch of another checkpoint.
    """
    stream_id = Future()  # known once the stream has started, which may be after its first batch

    def apply_epoch(batch: DataFrame, epoch_id: int) -> None:
        apply(batch, f"{stream_id.result()}-{epoch_id}")

    q = stream.writeStream.foreachBatch(apply_epoch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    stream_id.set_result(q.id)
    q.awaitTermination()


def upsert_trip_batch(bronze: TripBronze, rows: DataFrame, landing: DataFrame, run_id: str) -> None:
    """Upsert one batch of landed trip rows once; a replayed batch that was finished is skipped."""
    if bronze.has_loaded(run_id):
        return
    bronze.upsert(rows, landing, run_id)
    bronze.log_files(rows.select(F.col("meta_filename").alias("file_path")).distinct(), run_id)


def stream_ingest_trips_to(spark: SparkSession, source_dir: str, landing: DataFrame, bronze_root: str,
                           checkpoint: str, glob: str | None = None, max_files_per_trigger: int | None = None,
                           schema=None) -> TripBronze:
    """Run the trip ingestion stream over everything landed so far (available-now trigger)."""
    bronze = TripBronze(spark, bronze_root)
    schema = schema or spark.read.option("pathGlobFilter", glob or "*").parquet(source_dir).schema
    stream = file_stream(spark, source_dir, schema, glob, max_files_per_trigger)
    run_batches(stream, checkpoint, lambda batch, run_id: upsert_trip_batch(bronze, batch, landing, run_id))
    return bronze


class WeatherBronze:
    """Bronze weather, one row per observation time, partitioned by observation date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.table, self.log, self.quarantine = f"{self.root}/weather", f"{self.root}/_batches", f"{self.root}/_quarantine"

    def read(self) -> DataFrame | None:
        if not table_exists(self.spark, self.table):
            return None
        schema = "{}, {} date".format(", ".join(f"`{c}` string" for c in WEATHER_COLUMNS), BRONZE_DATE)
        return self.spark.read.schema(schema).parquet(self.table)

    def upsert(self, rows: DataFrame, run_id: str) -> None:
        """Rows compete with bronze by modification time, then row number; replays change nothing."""
        spark = self.spark
        if run_recorded(spark, self.log, run_id):
            return
        good, bad = drop_null_keys(rows.select(*WEATHER_COLUMNS), WEATHER_KEYS)
        if not run_recorded(spark, self.quarantine, run_id):
            append_rows(bad.withColumn("run_id", F.lit(run_id)), self.quarantine)
        attempt = f"{run_id}-{uuid.uuid4().hex[:8]}"
        newest = lambda rows: latest_per_key(rows, WEATHER_KEYS, weather_winner_order(), tie_break=WEATHER_COLUMNS)
        with stored_meanwhile(good.withColumn(BRONZE_DATE, F.to_date(text_to_timestamp("time_readable"))), f"{self.root}/_run-{attempt}") as batch:
            current = self.read()
            if current is None:
                write_table(newest(batch), self.table, partition_by=[BRONZE_DATE])
            else:
                old = current.where(in_partitions(BRONZE_DATE, partition_values(batch, BRONZE_DATE)))
                with stored_meanwhile(newest(old.unionByName(batch)), f"{self.root}/_merged-{attempt}", [BRONZE_DATE]) as merged:
                    overwrite_partitions(merged, self.table, [BRONZE_DATE], arranged=True)
        append_rows(spark.createDataFrame([(run_id,)], "run_id string"), self.log)


def stream_ingest_weather_to(spark: SparkSession, source_dir: str, bronze_root: str, checkpoint: str,
                             glob: str | None = None, max_files_per_trigger: int | None = None,
                             schema=None) -> WeatherBronze:
    bronze = WeatherBronze(spark, bronze_root)
    schema = schema or spark.read.option("pathGlobFilter", glob or "*").parquet(source_dir).schema
    stream = file_stream(spark, source_dir, schema, glob, max_files_per_trigger)
    run_batches(stream, checkpoint, bronze.upsert)
    return bronze
