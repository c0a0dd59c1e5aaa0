"""A mart that is refreshed night after night, each night continuing from the state the last one saved.

Bronze, trip history, dimensions, fact, cursor and execution log lie under one
folder.  A night loads the files that are new, versions the trips between the
cursor and the run time, computes the fact of the days that this changed and
moves the cursor last, so a night that broke off can simply be run again.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velomart.functions.scalar import text_to_timestamp
from velomart.operators.audit import ExecutionLog, observed_counts
from velomart.operators.scd2 import CHANGES, TimeWindow
from velomart.operators.joins import materialize
from velomart.plans import mart
from velomart.plans.corrections import FACT, release_fact
from velomart.plans.ingest import TripBronze
from velomart.plans.snapshot import EVENT_DATE, weather_history_initial_of, window_days, windowed_versions, with_event_date
from velomart.plans.staging import stage_weather
from velomart.sources.releases import ReleasedTables
from velomart.sources.sinks import append_rows
from velomart.sources.tables import TRIP_COLUMNS, TRIP_KEYS, history_columns


class NightlyMart:
    """The stored state of one mart under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.bronze = TripBronze(spark, f"{self.root}/bronze")
        self.history, self.cursors = ReleasedTables(spark, f"{self.root}/history"), f"{self.root}/cursors"
        self.gold = ReleasedTables(spark, f"{self.root}/gold")

    def start(self, history: DataFrame, cursor: datetime) -> None:
        """Begin with an existing trip history and the start time up to which it is complete."""
        self.history.release({"trips": with_event_date(history.select(*history_columns(TRIP_COLUMNS)), "starttime")}, {"trips": EVENT_DATE}, shuffled=False)
        self.save_cursor(datetime.min.replace(year=1900), cursor)

    def save_cursor(self, run_ts: datetime, cursor: datetime) -> None:
        append_rows(self.spark.createDataFrame([(run_ts, cursor)], "run_ts timestamp_ntz, cursor timestamp_ntz"), self.cursors)

    def cursor(self) -> datetime:
        """The cursor that the latest finished night left."""
        return self.spark.read.parquet(self.cursors).agg(F.max_by("cursor", "run_ts")).first()[0]

    def refresh(self, trip_raw: DataFrame, landing: DataFrame, weather_raw: DataFrame, weather_window: TimeWindow | None,
                run_ts: datetime) -> DataFrame:
        """Run one night over the landed files; returns the trip fact.

        The new cursor is the greatest start time in the history that is not
        after `run_ts`, so a clock error in the data cannot carry it away.
        """
        log = ExecutionLog(self.spark, f"{self.root}/execution_log", f"nightly-{run_ts:%Y%m%d}", "nightly_mart")
        with log.step("INGEST_TRIPS") as context:
            context["loaded"] = self.bronze.ingest_new_files(trip_raw, landing)
        with log.step("SNAPSHOT_TRIPS") as context:
            cursor = self.cursor()
            window = TimeWindow("starttime", cursor, (run_ts - cursor) / timedelta(days=1))
            bronze, changes = self.bronze.read(window_days(window)), Observation()
            versions, dates = windowed_versions(self.history.read("trips"), bronze, TRIP_KEYS, window, run_ts, changes=changes)
            self.history.release({"trips": versions}, {"trips": EVENT_DATE}, {"trips": dates})
            history = self.history.read("trips")
            context.update(observed_counts(changes, CHANGES), cursor=cursor)
        with log.step("PUBLISH_GOLD") as context:
            dim_weather = materialize(mart.dim_weather(stage_weather(weather_history_initial_of(weather_raw, weather_window, run_ts))))
            days = release_fact(self.gold, history, dim_weather, {"dim_date": mart.dim_date(self.spark), "dim_weather": dim_weather})
            context["days_computed"] = len(days)
        start = text_to_timestamp("starttime")
        newest = history.where(start <= F.lit(run_ts).cast("timestamp_ntz")).agg(F.max(start)).first()[0]
        self.save_cursor(run_ts, newest or cursor)
        return self.gold.read(FACT).select(*mart.FACT_COLUMNS)
