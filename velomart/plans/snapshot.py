"""Silver snapshots: versioning bronze tables into SCD2 history, and reading that history.

A history table is stored partitioned by the event date of its time column
(`scd_event_date`).  A windowed run reads only the partitions its window
covers, applies SCD2 to them and rewrites just those partitions, so history
outside the window is never read or written.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StringType, StructField, StructType, TimestampNTZType

from velomart.functions.scalar import text_to_timestamp
from velomart.operators.scd2 import (TimeWindow, change_counts, classify_changes, compare_with_current, make_window,
                                     rows_valid_at, scd2_apply, scd2_initial)
from velomart.plans.bronze import START_HOUR, bronze_weather, load_bronze_trips, with_start_hour
from velomart.plans.ingest import BRONZE_DATE
from velomart.plans.specs import spec_row
from velomart.plans.staging import DEFAULT_RUN_TS, weather_history_initial
from velomart.session import new_work_dir
from velomart.sources.sinks import partition_values, replace_partitions, stored_meanwhile, write_table
from velomart.sources.tables import TRIP_COLUMNS, TRIP_KEYS, WEATHER_KEYS, history_columns, read_table

EVENT_DATE = "scd_event_date"
#: Instant at which `trips_as_of` reconstructs the history by default.
DEFAULT_AS_OF = datetime(2019, 3, 15)


def with_event_date(history: DataFrame, ts_column: str | None) -> DataFrame:
    d = F.to_date(text_to_timestamp(ts_column)) if ts_column else F.lit(None).cast("date")
    return history.withColumn(EVENT_DATE, d)


def write_history(history: DataFrame, path: str, ts_column: str | None, keep_date: bool = False) -> DataFrame:
    """Store a history table partitioned by event date; returns it read back, with that date if `keep_date`."""
    cols = history.columns
    written = write_table(with_event_date(history, ts_column), path, partition_by=[EVENT_DATE])
    return written if keep_date else written.select(*cols)


def stored_history_schema(source: DataFrame) -> StructType:
    """Schema of a stored history of `source`: SCD2 columns around the source's, then the event date.

    Given explicitly, it also reads a history that is still empty (an empty
    partitioned write leaves no data file to infer a schema from).
    """
    fields = {f.name: f for f in source.schema.fields}
    fields.update({"scd_key": StructField("scd_key", StringType()),
                   "scd_start_timestamp": StructField("scd_start_timestamp", TimestampNTZType()),
                   "scd_end_timestamp": StructField("scd_end_timestamp", TimestampNTZType()),
                   "scd_is_current": StructField("scd_is_current", BooleanType())})
    return StructType([fields[c] for c in history_columns(source.columns)] + [StructField(EVENT_DATE, DateType())])


def window_days(window: TimeWindow) -> Column:
    """Whether a bronze date can hold trips of the window; the date of a time rounded up may be the next one."""
    return F.col(BRONZE_DATE).between(F.lit(window.start.date()), F.lit(window.end.date() + timedelta(days=1)))


def windowed_versions(table: DataFrame, source: DataFrame, keys: list[str], window: TimeWindow, run_ts: datetime,
                      **kw) -> tuple[DataFrame, set]:
    """What the window's partitions of a stored history hold after one SCD2 run, and the dates that they held rows of."""
    covered = table.filter(F.col(EVENT_DATE).between(F.lit(window.start.date()), F.lit(window.end.date())))
    new = with_event_date(scd2_apply(covered.drop(EVENT_DATE), source, keys, run_ts, window, **kw), window.column)
    return new.select(*table.columns), partition_values(covered, EVENT_DATE)


def apply_window_to_table(spark: SparkSession, path: str, source: DataFrame, keys: list[str],
                          window: TimeWindow, run_ts: datetime, **kw) -> DataFrame:
    """One windowed SCD2 run against a stored history, rewriting only the window's partitions.

    The run's new partitions are first written to a folder of this run, so the
    table is never overwritten while being read.  Returns the new history.
    """
    schema = stored_history_schema(source)
    table = spark.read.schema(schema).parquet(path)
    cols = [c for c in table.columns if c != EVENT_DATE]
    new, dates = windowed_versions(table, source, keys, window, run_ts, **kw)
    with stored_meanwhile(new, f"{path.rstrip('/')}__run-{uuid.uuid4().hex[:12]}", [EVENT_DATE]) as staged:
        replace_partitions(staged, path, EVENT_DATE, dates)
    return spark.read.schema(schema).parquet(path).select(*cols)


# Jobs over a folder of stored tables -------------------------------------------------------------

def trip_window(spark: SparkSession, tables_dir: str) -> TimeWindow | None:
    spec = spec_row(read_table(spark, tables_dir, "snapshot_specs"), "trip_raw")
    return make_window(spec["timestamp_column_name"], spec["extract_timestamp_from"], spec["extract_range_in_days"])


def snapshot_trips_initial(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """First snapshot of bronze trips into an empty history, inside the spec window."""
    window = trip_window(spark, tables_dir)
    hist = scd2_initial(load_bronze_trips(spark, tables_dir), TRIP_KEYS, run_ts, window)
    work = new_work_dir(spark, "trip_history")
    return write_history(hist, f"{work}/trip_history", "starttime")


def snapshot_trips_window(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One windowed SCD2 run of bronze trips onto the stored trip history."""
    window = trip_window(spark, tables_dir)
    work = new_work_dir(spark, "trip_history")
    path = f"{work}/trip_history"
    write_history(read_table(spark, tables_dir, "trip_history").select(*history_columns(TRIP_COLUMNS)),
                  path, "starttime")
    return apply_window_to_table(spark, path, load_bronze_trips(spark, tables_dir), TRIP_KEYS, window, run_ts)


def merged_trip_history(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                        only: Column | None = None, by_hour: bool = False) -> DataFrame:
    """Merge-form SCD2 of all bronze trips: no window, absent keys stay current.

    `only` restricts history and bronze alike; as a condition on the key's
    columns it leaves every version of a key in or out.  `by_hour` keeps the start
    hour by which the rows are dealt out, so that staging them needs no other shuffle.
    """
    only = F.lit(True) if only is None else only
    hist = read_table(spark, tables_dir, "trip_history").select(*history_columns(TRIP_COLUMNS))
    merged = scd2_apply(with_start_hour(hist.filter(only)), load_bronze_trips(spark, tables_dir, by_hour=True).filter(only), TRIP_KEYS,
                        run_ts, window=None, on_missing="keep", replacement_offset_ms=0, dealt_by=START_HOUR)
    return merged if by_hour else merged.drop(START_HOUR)


def snapshot_trips_merge(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    work = new_work_dir(spark, "trip_history")
    return write_history(merged_trip_history(spark, tables_dir, run_ts), f"{work}/trip_history", "starttime")


def snapshot_weather_initial(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """First snapshot of bronze weather over the weather spec's window."""
    work = new_work_dir(spark, "weather_history")
    return write_history(weather_history_initial(spark, tables_dir, run_ts), f"{work}/weather_history",
                         "time_readable")


def classify_trip_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip key labelled new, changed, unchanged or missing against the current history."""
    return classify_changes(read_table(spark, tables_dir, "trip_history"), load_bronze_trips(spark, tables_dir),
                            TRIP_KEYS, TRIP_COLUMNS)


METRIC_NAMES = ["source_in_window", "source_outside_window", "history_outside_window", "new_keys",
                "changed_keys", "unchanged_rows", "dropped_rows"]


def change_metrics(history: DataFrame, source: DataFrame, keys: list[str], window: TimeWindow) -> DataFrame:
    """What one windowed run reads, inserts, versions, keeps and drops, as one row of counts."""
    inside, current = window.contains_or_false(), F.col("scd_is_current")
    all_keys = reduce(and_, [F.col(k).isNotNull() for k in keys])
    pairs = compare_with_current(history.filter(inside & current & all_keys).select("scd_key", *source.columns),
                                 source.filter(inside & all_keys), keys, source.columns)
    counts = [
        source.agg(F.count_if(inside).alias("source_in_window"), F.count_if(~inside).alias("source_outside_window")),
        history.agg(F.count_if(~inside).alias("history_outside_window"),
                    F.count_if(inside & current & ~all_keys).alias("dropped_rows")),
        pairs.agg(*change_counts()).withColumnRenamed("absent_rows", "dropped_rows"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
    return rows.agg(*[F.sum(name).alias(name) for name in METRIC_NAMES])


def snapshot_change_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_metrics(read_table(spark, tables_dir, "trip_history"), load_bronze_trips(spark, tables_dir),
                          TRIP_KEYS, trip_window(spark, tables_dir))


def current_conflicts(history: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with more than one current version (a broken SCD2 invariant)."""
    cur = history.filter(F.col("scd_is_current"))
    for k in keys:
        cur = cur.filter(F.col(k).isNotNull())
    return cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("current_versions"),
                                  F.count_distinct("scd_key").alias("distinct_scd_keys")).filter(
        F.col("current_versions") >= 2).select(*keys, F.col("current_versions").cast("long"),
                                               F.col("distinct_scd_keys").cast("long"))


def scd_current_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_conflicts(read_table(spark, tables_dir, "trip_history"), TRIP_KEYS)


def trips_as_of(spark: SparkSession, tables_dir: str, t: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Trip history rows as the history knew them at instant `t`."""
    return rows_valid_at(read_table(spark, tables_dir, "trip_history"), t).select(*history_columns(TRIP_COLUMNS))


def correction_diff(history: DataFrame, keys: list[str], compared: list[str]) -> DataFrame:
    """Per key, each column that changed between consecutive versions, with old and new values.

    Versions are ordered by start, then scd_key.  They are paired in two
    levels so that a key with very many versions never lands in one task:
    `lag` runs within (key, start day), and the first version of each such
    group takes as predecessor the last version of the key's previous day,
    found on a per-(key, day) aggregate (partial aggregation, one row per
    day the key was versioned).  Attaching it joins on the window's own
    partitioning, so the versions shuffle once.
    """
    hist = history
    for k in keys:
        hist = hist.filter(F.col(k).isNotNull())
    values = F.struct(*[F.col(c) for c in compared])
    hist = hist.select(*keys, F.to_date("scd_start_timestamp").alias("__day"), "scd_start_timestamp", "scd_key",
                       values.alias("__v"))
    w = Window.partitionBy(*keys, "__day").orderBy(F.col("scd_start_timestamp").asc(), F.col("scd_key").asc())
    paired = hist.select(*keys, "__day", "scd_start_timestamp", "__v", F.lag("__v").over(w).alias("__prev"),
                         (F.row_number().over(w) == 1).alias("__first"))
    day_last = hist.groupBy(*keys, "__day").agg(F.max(F.struct("scd_start_timestamp", "scd_key", "__v")).alias("__last"))
    by_day = Window.partitionBy(*keys).orderBy("__day")
    prev_day = day_last.select(*keys, "__day", F.lag(F.col("__last")["__v"]).over(by_day).alias("__prev_day"))
    linked = paired.join(prev_day, [*keys, "__day"], "left").withColumn(
        "__prev", F.when(F.col("__first"), F.col("__prev_day")).otherwise(F.col("__prev")))
    changes = F.array(*[F.when(~F.col(f"__v.{c}").eqNullSafe(F.col(f"__prev.{c}")),
                               F.struct(F.lit(c).alias("column_name"), F.col(f"__prev.{c}").alias("old_value"),
                                        F.col(f"__v.{c}").alias("new_value"))) for c in compared])
    out = linked.filter(F.col("__prev").isNotNull()).select(
        *keys, F.col("scd_start_timestamp").alias("changed_at"), F.explode(F.array_compact(changes)).alias("c"))
    return out.select(*keys, "changed_at", "c.column_name", "c.old_value", "c.new_value")


def trip_correction_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    compared = [c for c in TRIP_COLUMNS if c not in TRIP_KEYS]
    return correction_diff(read_table(spark, tables_dir, "trip_history"), TRIP_KEYS, compared)


def weather_history_initial_of(raw_weather: DataFrame, window: TimeWindow | None, run_ts: datetime) -> DataFrame:
    return scd2_initial(bronze_weather(raw_weather), WEATHER_KEYS, run_ts, window)


def apply_weather_revisions(history: DataFrame, raw_weather: DataFrame, window: TimeWindow | None,
                            run_ts: datetime) -> DataFrame:
    """Version the weather history with bronze weather rebuilt from every delivered file."""
    return scd2_apply(history, bronze_weather(raw_weather), WEATHER_KEYS, run_ts, window=window)


def repair_current_versions(history: DataFrame, keys: list[str]) -> DataFrame:
    """The history without double rows and with one current version per key.

    Of a key's current versions the one that started last stays; each earlier
    one is closed at the start of the next.  Rows with a NULL key part and
    closed versions stay as they are, and a second repair changes nothing.
    """
    rows = history.distinct()
    competes = F.coalesce(reduce(and_, [F.col(k).isNotNull() for k in keys], F.col("scd_is_current")), F.lit(False))
    following = F.lead(F.struct("scd_start_timestamp")).over(Window.partitionBy(*keys).orderBy("scd_start_timestamp", "scd_key"))
    ranked = rows.filter(competes).withColumn("__next", following)
    closed = F.col("__next").isNotNull()
    repaired = ranked.withColumns({
        "scd_end_timestamp": F.when(closed, F.col("__next.scd_start_timestamp")).otherwise(F.col("scd_end_timestamp")),
        "scd_is_current": ~closed}).drop("__next")
    return rows.filter(~competes).unionByName(repaired).distinct()


def repair_trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trip history repaired and written anew."""
    history = read_table(spark, tables_dir, "trip_history").select(*history_columns(TRIP_COLUMNS))
    return write_history(repair_current_versions(history, TRIP_KEYS), f"{new_work_dir(spark, 'repaired')}/trip_history", "starttime")
