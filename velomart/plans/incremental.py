"""Incremental gold loads: reloading fact days and merging dimension rows.

A fact reload recomputes every touched day in full from all of that day's
trips (earlier trips of a split day included) and leaves other days alone.
Days are the fact's partitions, so the write replaces only those partitions.
Written data always lands before the watermark moves; a rerun after a stop
recomputes the same days and repairs the load.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.functions import scalar as fx
from velomart.operators import watermarks as wm
from velomart.operators.audit import RowCounts
from velomart.plans import mart
from velomart.plans.gold import build_mart, fact_watermark_values
from velomart.plans.snapshot import merged_trip_history
from velomart.plans.staging import DEFAULT_RUN_TS
from velomart.session import new_work_dir
from velomart.sources.sinks import in_partitions, partition_values, replace_partitions, write_table
from velomart.sources.tables import read_table

DATE_KEY = "dim_date_id_trip"
#: Days before the watermark's date that a look-back reload recomputes, the watermark's day included.
LOOKBACK_DAYS = 7
#: Date range restated by default: March 2019.
RESTATE_FROM, RESTATE_TO = date(2019, 3, 1), date(2019, 3, 31)


def before_day(start_time: str | Column, first: date) -> Column:
    """Whether a trip started on a calendar day before `first`; trips outside the calendar, or without a time, did not."""
    start = F.col(start_time) if isinstance(start_time, str) else start_time
    return F.coalesce(start.cast("date").between(F.lit(mart.CALENDAR_START), F.lit(first - timedelta(days=1))), F.lit(False))


def day_keys(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Date keys yyyyMMdd of a day range, both ends included."""
    return mart.dim_date(spark, start, end).select(F.col("dim_date_id").alias(DATE_KEY))


def count_fact(trips: DataFrame, rows: RowCounts | None) -> DataFrame:
    """The fact of some trips, with both counted if `rows` is given."""
    return mart.fact_trips(trips) if rows is None else rows.watch("rows_written", mart.fact_trips(rows.watch("rows_read", trips)))


def stage_fact(trips: DataFrame, work: str, rows: RowCounts | None = None) -> DataFrame:
    """The fact of some trips, written by day to a folder of this run."""
    return write_table(count_fact(trips, rows), f"{work}/fact_reload-{uuid.uuid4().hex[:12]}", partition_by=[DATE_KEY])


def reload_days(spark: SparkSession, fact_path: str, trips: DataFrame, days: Collection, work: str) -> DataFrame:
    """Recompute the fact's partitions of `days` (None: outside the calendar) from all trips of those days.

    The reloaded rows are written to a folder of this run first; the files of
    other days stay as they are, even when a reloaded day has no trips left.
    """
    replace_partitions(stage_fact(trips.where(in_partitions(DATE_KEY, days)), work), fact_path, DATE_KEY, days)
    return mart.read_fact(spark, fact_path)


def load_fact_incremental(spark: SparkSession, fact_path: str | None, trips: DataFrame, marks: DataFrame,
                          run_ts: datetime, work: str, extra_days: DataFrame | None = None,
                          rows: RowCounts | None = None) -> tuple[DataFrame, DataFrame]:
    """Reload the days touched after the fact watermark (plus `extra_days`); then the new marks.

    Returns (fact, watermarks).  With no fact table yet every day is loaded.
    The trips are computed once: the fact of all days that may be touched tells
    by its latest start times which of them are.  `rows` counts the trips read
    for it and its rows.
    """
    if fact_path is None:
        written = write_table(count_fact(trips, rows), f"{work}/fact_trips", partition_by=[DATE_KEY])
    else:
        mark = wm.watermark_of(marks, "fact_trips")
        days = set() if extra_days is None else partition_values(extra_days, DATE_KEY)
        first = min([mark.date(), *(datetime.strptime(day, "%Y%m%d").date() for day in days if day is not None)])
        fresh = stage_fact(trips.where(~before_day("start_time", first)), work, rows)
        days |= partition_values(wm.incremental_extract(fresh, "max_start_time", mark), DATE_KEY)
        replace_partitions(fresh.where(in_partitions(DATE_KEY, days)), fact_path, DATE_KEY, days)
        written = mart.read_fact(spark, fact_path)
    new_marks = write_table(wm.commit_watermarks(marks, fact_watermark_values(written), run_ts),
                            f"{work}/extract_marks-{uuid.uuid4().hex[:12]}")
    return written, new_marks


def restate_fact_days(spark: SparkSession, tables_dir: str, start: date = RESTATE_FROM, end: date = RESTATE_TO,
                      run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Recompute the fact for a day range from the corrected (merged) history; other days unchanged."""
    old = build_mart(spark, tables_dir)
    work = new_work_dir(spark, "restate")
    fact_path = f"{work}/fact_trips"
    write_table(old.fact(), fact_path, partition_by=[DATE_KEY])
    # The trip key holds the start time, so trips of other days never compete with those of the
    # range: merge, stage and match only the range, dated exactly as staging dates them.
    in_range = fx.event_date(fx.to_timestamp_ms("starttime")).between(F.lit(start), F.lit(end))
    new = build_mart(spark, tables_dir, trip_history=merged_trip_history(spark, tables_dir, run_ts, only=in_range))
    return reload_days(spark, fact_path, new.trips(), partition_values(day_keys(spark, start, end), DATE_KEY), work)


def lookback_fact_reload(spark: SparkSession, tables_dir: str, lookback_days: int = LOOKBACK_DAYS,
                         run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Incremental reload that also recomputes the days ending on the watermark's date."""
    old = build_mart(spark, tables_dir)
    work = new_work_dir(spark, "lookback")
    fact_path = f"{work}/fact_trips"
    write_table(old.fact(), fact_path, partition_by=[DATE_KEY])
    marks = read_table(spark, tables_dir, "extract_marks")
    last = wm.watermark_of(marks, "fact_trips").date()
    first = last - timedelta(days=lookback_days - 1)
    # No calendar day before the look-back is reloaded.  Trips outside the calendar share one key and all take part.
    history = merged_trip_history(spark, tables_dir, run_ts, only=~before_day(fx.to_timestamp_ms("starttime"), first))
    fact, _ = load_fact_incremental(spark, fact_path, build_mart(spark, tables_dir, trip_history=history).trips(), marks, run_ts,
                                    work, extra_days=day_keys(spark, first, last))
    return fact


# Weather dimension merge -------------------------------------------------------------------------

DIM_KEYS = ["city_id", "time_readable"]
#: Columns whose change (both sides non-NULL) triggers an update.
DIM_COMPARED = ["weather_main", "weather_detail", "temperature_celsius", "humidity", "wind_speed"]
#: Columns an update overwrites.
DIM_UPDATED = DIM_COMPARED + ["temperature_kelvin", "pressure", "wind_deg", "scd_dim_weather_id"]


def merge_dimension(target: DataFrame, source: DataFrame, keys=DIM_KEYS, compared=DIM_COMPARED,
                    updated=DIM_UPDATED) -> DataFrame:
    """Type 1 merge: changed matched rows take the source's values, new keys insert, others stay.

    A change to or from NULL, or in a column outside `compared`, does not
    update.  One full outer join on the key (one row per key on each side).
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("__t"))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("__s"))
    cond = None
    for k in keys:
        c = F.col(f"t_{k}") == F.col(f"s_{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    changed = F.lit(False)
    for c in compared:
        changed = changed | (F.col(f"t_{c}").isNotNull() & F.col(f"s_{c}").isNotNull()
                             & (F.col(f"t_{c}") != F.col(f"s_{c}")))
    matched = F.col("__t").isNotNull() & F.col("__s").isNotNull()
    only_s = F.col("__t").isNull()
    out = []
    for c in cols:
        if c in updated:
            v = F.when(only_s | (matched & changed), F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        else:
            v = F.when(only_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}"))
        out.append(v.alias(c))
    return j.select(*out)


def load_dim_weather_incremental(dim: DataFrame, dim_rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Merge the dimension rows after the dim_weather watermark into the existing dimension."""
    mark = wm.watermark_of(marks, "dim_weather")
    return merge_dimension(dim, wm.incremental_extract(dim_rows, "time_readable", mark))


MERGE_OUTPUT = ["scd_dim_weather_id", "time_readable", "city_id", "weather_main", "weather_detail",
                "temperature_celsius", "humidity", "pressure", "wind_speed", "scd_valid_from", "scd_current_flag"]
DIM_INCREMENTAL_OUTPUT = ["scd_dim_weather_id", "time_readable", "city_id", "weather_main", "weather_detail",
                          "temperature_celsius", "humidity", "scd_valid_from", "scd_current_flag"]


def match_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per date key, the trips whose chosen observation or offset differs between two matches."""
    keys = ["bike_id", "start_time"]
    b = before.select(*keys, DATE_KEY, F.col("scd_dim_weather_id").alias("b_id"),
                      F.col("trip_weather_time_diff").alias("b_diff"))
    a = after.select(*[F.col(k).alias(f"a_{k}") for k in keys], F.col("scd_dim_weather_id").alias("a_id"),
                     F.col("trip_weather_time_diff").alias("a_diff"))
    j = b.join(a, b["bike_id"].eqNullSafe(a["a_bike_id"]) & b["start_time"].eqNullSafe(a["a_start_time"]), "inner")
    differs = ~F.col("b_id").eqNullSafe(F.col("a_id")) | ~F.col("b_diff").eqNullSafe(F.col("a_diff"))
    return j.filter(differs).groupBy(DATE_KEY).agg(F.count(F.lit(1)).alias("trips_changed"))
