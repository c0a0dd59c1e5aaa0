"""Keeping the trip fact right when trips are corrected or land late and weather is revised.

Beside the fact, each day's sources are on record: how many trip versions and
weather observations it was computed from, and a checksum of their keys.  A new
version, a closed or a dropped one changes the record of its day, however long ago
that was.  Those days, and no others, are computed anew from all of their trips
and released together.  No watermark takes part, so nothing can land too late.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.functions import scalar as fx
from velomart.operators.joins import materialize
from velomart.plans import mart
from velomart.plans.incremental import DATE_KEY
from velomart.plans.snapshot import EVENT_DATE
from velomart.plans.staging import stage_trips
from velomart.sources.releases import ReleasedTables
from velomart.sources.sinks import in_partitions, partition_values

FACT, SOURCES = "fact_trips", "fact_sources"


def trip_day() -> Column:
    """The fact's date key of a history row, as staging dates it."""
    return mart.calendar_key(fx.event_date(fx.to_timestamp_ms("starttime")))


def day_sources(trip_history: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Per date key and kind of source, the number of rows that the fact is computed from and their checksum."""
    def summed(rows: DataFrame, kind: str, day: Column, *identity: str) -> DataFrame:
        return rows.groupBy(day.alias(DATE_KEY), F.lit(kind).alias("source")).agg(
            F.count(F.lit(1)).alias("source_rows"), F.sum(F.xxhash64(*identity).cast("decimal(38,0)")).alias("checksum"))

    return summed(trip_history.where("scd_is_current"), "trips", trip_day(), "scd_key").unionByName(
        summed(dim_weather, "weather", mart.calendar_key("date_readable"),
               "scd_dim_weather_id", "time_readable", "city_lat_bucket", "city_lon_bucket"))


def changed_days(before: DataFrame, after: DataFrame) -> set[str | None]:
    """Date keys whose sources differ, None standing for trips outside the calendar."""
    return partition_values(before.exceptAll(after).unionByName(after.exceptAll(before)), DATE_KEY)


def may_hold(days: Collection[str | None]) -> Column:
    """Whether a history partition can hold trips of the given date keys.

    Rounding to milliseconds can carry a trip over midnight, never back.
    """
    dates = [datetime.strptime(day, "%Y%m%d").date() for day in days if day is not None]
    event_date = F.col(EVENT_DATE)
    near = event_date.isin([*dates, *(day - timedelta(days=1) for day in dates)])
    outside = event_date.isNull() | (event_date < F.lit(mart.CALENDAR_START)) | (event_date >= F.lit(mart.CALENDAR_END))
    return near | outside if None in days else near


def release_fact(released: ReleasedTables, trip_history: DataFrame, dim_weather: DataFrame,
                 dimensions: dict[str, DataFrame] | None = None) -> set[str | None]:
    """Bring the released fact up to date with the history and the weather; returns the days that were computed.

    `dimensions` are released in the same step.  The first release computes
    every day.  A history with its event dates is read for the changed days
    only.  Without changes the fact stays as it is, down to its files.
    """
    sources, latest = materialize(day_sources(trip_history, dim_weather)), released.latest()
    known = latest is not None and any(entry.name == SOURCES for entry in latest.tables)
    days = changed_days(released.read(SOURCES, latest) if known else sources.limit(0), sources)
    tables = dict(dimensions or {})
    if days or not known:
        history = trip_history.where(may_hold(days)) if EVENT_DATE in trip_history.columns else trip_history
        trips = stage_trips(history.where(in_partitions(trip_day(), days)).drop(EVENT_DATE))
        tables |= {FACT: mart.fact_trips(mart.trips_for_fact(trips, dim_weather)), SOURCES: sources}
    if tables:
        released.release(tables, partition_by={FACT: DATE_KEY}, only={FACT: days})
    return days
