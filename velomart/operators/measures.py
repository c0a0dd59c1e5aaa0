"""Star-schema measures and the query shapes the report uses.

Measures are named aggregate Columns over the fact: total trips is the sum
of `trip_count` (not a row count), total distance the sum of kilometres, and
moon round trips the whole number of 768,800 km laps in the summed distance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Distance of a round trip to the moon, in kilometres.
MOON_ROUND_TRIP_KM = 768800


def total_trips() -> Column:
    return F.sum("trip_count").cast("long").alias("total_trips")


def total_distance_km() -> Column:
    return F.sum("trip_distance_sum_km").alias("total_distance_km")


def moon_round_trips() -> Column:
    """Integer quotient of the summed distance by 768,800 km, taken after aggregation."""
    return (F.sum("trip_distance_sum_km") / F.lit(MOON_ROUND_TRIP_KM)).cast("long").alias("moon_round_trips")


MEASURES = {"total_trips": total_trips, "total_distance_km": total_distance_km,
            "moon_round_trips": moon_round_trips}


def star_join(fact: DataFrame, dim_date: DataFrame | None = None, dim_weather: DataFrame | None = None,
              date_cols: Sequence[str] = ("date", "year", "quarter", "month", "month_name"),
              weather_cols: Sequence[str] = ("weather_main", "weather_detail", "temperature_celsius")) -> DataFrame:
    """Many-to-one left joins from the fact to the dimensions in use.

    The calendar is bounded by its day range and is broadcast; the weather
    dimension is left to the planner and adaptive execution, since its size
    grows with the observation history.
    """
    out = fact
    if dim_date is not None:
        cal = dim_date.select(F.col("dim_date_id").alias("__dim_date_id"), *date_cols)
        out = out.join(F.broadcast(cal), out["dim_date_id_trip"] == cal["__dim_date_id"], "left").drop("__dim_date_id")
    if dim_weather is not None:
        w = dim_weather.select(F.col("scd_dim_weather_id").alias("__wid"), *weather_cols)
        out = out.join(w, out["scd_dim_weather_id"] == w["__wid"], "left").drop("__wid")
    return out


def measure_query(star: DataFrame, measures: Sequence[str], by: Sequence[str],
                  filters: Column | None = None) -> DataFrame:
    """Measures grouped by any fact or dimension columns under slicer filters."""
    df = star if filters is None else star.filter(filters)
    return df.groupBy(*by).agg(*[MEASURES[m]() for m in measures])


def percent_of_total(df: DataFrame, measure: str, partition_by: Sequence[str] = (), name: str = "share_pct") -> DataFrame:
    """Each row's share of the measure's total (within `partition_by`), as a percentage.

    Applied to already aggregated rows, whose count is bounded by the
    category domain.
    """
    w = Window.partitionBy(*partition_by)
    return df.withColumn(name, F.lit(100.0) * F.col(measure) / F.sum(measure).over(w))


def positioned(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number aggregated category rows from 1 in report order (few rows by construction)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sort_by_measure(df: DataFrame, measure: str, label: str) -> DataFrame:
    """Categories by measure descending, ties by label ascending, NULL label last."""
    return positioned(df, [F.col(measure).desc(), F.col(label).asc_nulls_last()])


def sort_by_label(df: DataFrame, label: str) -> DataFrame:
    """Categories by label ascending (binary order), NULL label last."""
    return positioned(df, [F.col(label).asc_nulls_last()])


def calendar_drill(star: DataFrame) -> DataFrame:
    """Trips and distance at month, quarter, year and total level (one rollup)."""
    agg = star.rollup("year", "quarter", "month").agg(
        total_trips(), total_distance_km(), F.grouping_id("year", "quarter", "month").alias("__g"))
    level = (F.when(F.col("__g") == 0, "month").when(F.col("__g") == 1, "quarter")
             .when(F.col("__g") == 3, "year").otherwise("total"))
    return agg.select(level.alias("level"), "year", "quarter", "month", "total_trips", "total_distance_km")
