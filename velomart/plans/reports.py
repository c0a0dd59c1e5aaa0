"""Report queries: the data behind each visual, as measure queries over the star.

Every report reads the trip fact (and the calendar or weather dimension it
needs) and aggregates it; the category rows are few, so numbering them in
report order is a window over the aggregated rows only.  `tables_dir` may be a
folder with a published star, which is read as it stands, or one with the
bronze tables, from which the star is built first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators import measures as ms
from velomart.plans.mart import FACT_COLUMNS
from velomart.plans.publish import open_star
from velomart.session import new_work_dir
from velomart.sources.sinks import write_table


def kpis(fact: DataFrame) -> DataFrame:
    return fact.agg(ms.total_trips(), ms.total_distance_km(), ms.moon_round_trips())


def trips_by(fact: DataFrame, label: str) -> DataFrame:
    return fact.groupBy(label).agg(ms.total_trips())


def report_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total trips, total kilometres and whole moon round trips."""
    return kpis(open_star(spark, tables_dir).fact())


def report_trips_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by calendar year, quarter and month; unmatched dates form one blank row."""
    m = open_star(spark, tables_dir)
    star = ms.star_join(m.fact(), dim_date=m.dim_date)
    out = star.groupBy("year", "quarter", "month", "month_name").agg(ms.total_trips())
    return out.select(F.col("year").cast("int"), F.col("quarter").cast("int"), F.col("month").cast("int"),
                      "month_name", "total_trips").orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def report_trips_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by weather condition, most first."""
    m = open_star(spark, tables_dir)
    star = ms.star_join(m.fact(), dim_weather=m.dim_weather, weather_cols=["weather_main"])
    return ms.sort_by_measure(trips_by(star, "weather_main"), "total_trips", "weather_main")


def report_trips_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by age band, in label order."""
    return ms.sort_by_label(trips_by(open_star(spark, tables_dir).fact(), "age_range"), "age_range")


def report_trips_by_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by duration band, most first."""
    return ms.sort_by_measure(trips_by(open_star(spark, tables_dir).fact(), "trip_duration_min_range"),
                              "total_trips", "trip_duration_min_range")


def report_trips_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and share of all trips by period of day, most first."""
    by = ms.percent_of_total(trips_by(open_star(spark, tables_dir).fact(), "period_of_day"), "total_trips")
    return ms.sort_by_measure(by, "total_trips", "period_of_day").select(
        "period_of_day", "total_trips", "share_pct", "position")


def report_trips_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by distance band, in label order."""
    return ms.sort_by_label(trips_by(open_star(spark, tables_dir).fact(), "trip_distance_range"), "trip_distance_range")


def report_calendar_slicer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct year, quarter and month choices of the calendar slicer."""
    return open_star(spark, tables_dir).dim_date.select("year", "quarter", "month", "month_name").distinct()


def measure_query_slice(spark: SparkSession, tables_dir: str, user_type: str = "Subscriber",
                        year: int = 2019) -> DataFrame:
    """The three measures by month and weather condition for one rider type and year."""
    m = open_star(spark, tables_dir)
    star = ms.star_join(m.fact(), dim_date=m.dim_date, dim_weather=m.dim_weather, weather_cols=["weather_main"])
    flt = (F.col("user_type") == F.lit(user_type)) & (F.col("year") == F.lit(year))
    out = ms.measure_query(star, ["total_trips", "total_distance_km", "moon_round_trips"],
                           ["year", "month", "month_name", "weather_main"], flt)
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "month_name", "weather_main",
                      "total_trips", "total_distance_km", "moon_round_trips")


def calendar_drill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and distance at year, quarter and month level plus a grand total."""
    m = open_star(spark, tables_dir)
    star = ms.star_join(m.fact(), dim_date=m.dim_date, date_cols=["year", "quarter", "month"])
    out = ms.calendar_drill(star)
    return out.select("level", F.col("year").cast("int"), F.col("quarter").cast("int"), F.col("month").cast("int"),
                      "total_trips", "total_distance_km")


STAR_COLUMNS_EXTRA = ["date", "year", "quarter", "month_name", "weather_main", "weather_detail", "temperature_celsius"]


def star_trips_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = open_star(spark, tables_dir)
    star = ms.star_join(m.fact(), dim_date=m.dim_date, dim_weather=m.dim_weather,
                        date_cols=["date", "year", "quarter", "month_name"])
    return star.select(*FACT_COLUMNS, "date", F.col("year").cast("int"), F.col("quarter").cast("int"),
                       "month_name", "weather_main", "weather_detail", "temperature_celsius")


def star_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with calendar and weather attributes as one wide table, written for export."""
    work = new_work_dir(spark, "star_trips")
    return write_table(star_trips_frame(spark, tables_dir), f"{work}/star_trips")


def age_band_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, distance and share of all trips by age band and gender."""
    fact = open_star(spark, tables_dir).fact()
    out = fact.groupBy("age_range", "gender").agg(ms.total_trips(), ms.total_distance_km())
    return ms.percent_of_total(out, "total_trips")


def user_type_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rider type's trips and share of its month's trips."""
    m = open_star(spark, tables_dir)
    star = ms.star_join(m.fact(), dim_date=m.dim_date, date_cols=["year", "month"])
    out = star.groupBy("year", "month", "user_type").agg(ms.total_trips())
    out = ms.percent_of_total(out, "total_trips", partition_by=["year", "month"])
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), "user_type", "total_trips", "share_pct")


def trips_by_weather_and_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean trip distance by weather condition and period of day."""
    m = open_star(spark, tables_dir)
    star = ms.star_join(m.fact(), dim_weather=m.dim_weather, weather_cols=["weather_main"])
    out = star.groupBy("weather_main", "period_of_day").agg(ms.total_trips(), ms.total_distance_km())
    return out.select("weather_main", "period_of_day", "total_trips",
                      (F.col("total_distance_km") / F.col("total_trips")).alias("avg_distance_km"))
