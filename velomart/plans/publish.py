"""Publishing the star for reports: calendar, weather dimension and trip fact, released together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.plans import mart
from velomart.plans.gold import Mart, build_mart
from velomart.session import new_work_dir
from velomart.sources.releases import ReleasedTables

#: Key of each published table.
STAR_KEYS = {"dim_date": ["dim_date_id"], "dim_weather": ["scd_dim_weather_id"], "fact_trips": mart.FACT_KEYS}


def publish_star(dim_date: DataFrame, dim_weather: DataFrame, fact: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Release the three tables under `folder` and read them back by name.

    Readers switch from the earlier star to this one in a single step, once all
    of it is written; if writing fails, they keep the earlier one.
    """
    released = ReleasedTables(dim_date.sparkSession, folder)
    released.release({"dim_date": dim_date, "dim_weather": dim_weather, "fact_trips": fact})
    return released.read_all()


@dataclass
class PublishedStar:
    """The published tables, with the same names as the frames of a mart that is still to be built."""
    dim_date: DataFrame
    dim_weather: DataFrame
    stored_fact: DataFrame

    def fact(self) -> DataFrame:
        return self.stored_fact


def open_star(spark: SparkSession, folder: str) -> PublishedStar | Mart:
    """The latest star published under `folder`, or else the one that the bronze tables stored there give."""
    star = ReleasedTables(spark, folder).read_all()
    if not star:
        return build_mart(spark, folder)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return PublishedStar(star["dim_date"], star["dim_weather"], star["fact_trips"])


def check_star(star: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its rows, its repeated keys, and the fact rows that no dimension row explains."""
    def count_keys(name: str) -> DataFrame:
        by_key = star[name].groupBy(*STAR_KEYS[name]).agg(F.count(F.lit(1)).alias("rows"))
        return by_key.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
                          F.count_if(F.col("rows") > 1).alias("duplicate_keys")).withColumn("table_name", F.lit(name))

    def count_orphans(column: str, dimension: str, alias: str) -> DataFrame:
        known = star[dimension].select(F.col(STAR_KEYS[dimension][0]).alias(column))
        return star["fact_trips"].join(known, column, "left_anti").agg(F.count(F.lit(1)).alias(alias)).withColumn(
            "table_name", F.lit("fact_trips"))

    keys = count_keys("dim_date").unionByName(count_keys("dim_weather")).unionByName(count_keys("fact_trips"))
    return (keys.join(count_orphans("dim_date_id_trip", "dim_date", "rows_without_day"), "table_name", "left")
            .join(count_orphans("scd_dim_weather_id", "dim_weather", "rows_without_weather"), "table_name", "left")
            .select("table_name", "row_count", "duplicate_keys", "rows_without_day", "rows_without_weather"))


def publish_gold_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star of the stored history and weather, and check that it fits together."""
    built = build_mart(spark, tables_dir)
    return check_star(publish_star(built.dim_date, built.dim_weather, built.fact(), new_work_dir(spark, "gold")))
