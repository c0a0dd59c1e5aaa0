"""Trips per day explained by weather and calendar.

The year is dealt into folds of days.  A model is fitted on the days of all
other folds and predicts those of its own, so no day's trips influence its own
prediction.  Only the daily counts and means reach the models: one row per day,
however many trips there are.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from math import pi

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.functions import scalar as fx
from velomart.plans.bronze import load_bronze_trips
from velomart.plans.gold import build_mart
from velomart.session import new_work_dir
from velomart.sources.sinks import write_table

FOLDS = 5
WET_WEATHER = ("Rain", "Snow", "Drizzle", "Thunderstorm")
FEATURES = ["temperature", "wet", "wind", "weekend", "year_sin", "year_cos", "half_year_sin", "half_year_cos"]


def daily_features(trips: DataFrame, dim_weather: DataFrame, year: int) -> DataFrame:
    """One row per day of the year: date, actual_trips and the features; days without weather get the year's mean."""
    days = trips.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(date(year, 1, 1)), F.lit(date(year, 12, 31)))).alias("date"))
    counts = trips.groupBy(F.to_date(fx.text_to_timestamp("starttime")).alias("date")).agg(F.count(F.lit(1)).alias("trips"))
    weather = dim_weather.groupBy(F.col("date_readable").alias("date")).agg(
        F.avg("temperature_celsius").cast("double").alias("temperature"), F.avg("wind_speed").cast("double").alias("wind"),
        F.avg(F.coalesce(F.col("weather_main").isin(*WET_WEATHER), F.lit(False)).cast("double")).alias("wet"))
    whole_year = Window.partitionBy(F.year("date"))
    angle = F.dayofyear("date") * (2 * pi / 365.25)
    return days.join(counts, "date", "left").join(weather, "date", "left").select(
        "date", F.coalesce("trips", F.lit(0)).alias("actual_trips"),
        *(F.coalesce(name, F.avg(name).over(whole_year), F.lit(0.0)).alias(name) for name in ("temperature", "wet", "wind")),
        (F.weekday("date") >= 5).cast("double").alias("weekend"),
        F.sin(angle).alias("year_sin"), F.cos(angle).alias("year_cos"),
        F.sin(2 * angle).alias("half_year_sin"), F.cos(2 * angle).alias("half_year_cos"))


def predict_by_folds(days: DataFrame, folds: int = FOLDS) -> DataFrame:
    """`days` with predicted_trips, each day predicted by a model that has not seen its fold."""
    ready = (VectorAssembler(inputCols=FEATURES, outputCol="features").transform(days)
             .withColumn("fold", F.dayofyear("date") % folds))
    regression = LinearRegression(labelCol="actual_trips", regParam=0.1)
    predicted = [regression.fit(ready.where(F.col("fold") != fold)).transform(ready.where(F.col("fold") == fold))
                 for fold in range(folds)]
    return reduce(DataFrame.unionByName, predicted).withColumn("predicted_trips", F.greatest("prediction", F.lit(0.0)))


def predict_daily_trips(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """Actual and predicted trips of every day of the year."""
    features = daily_features(load_bronze_trips(spark, tables_dir), build_mart(spark, tables_dir).dim_weather, year)
    days = write_table(features, f"{new_work_dir(spark, 'daily_trips')}/days")
    return predict_by_folds(days).select("date", "actual_trips", "predicted_trips")
