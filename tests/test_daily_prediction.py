"""Predicted trips per day: complete, better than the mean, and blind to the day itself."""

from datetime import date

from pyspark.sql import functions as F

from velomart.plans.prediction import predict_by_folds, predict_daily_trips
from velomart.session import new_work_dir
from velomart.sources.sinks import write_table


def test_predictions_beat_the_mean(spark, sf_small):
    rows = predict_daily_trips(spark, sf_small).collect()
    assert len({r["date"] for r in rows}) == len(rows) == 365
    mean = sum(r["actual_trips"] for r in rows) / 365
    assert all(r["predicted_trips"] >= 0 for r in rows)
    assert sum(abs(r["predicted_trips"] - r["actual_trips"]) for r in rows) < sum(abs(mean - r["actual_trips"]) for r in rows)


def test_a_day_does_not_influence_its_own_prediction(spark):
    start = F.lit(date(2019, 1, 1))
    days = spark.range(60).select(
        F.date_add(start, F.col("id").cast("int")).alias("date"), (F.col("id") % 9).alias("actual_trips"),
        *((F.sin(F.col("id") * n)).alias(name) for n, name in enumerate(
            ["temperature", "wet", "wind", "weekend", "year_sin", "year_cos", "half_year_sin", "half_year_cos"], 1)))
    days = write_table(days, f"{new_work_dir(spark, 'test_days')}/days")
    changed = days.withColumn("actual_trips", F.when(F.col("date") == "2019-01-20", 5000).otherwise(F.col("actual_trips")))

    def of(frame):
        return predict_by_folds(frame).where("date = '2019-01-20'").first()["predicted_trips"]

    assert of(days) == of(changed)
