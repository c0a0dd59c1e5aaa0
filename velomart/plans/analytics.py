"""Operational analytics over the staged trips, bronze stations and the weather dimension.

All of these are grouped aggregations: partial aggregation runs before each
shuffle, so a station or day that holds a large share of the trips collapses
map-side instead of landing on one reducer.  "Latest" and "most frequent"
choices are expressed as `min` over an ordering struct (no row collection),
and top-k lists use `orderBy().limit(k)`, which keeps k rows per partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomart.functions import scalar as fx
from velomart.plans import mart
from velomart.plans.bronze import load_bronze_trips
from velomart.plans.gold import build_mart
from velomart.plans.staging import staged_trips

#: Relative standard deviation asked of the distinct-bike sketch.
DISTINCT_RSD = 0.01
#: Accuracy parameter of the duration quantile sketch (rank error about 1/accuracy).
QUANTILE_ACCURACY = 10000


def _ranked(df: DataFrame, order, k: int, name: str = "rank") -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def station_directory_of(bronze: DataFrame) -> DataFrame:
    """One row per station id: latest name and coordinates, starts, ends and distinct names.

    Of appearances at the same time, the one with the smallest name counts.
    """
    def role(prefix: str, label: str) -> DataFrame:
        return bronze.select(
            fx.float_text_to_int(f"{prefix}_station_id").alias("station_id"),
            F.col(f"{prefix}_station_name").alias("name"),
            fx.text_to_decimal(f"{prefix}_station_latitude").alias("lat"),
            fx.text_to_decimal(f"{prefix}_station_longitude").alias("lon"),
            fx.text_to_timestamp("starttime").alias("ts"),
            F.lit(label).alias("role"))
    appearances = role("start", "start").unionByName(role("end", "end")).filter(F.col("station_id").isNotNull())
    newest_first = F.coalesce(-F.unix_micros(F.col("ts").cast("timestamp")), F.lit(2 ** 62).cast("long"))
    pick = F.min(F.struct(newest_first.alias("k"), F.isnull("name").alias("unnamed"), F.col("name"), F.col("lat"), F.col("lon"))).alias("p")
    out = appearances.groupBy("station_id").agg(
        pick,
        F.sum((F.col("role") == "start").cast("long")).alias("trips_started"),
        F.sum((F.col("role") == "end").cast("long")).alias("trips_ended"),
        F.count_distinct("name").alias("names"))
    return out.select("station_id", F.col("p.name").alias("station_name"), F.col("p.lat").alias("latitude"),
                      F.col("p.lon").alias("longitude"), "trips_started", "trips_ended",
                      F.col("names").cast("long"))


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station list derived from bronze trips."""
    return station_directory_of(load_bronze_trips(spark, tables_dir))


def busiest_start_stations(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top k start stations by bronze trips, ties to the smaller id."""
    b = load_bronze_trips(spark, tables_dir).select(fx.float_text_to_int("start_station_id").alias("station_id"))
    counts = b.filter(F.col("station_id").isNotNull()).groupBy("station_id").agg(F.count(F.lit(1)).alias("trips"))
    return _ranked(counts, [F.col("trips").desc(), F.col("station_id").asc()], k)


def station_flow_top_pairs(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Top k origin-destination pairs by bronze trips, round trips included."""
    b = load_bronze_trips(spark, tables_dir).select(
        fx.float_text_to_int("start_station_id").alias("start_station_id"),
        fx.float_text_to_int("end_station_id").alias("end_station_id"))
    counts = (b.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
              .groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("trips")))
    return _ranked(counts, [F.col("trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()], k)


def bike_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bike and day: trips, ridden seconds and kilometres."""
    s = staged_trips(spark, tables_dir)
    return s.groupBy("bike_id", "start_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_duration_seconds").cast("long").alias("ride_seconds"),
        (F.sum("trip_distance_meters") / F.lit(1000.0)).alias("distance_km"))


def approx_distinct_bikes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trips and a HyperLogLog++ estimate of distinct bikes per day."""
    s = staged_trips(spark, tables_dir)
    return s.groupBy("start_date").agg(F.count(F.lit(1)).alias("trips"),
                                       F.approx_count_distinct("bike_id", DISTINCT_RSD).cast("long").alias("bikes"))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile trip duration per rider type from a quantile sketch."""
    s = staged_trips(spark, tables_dir).filter(F.col("trip_duration_seconds").isNotNull())
    q = F.percentile_approx("trip_duration_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = s.groupBy("user_type").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return out.select("user_type", "trips", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def sanity_rules(staged: DataFrame, calendar: tuple[date, date] = (mart.CALENDAR_START, mart.CALENDAR_END)) -> DataFrame:
    """One row per (trip, broken plausibility rule); a NULL operand breaks no rule but the calendar one."""
    elapsed = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("stop_time")) / F.lit(1_000_000.0)
    rules = {
        "stop_before_start": F.col("stop_time") < F.col("start_time"),
        "duration_mismatch": F.abs(elapsed - F.col("trip_duration_seconds")) > 1,
        "over_one_day": F.col("trip_duration_seconds") > 86400,
        "outside_calendar": F.col("start_date").isNull() | ~F.col("start_date").between(
            F.lit(calendar[0]), F.lit(calendar[1])),
        "distance_over_50km": F.col("trip_distance_meters") > 50000,
        "age_out_of_range": (F.col("age") < 0) | (F.col("age") > 100),
    }
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return (staged.select("bike_id", "start_time", F.explode(F.array_compact(broken)).alias("rule")))


def trip_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sanity_rules(staged_trips(spark, tables_dir))


def reconcile_fact_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date key, staged trips against the fact's trip counts (NULL key its own row)."""
    m = build_mart(spark, tables_dir)
    staged = m.staged.groupBy(mart.calendar_key("start_date").alias("k1")).agg(
        F.count(F.lit(1)).alias("staged_trips"))
    fact = m.fact().groupBy(F.col("dim_date_id_trip").alias("k2")).agg(F.sum("trip_count").alias("fact_trips"))
    j = staged.join(fact, staged["k1"].eqNullSafe(fact["k2"]), "full_outer")
    st = F.coalesce("staged_trips", F.lit(0)).cast("long")
    ft = F.coalesce("fact_trips", F.lit(0)).cast("long")
    return j.select(F.coalesce("k1", "k2").alias("dim_date_id_trip"), st.alias("staged_trips"),
                    ft.alias("fact_trips"), (st - ft).alias("difference"))


def match_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trip day: trips matched within 31 minutes, by same-day fallback, or not at all."""
    m = build_mart(spark, tables_dir)
    matched = mart.match_weather(m.staged, m.dim_weather)
    span = F.expr(f"INTERVAL {mart.MATCH_MINUTES} MINUTES")
    near = F.col("weather_time").between(F.col("start_time") - span, F.col("start_time") + span)
    has = F.col("scd_dim_weather_id").isNotNull()
    return matched.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum((has & near).cast("long")).alias("near"),
        F.sum((has & ~near).cast("long")).alias("fallback"),
        F.sum((~has).cast("long")).alias("none"))


def weather_coverage_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day: observations in the dimension, clock hours covered, first and last time."""
    m = build_mart(spark, tables_dir)
    per_day = m.dim_weather.groupBy(F.col("date_readable").alias("date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct(F.hour("time_readable")).alias("hours_covered"),
        F.min("time_readable").alias("first_time"), F.max("time_readable").alias("last_time"))
    out = m.dim_date.select("date").join(per_day, "date", "left")
    return out.select("date", F.coalesce("observations", F.lit(0)).cast("long").alias("observations"),
                      F.coalesce("hours_covered", F.lit(0)).cast("long").alias("hours_covered"),
                      "first_time", "last_time")


def weather_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather per city: temperature range and mean, mean humidity, most frequent condition."""
    dim = build_mart(spark, tables_dir).dim_weather
    keys = ["date_readable", "city_id"]
    stats = dim.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("temperature_celsius").alias("min_celsius"), F.max("temperature_celsius").alias("max_celsius"),
        F.avg("temperature_celsius").alias("avg_celsius"), F.avg("humidity").alias("avg_humidity"))
    per_main = dim.filter(F.col("weather_main").isNotNull()).groupBy(*keys, "weather_main").agg(
        F.count(F.lit(1)).alias("n"))
    mode = per_main.groupBy(*keys).agg(F.min(F.struct((-F.col("n")).alias("neg"), "weather_main")).alias("m"))
    joined = stats.join(mode, [stats[k].eqNullSafe(mode[k]) for k in keys], "left")
    return joined.select(*[stats[k] for k in keys], "observations", "min_celsius", "max_celsius", "avg_celsius",
                         "avg_humidity", F.col("m.weather_main").alias("main_condition"))


def bike_moves(bronze: DataFrame) -> DataFrame:
    """Bikes carried between stations without a ride, per station and month: moved_away and moved_here.

    A bike was moved if a trip starts elsewhere than its previous trip ended.
    A bike makes few trips a day, so the trips of one bike fit a task; they
    are narrowed to four columns before they are sorted.
    """
    trips = bronze.select(
        fx.float_text_to_int("bikeid").alias("bike"), fx.text_to_timestamp("starttime").alias("start"), "starttime", "bikeid",
        fx.float_text_to_int("start_station_id").alias("from_station"), fx.float_text_to_int("end_station_id").alias("to_station")
    ).filter(F.col("bike").isNotNull() & F.col("start").isNotNull())
    before = F.lag("to_station").over(Window.partitionBy("bike").orderBy("start", "starttime", "bikeid"))
    moves = trips.withColumn("left_at", before).filter(F.col("left_at") != F.col("from_station"))
    one, none = F.lit(1), F.lit(0)
    ends = F.array(F.struct(F.col("left_at").alias("station_id"), one.alias("away"), none.alias("here")),
                   F.struct(F.col("from_station").alias("station_id"), none.alias("away"), one.alias("here")))
    return (moves.select(fx.year_month("start").alias("month"), F.inline(ends)).groupBy("station_id", "month")
            .agg(F.sum("away").alias("moved_away"), F.sum("here").alias("moved_here")))


def station_bike_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes moved away from and to each station per month, from bronze trips."""
    return bike_moves(load_bronze_trips(spark, tables_dir))
