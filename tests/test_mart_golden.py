"""A worked end-to-end case: six trips, five weather rows, every match tier and band edge."""

from datetime import datetime

from velomart.operators import measures as ms
from velomart.plans import mart
from velomart.plans.staging import stage_trips, stage_weather
from velomart.sources.tables import TRIP_COLUMNS, WEATHER_COLUMNS

RUN = datetime(2019, 3, 1)


def _weather_history(spark):
    def w(t, city, main, rownum):
        lat, lon = ("40.714272", "-74.005966") if city == "1" else ("43.000351", "-75.499901")
        return (f"{t}-1", t, f"City {city}", "US", city, f"CITY {city},US", lat, lon, None, main.lower(), main,
                "273.15", "50", "1000", "3", "90", "wx.csv", str(rownum), "2019-02-01 00:00:00.000", RUN, None, True)
    rows = [w("2019-01-01 08:00:00", "1", "Clear", 1), w("2019-01-01 09:00:00", "1", "Rain", 2),
            w("2019-01-01 12:00:00", "1", "Clouds", 3), w("2019-01-01 12:00:00", "2", "Snow", 4),
            w("2019-01-02 00:00:00", "1", "Mist", 5)]
    schema = ", ".join(["scd_key string"] + [f"`{c}` string" for c in WEATHER_COLUMNS] +
                       ["scd_start_timestamp timestamp_ntz", "scd_end_timestamp timestamp_ntz", "scd_is_current boolean"])
    return spark.createDataFrame(rows, schema)


def _trip_history(spark):
    def t(bike, start, seconds, lat2, born, gender, lat1="40.7"):
        return (f"k{bike}", str(seconds), f"2019-01-01 {start}:00.0000", None, "1.0", "S", lat1, "-74.0", "2", "E", lat2,
                "-74.0", str(bike), "Subscriber", born, str(gender), "f.csv", RUN, None, True)
    rows = [t(1, "08:05", 659, "40.705", "1990", 1), t(2, "08:31", 660, "40.708998", "2001", 2),
            t(3, "12:10", 3060, "40.72", None, 0), t(4, "23:50", 90061, "40.7", "1954", 1),
            t(5, "18:00", 1200, "40.42", "2020", 2, lat1="40.4"), t(6, "08:10", 300, "40.705", "1988", 1)]
    schema = ", ".join(["scd_key string"] + [f"`{c}` string" for c in TRIP_COLUMNS] +
                       ["scd_start_timestamp timestamp_ntz", "scd_end_timestamp timestamp_ntz", "scd_is_current boolean"])
    return spark.createDataFrame(rows, schema)


def test_worked_case(spark):
    dim = mart.dim_weather(stage_weather(_weather_history(spark)))
    assert {r["scd_dim_weather_id"] for r in dim.collect()} == {
        "1_20190101080000", "1_20190101090000", "2_20190101120000", "1_20190102000000"}
    trips = mart.trips_for_fact(stage_trips(_trip_history(spark)), dim)
    got = {r["bike_id"]: r for r in trips.collect()}
    assert {b: got[b]["scd_dim_weather_id"] for b in got} == {
        1: "1_20190101080000", 2: "1_20190101080000", 3: "1_20190101080000", 4: "1_20190101080000",
        5: None, 6: "1_20190101080000"}
    assert [got[b]["trip_distance_range"] for b in range(1, 7)] == ["0-1 Km", "5+", "2-3 Km", "0-1 Km", "2-3 Km", "0-1 Km"]
    assert [got[b]["trip_duration_min_range"] for b in range(1, 7)] == [
        "0-10 min", "11-20 min", "50+", "50+", "11-20 min", "0-10 min"]
    assert [got[b]["age_range"] for b in range(1, 7)] == ["25-34", "18-24", "Unknown", "65+", "Unknown", "25-34"]
    assert [got[b]["period_of_day"] for b in range(1, 7)] == [
        "Morning", "Morning", "Afternoon", "Night", "Evening", "Morning"]
    assert got[4]["trip_duration"] == "01:01:01"
    assert got[2]["trip_weather_time_diff"] == -31 and got[3]["trip_weather_time_diff"] == -250
    fact = mart.fact_trips(trips)
    assert fact.count() == 5
    k = ms.star_join(fact).agg(ms.total_trips(), ms.total_distance_km(), ms.moon_round_trips()).collect()[0]
    assert k["total_trips"] == 6 and abs(k["total_distance_km"] - 6.560) < 0.001 and k["moon_round_trips"] == 0
    by_weather = ms.star_join(fact, dim_weather=dim, weather_cols=["weather_main"]).groupBy("weather_main").agg(
        ms.total_trips()).collect()
    assert {r["weather_main"]: r["total_trips"] for r in by_weather} == {"Clear": 5, None: 1}
