"""Independent SQL statements (DuckDB dialect) of what the mart and bronze queries return.

These are independent, brute-force statements of the same rules over the
stored tables registered as views under their names; the test suite runs
them in DuckDB and compares the Spark jobs with them.  The match is written
here as a plain join of every trip to every observation of its cell and
date, ranked per trip, which the Spark plan avoids.
"""

from __future__ import annotations

import re


def with_ctes(ctes: list[tuple[str, str]], body: str) -> str:
    """Compose named sub-queries and a final SELECT into one statement."""
    return "WITH " + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes) + "\n" + body


def _int(text: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS INTEGER)"


def _ts_ms(text: str) -> str:
    return f"date_trunc('millisecond', TRY_CAST({text} AS TIMESTAMP) + INTERVAL 500 MICROSECOND)"


STAGED_TRIPS_TYPED_SQL = f"""
SELECT {_int('tripduration')} AS trip_duration_seconds, {_ts_ms('starttime')} AS start_time,
       {_ts_ms('stoptime')} AS stop_time, {_int('start_station_id')} AS start_station_id, start_station_name,
       TRY_CAST(start_station_latitude AS DECIMAL(9,6)) AS start_station_latitude,
       TRY_CAST(start_station_longitude AS DECIMAL(9,6)) AS start_station_longitude,
       {_int('end_station_id')} AS end_station_id, end_station_name,
       TRY_CAST(end_station_latitude AS DECIMAL(9,6)) AS end_station_latitude,
       TRY_CAST(end_station_longitude AS DECIMAL(9,6)) AS end_station_longitude,
       {_int('bikeid')} AS bike_id, usertype AS user_type, {_int('birth_year')} AS birth_year,
       {_int('gender')} AS gender_code, scd_key, scd_start_timestamp
FROM trip_history WHERE scd_is_current
"""

_TRIP_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in [
    "trip_duration_seconds", "stop_time", "start_station_id", "start_station_latitude", "start_station_longitude",
    "end_station_id", "end_station_latitude", "end_station_longitude", "user_type", "birth_year", "gender_code",
    "scd_key"])

_CLOCK = "((trip_duration_seconds % 86400) + 86400) % 86400"

STAGED_TRIPS_SQL = f"""
SELECT bike_id, start_time, CAST(start_time AS DATE) AS start_date, trip_duration_seconds,
       CAST(trunc(trip_duration_seconds / 60) AS INTEGER) AS trip_duration_min,
       CASE WHEN trip_duration_seconds IS NULL THEN NULL ELSE
         printf('%02d:%02d:%02d', {_CLOCK} // 3600, ({_CLOCK} % 3600) // 60, {_CLOCK} % 60) END AS trip_duration,
       strftime(start_time, '%Y%m') AS start_time_year_month,
       CASE WHEN hour(start_time) BETWEEN 6 AND 11 THEN 'Morning'
            WHEN hour(start_time) BETWEEN 12 AND 17 THEN 'Afternoon'
            WHEN hour(start_time) BETWEEN 18 AND 20 THEN 'Evening' ELSE 'Night' END AS period_of_day,
       CASE WHEN start_station_latitude IS NULL OR start_station_longitude IS NULL
                 OR end_station_latitude IS NULL OR end_station_longitude IS NULL THEN NULL
            WHEN start_station_latitude = end_station_latitude AND start_station_longitude = end_station_longitude
                 THEN 0.0
            ELSE 6371000 * acos(greatest(-1.0, least(1.0,
                 cos(radians(CAST(start_station_latitude AS DOUBLE))) * cos(radians(CAST(end_station_latitude AS DOUBLE)))
                 * cos(radians(CAST(end_station_longitude AS DOUBLE)) - radians(CAST(start_station_longitude AS DOUBLE)))
                 + sin(radians(CAST(start_station_latitude AS DOUBLE))) * sin(radians(CAST(end_station_latitude AS DOUBLE))))))
       END AS trip_distance_meters,
       CAST(round(start_station_latitude, 0) AS INTEGER) AS start_lat_bucket,
       CAST(round(start_station_longitude, 0) AS INTEGER) AS start_lon_bucket,
       CAST(year(start_time) AS INTEGER) - birth_year AS age,
       CASE gender_code WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'Unknown' END AS gender,
       user_type, stop_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY start_time, bike_id
                               ORDER BY scd_start_timestamp DESC NULLS LAST, {_TRIP_TIE}) AS rn
  FROM staged_typed
) WHERE rn = 1
"""

_WEATHER_COLS = ["time_readable", "city_name", "country", "city_id", "city_findname", "city_latitude",
                 "city_longitude", "city_location", "weather_description", "weather_main", "temperature",
                 "humidity", "pressure", "wind_speed", "wind_deg", "metadata_filename",
                 "metadata_file_row_number", "metadata_file_last_modified"]

BRONZE_WEATHER_SQL = f"""
SELECT {", ".join(_WEATHER_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY time_readable
      ORDER BY TRY_CAST(metadata_file_last_modified AS TIMESTAMP) DESC NULLS LAST,
               TRY_CAST(metadata_file_row_number AS INTEGER) DESC NULLS LAST,
               {", ".join(c + " ASC NULLS FIRST" for c in _WEATHER_COLS)}) AS rn
  FROM weather_raw WHERE time_readable IS NOT NULL
) WHERE rn = 1
"""

WEATHER_HISTORY_SQL = """
SELECT b.* FROM bronze_weather b, (
  SELECT extract_timestamp_from AS lo, extract_timestamp_from + to_days(extract_range_in_days) AS hi
  FROM snapshot_specs WHERE source_table_name = 'weather_raw') s
WHERE TRY_CAST(b.time_readable AS TIMESTAMP) BETWEEN s.lo AND s.hi
"""

_WTIE = ", ".join(c + " ASC NULLS FIRST" for c in [
    "city_name", "country", "city_id", "city_findname", "city_latitude", "city_longitude", "weather_description",
    "weather_main", "temperature", "humidity", "pressure", "wind_speed", "wind_deg", "metadata_filename",
    "metadata_file_row_number", "metadata_file_last_modified"])

STAGED_WEATHER_SQL = f"""
SELECT *, 'POINT(' || coalesce(CAST(city_longitude AS VARCHAR), '') || ' '
          || coalesce(CAST(city_latitude AS VARCHAR), '') || ')' AS city_location
FROM (
  SELECT * EXCLUDE rn FROM (
    SELECT *, row_number() OVER (PARTITION BY time_readable ORDER BY metadata_file_last_modified DESC NULLS LAST,
                                 metadata_file_row_number DESC NULLS LAST, {_WTIE}) AS rn
    FROM (
      SELECT TRY_CAST(time_readable AS TIMESTAMP) AS time_readable, city_name, country, {_int('city_id')} AS city_id,
             city_findname, TRY_CAST(city_latitude AS DECIMAL(9,6)) AS city_latitude,
             TRY_CAST(city_longitude AS DECIMAL(9,6)) AS city_longitude, weather_description, weather_main,
             TRY_CAST(temperature AS DOUBLE) AS temperature, {_int('humidity')} AS humidity,
             TRY_CAST(pressure AS DOUBLE) AS pressure, TRY_CAST(wind_speed AS DOUBLE) AS wind_speed,
             TRY_CAST(wind_deg AS DOUBLE) AS wind_deg, metadata_filename,
             {_int('metadata_file_row_number')} AS metadata_file_row_number,
             TRY_CAST(metadata_file_last_modified AS TIMESTAMP) AS metadata_file_last_modified
      FROM weather_history)
  ) WHERE rn = 1
)
"""

DIM_WEATHER_SQL = """
SELECT concat_ws('', CAST(city_id AS VARCHAR), '_', strftime(time_readable, '%Y%m%d%H%M%S')) AS scd_dim_weather_id,
       CAST(time_readable AS DATE) AS date_readable, time_readable, city_id, weather_main,
       upper(substring(weather_description, 1, 1)) || substring(weather_description, 2) AS weather_detail,
       temperature - 273.15 AS temperature_celsius, temperature AS temperature_kelvin, humidity, pressure,
       wind_speed, wind_deg, CAST(round(city_latitude, 0) AS INTEGER) AS city_lat_bucket,
       CAST(round(city_longitude, 0) AS INTEGER) AS city_lon_bucket, time_readable AS scd_valid_from,
       CAST(NULL AS TIMESTAMP) AS scd_valid_to, 'Y' AS scd_current_flag
FROM staged_weather
"""

CALENDAR_SQL = """
SELECT strftime(d, '%Y%m%d') AS dim_date_id, CAST(d AS DATE) AS date, CAST(month(d) AS INTEGER) AS month,
       CAST(year(d) AS INTEGER) AS year, strftime(d, '%B') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter
FROM range(DATE '2018-01-01', DATE '2020-02-01', INTERVAL 1 DAY) t(d)
"""

MATCHED_TRIPS_SQL = """
SELECT t.*, c.dim_date_id AS dim_date_id_trip, b.scd_dim_weather_id, b.off AS trip_weather_time_diff,
       b.time_readable AS weather_time
FROM staged_trips t
LEFT JOIN calendar c ON c.date = t.start_date
LEFT JOIN (
  SELECT * FROM (
    SELECT t2.start_time, t2.bike_id, w.scd_dim_weather_id, w.time_readable,
           CAST(date_diff('minute', date_trunc('minute', t2.start_time), date_trunc('minute', w.time_readable)) AS INTEGER) AS off,
           row_number() OVER (PARTITION BY t2.start_time, t2.bike_id ORDER BY
             (w.time_readable BETWEEN t2.start_time - INTERVAL 31 MINUTE AND t2.start_time + INTERVAL 31 MINUTE) DESC,
             date_diff('minute', date_trunc('minute', t2.start_time), date_trunc('minute', w.time_readable)),
             w.scd_dim_weather_id) AS rn
    FROM staged_trips t2 JOIN dim_weather w
      ON w.city_lat_bucket = t2.start_lat_bucket AND w.city_lon_bucket = t2.start_lon_bucket
     AND w.date_readable = t2.start_date
  ) WHERE rn = 1
) b ON b.start_time = t.start_time AND b.bike_id IS NOT DISTINCT FROM t.bike_id
"""

BANDED_TRIPS_SQL = """
SELECT *,
  CASE WHEN trip_duration_min BETWEEN 0 AND 10 THEN '0-10 min' WHEN trip_duration_min BETWEEN 11 AND 20 THEN '11-20 min'
       WHEN trip_duration_min BETWEEN 21 AND 30 THEN '21-30 min' WHEN trip_duration_min BETWEEN 31 AND 40 THEN '31-40 min'
       WHEN trip_duration_min BETWEEN 41 AND 50 THEN '41-50 min' ELSE '50+' END AS trip_duration_min_range,
  CASE WHEN trip_distance_meters BETWEEN 0 AND 1000 THEN '0-1 Km' WHEN trip_distance_meters BETWEEN 1001 AND 2000 THEN '1-2 Km'
       WHEN trip_distance_meters BETWEEN 2001 AND 3000 THEN '2-3 Km' WHEN trip_distance_meters BETWEEN 3001 AND 4000 THEN '3-4 Km'
       WHEN trip_distance_meters BETWEEN 4001 AND 5000 THEN '4-5 Km' ELSE '5+' END AS trip_distance_range,
  CASE WHEN age BETWEEN 0 AND 17 THEN '0-17' WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
       WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54' WHEN age BETWEEN 55 AND 64 THEN '55-64'
       WHEN age >= 65 THEN '65+' ELSE 'Unknown' END AS age_range
FROM matched_trips
"""

FACT_TRIPS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS trip_count, dim_date_id_trip, max(start_time) AS max_start_time, scd_dim_weather_id,
       trip_duration_min_range, period_of_day, trip_distance_range, sum(trip_distance_meters) / 1000.0 AS trip_distance_sum_km,
       user_type, age_range, gender
FROM banded_trips
GROUP BY dim_date_id_trip, scd_dim_weather_id, trip_duration_min_range, period_of_day, trip_distance_range,
         user_type, age_range, gender
"""

TRIP_CTES = [("staged_typed", STAGED_TRIPS_TYPED_SQL), ("staged_trips", STAGED_TRIPS_SQL)]
WEATHER_CTES = [("bronze_weather", BRONZE_WEATHER_SQL), ("weather_history", WEATHER_HISTORY_SQL),
                ("staged_weather", STAGED_WEATHER_SQL), ("dim_weather", DIM_WEATHER_SQL)]
FACT_CTES = TRIP_CTES + WEATHER_CTES + [("calendar", CALENDAR_SQL), ("matched_trips", MATCHED_TRIPS_SQL),
                                        ("banded_trips", BANDED_TRIPS_SQL), ("fact", FACT_TRIPS_SQL)]


def _pos(order: str) -> str:
    return f"CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position"


ORACLE_SQL = {
    "stage_trips": with_ctes(TRIP_CTES, "SELECT bike_id, start_time, start_date, trip_duration_seconds, trip_duration_min, "
                             "trip_duration, start_time_year_month, period_of_day, trip_distance_meters, start_lat_bucket, "
                             "start_lon_bucket, age, gender, user_type FROM staged_trips"),
    "band_trips": with_ctes(TRIP_CTES + [("matched_trips", "SELECT * FROM staged_trips"),
                                         ("banded", BANDED_TRIPS_SQL)],
                            "SELECT bike_id, start_time, trip_duration_min_range, trip_distance_range, age_range FROM banded"),
    "stage_weather": with_ctes(WEATHER_CTES, "SELECT time_readable, city_id, city_name, weather_main, weather_description, "
                               "temperature, humidity, pressure, wind_speed, wind_deg, city_latitude, city_longitude, "
                               "city_location FROM staged_weather"),
    "build_dim_weather": with_ctes(WEATHER_CTES, "SELECT * FROM dim_weather"),
    "match_trip_weather": with_ctes(TRIP_CTES + WEATHER_CTES + [("calendar", CALENDAR_SQL),
                                                                ("matched_trips", MATCHED_TRIPS_SQL)],
                                    "SELECT bike_id, start_time, dim_date_id_trip, scd_dim_weather_id, "
                                    "trip_weather_time_diff FROM matched_trips"),
    "load_fact_trips": with_ctes(FACT_CTES, "SELECT * FROM fact"),
    "report_kpis": with_ctes(FACT_CTES, "SELECT CAST(sum(trip_count) AS BIGINT) AS total_trips, sum(trip_distance_sum_km) "
                             "AS total_distance_km, CAST(trunc(sum(trip_distance_sum_km) / 768800) AS BIGINT) AS "
                             "moon_round_trips FROM fact"),
    "report_trips_by_age": with_ctes(FACT_CTES, "SELECT age_range, CAST(sum(trip_count) AS BIGINT) AS total_trips, "
                                     f"{_pos('age_range ASC NULLS LAST')} FROM fact GROUP BY age_range"),
    "report_trips_by_distance": with_ctes(FACT_CTES, "SELECT trip_distance_range, CAST(sum(trip_count) AS BIGINT) AS "
                                          f"total_trips, {_pos('trip_distance_range ASC NULLS LAST')} FROM fact "
                                          "GROUP BY trip_distance_range"),
    "report_trips_by_duration": with_ctes(FACT_CTES, "SELECT trip_duration_min_range, CAST(sum(trip_count) AS BIGINT) AS "
                                          f"total_trips, {_pos('sum(trip_count) DESC, trip_duration_min_range ASC NULLS LAST')} "
                                          "FROM fact GROUP BY trip_duration_min_range"),
    "report_trips_by_period": with_ctes(FACT_CTES, "SELECT period_of_day, CAST(sum(trip_count) AS BIGINT) AS total_trips, "
                                        "100.0 * sum(trip_count) / (SELECT sum(trip_count) FROM fact) AS share_pct, "
                                        f"{_pos('sum(trip_count) DESC, period_of_day ASC NULLS LAST')} FROM fact "
                                        "GROUP BY period_of_day"),
    "report_trips_by_weather": with_ctes(FACT_CTES, "SELECT w.weather_main, CAST(sum(f.trip_count) AS BIGINT) AS total_trips, "
                                         f"{_pos('sum(f.trip_count) DESC, w.weather_main ASC NULLS LAST')} FROM fact f "
                                         "LEFT JOIN dim_weather w ON f.scd_dim_weather_id = w.scd_dim_weather_id "
                                         "GROUP BY w.weather_main"),
    "report_trips_trend": with_ctes(FACT_CTES, "SELECT c.year, c.quarter, c.month, c.month_name, CAST(sum(f.trip_count) AS "
                                    "BIGINT) AS total_trips FROM fact f LEFT JOIN calendar c ON f.dim_date_id_trip = "
                                    "c.dim_date_id GROUP BY c.year, c.quarter, c.month, c.month_name"),
    "calendar_drill": with_ctes(FACT_CTES, "SELECT CASE grouping(c.year, c.quarter, c.month) WHEN 0 THEN 'month' WHEN 1 THEN "
                                "'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level, c.year, c.quarter, c.month, "
                                "CAST(sum(f.trip_count) AS BIGINT) AS total_trips, sum(f.trip_distance_sum_km) AS "
                                "total_distance_km FROM fact f LEFT JOIN calendar c ON f.dim_date_id_trip = c.dim_date_id "
                                "GROUP BY ROLLUP (c.year, c.quarter, c.month)"),
    "measure_query_slice": with_ctes(FACT_CTES, "SELECT c.year, c.month, c.month_name, w.weather_main, CAST(sum(f.trip_count) "
                                     "AS BIGINT) AS total_trips, sum(f.trip_distance_sum_km) AS total_distance_km, "
                                     "CAST(trunc(sum(f.trip_distance_sum_km) / 768800) AS BIGINT) AS moon_round_trips "
                                     "FROM fact f LEFT JOIN calendar c ON f.dim_date_id_trip = c.dim_date_id LEFT JOIN "
                                     "dim_weather w ON f.scd_dim_weather_id = w.scd_dim_weather_id WHERE f.user_type = "
                                     "'Subscriber' AND c.year = 2019 GROUP BY c.year, c.month, c.month_name, w.weather_main"),
    "age_band_by_gender": with_ctes(FACT_CTES, "SELECT age_range, gender, CAST(sum(trip_count) AS BIGINT) AS total_trips, "
                                    "sum(trip_distance_sum_km) AS total_distance_km, 100.0 * sum(trip_count) / (SELECT "
                                    "sum(trip_count) FROM fact) AS share_pct FROM fact GROUP BY age_range, gender"),
    "trips_by_weather_and_period": with_ctes(FACT_CTES, "SELECT w.weather_main, f.period_of_day, CAST(sum(f.trip_count) AS "
                                             "BIGINT) AS total_trips, sum(f.trip_distance_sum_km) / sum(f.trip_count) AS "
                                             "avg_distance_km FROM fact f LEFT JOIN dim_weather w ON f.scd_dim_weather_id "
                                             "= w.scd_dim_weather_id GROUP BY w.weather_main, f.period_of_day"),
    "user_type_share_by_month": with_ctes(FACT_CTES, "SELECT c.year, c.month, f.user_type, CAST(sum(f.trip_count) AS BIGINT) "
                                          "AS total_trips, 100.0 * sum(f.trip_count) / sum(sum(f.trip_count)) OVER "
                                          "(PARTITION BY c.year, c.month) AS share_pct FROM fact f LEFT JOIN calendar c ON "
                                          "f.dim_date_id_trip = c.dim_date_id GROUP BY c.year, c.month, f.user_type"),
    "bike_daily_usage": with_ctes(TRIP_CTES, "SELECT bike_id, start_date, CAST(count(*) AS BIGINT) AS trips, "
                                  "CAST(sum(trip_duration_seconds) AS BIGINT) AS ride_seconds, sum(trip_distance_meters) / "
                                  "1000.0 AS distance_km FROM staged_trips GROUP BY bike_id, start_date"),
}


# Bronze and history ---------------------------------------------------------------------------

_TRIP_COLS = ["tripduration", "starttime", "stoptime", "start_station_id", "start_station_name",
              "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
              "end_station_latitude", "end_station_longitude", "bikeid", "usertype", "birth_year", "gender",
              "meta_filename"]
_TRIP_SELECT = ", ".join(_TRIP_COLS)

BRONZE_TRIPS_SQL = f"""
SELECT {_TRIP_SELECT} FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.starttime, r.bikeid ORDER BY f.fp DESC,
         {", ".join("r." + c + " ASC NULLS FIRST" for c in _TRIP_COLS)}) AS rn
  FROM trip_raw r JOIN (
    SELECT file_name, max(file_path) AS fp FROM landing_files
    WHERE container = 'trips' AND ends_with(file_name, '.csv') GROUP BY file_name) f
  ON r.meta_filename = f.file_name
  WHERE r.starttime IS NOT NULL AND r.bikeid IS NOT NULL
) WHERE rn = 1
"""

_EQ = " AND ".join(f"c.{c} IS NOT DISTINCT FROM b.{c}" for c in _TRIP_COLS)
_STATION = "TRY_CAST(trunc(TRY_CAST({} AS DOUBLE)) AS INTEGER)"

CLASSIFY_SQL = f"""
SELECT starttime, bikeid, CASE WHEN NOT has_b THEN 'missing' WHEN all_eq THEN 'unchanged' ELSE 'changed' END AS change
FROM (
  SELECT c.starttime, c.bikeid, bool_or(b.starttime IS NOT NULL) AS has_b,
         bool_and(b.starttime IS NOT NULL AND {_EQ}) AS all_eq
  FROM cur c LEFT JOIN bronze_trips b ON c.starttime = b.starttime AND c.bikeid = b.bikeid
  GROUP BY c.starttime, c.bikeid)
UNION ALL
SELECT b.starttime, b.bikeid, 'new' FROM bronze_trips b
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.starttime = b.starttime AND c.bikeid = b.bikeid)
"""

_CUR = ("cur", "SELECT * FROM trip_history WHERE scd_is_current AND starttime IS NOT NULL AND bikeid IS NOT NULL")
_BRONZE = [("bronze_trips", BRONZE_TRIPS_SQL)]
_WEATHER_ONLY = [("bronze_weather", BRONZE_WEATHER_SQL)]
_CONTENT = ", ".join(c for c in _TRIP_COLS if c != "meta_filename")

ORACLE_SQL.update({
    "stream_ingest_trips": with_ctes(_BRONZE, "SELECT * FROM bronze_trips"),
    "rows_per_file": with_ctes(_BRONZE, "SELECT meta_filename, CAST(count(*) AS BIGINT) AS row_count FROM bronze_trips "
                               "GROUP BY meta_filename"),
    "busiest_start_stations": with_ctes(_BRONZE + [("s", f"SELECT {_STATION.format('start_station_id')} AS station_id, "
                                                    "CAST(count(*) AS BIGINT) AS trips FROM bronze_trips GROUP BY 1")],
                                        "SELECT * FROM (SELECT station_id, trips, CAST(row_number() OVER (ORDER BY trips "
                                        "DESC, station_id) AS INTEGER) AS rank FROM s WHERE station_id IS NOT NULL) "
                                        "WHERE rank <= 20"),
    "station_flow_top_pairs": with_ctes(_BRONZE + [("p", f"SELECT {_STATION.format('start_station_id')} AS start_station_id, "
                                                    f"{_STATION.format('end_station_id')} AS end_station_id, "
                                                    "CAST(count(*) AS BIGINT) AS trips FROM bronze_trips GROUP BY 1, 2")],
                                        "SELECT * FROM (SELECT start_station_id, end_station_id, trips, CAST(row_number() "
                                        "OVER (ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank "
                                        "FROM p WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL) "
                                        "WHERE rank <= 50"),
    "classify_trip_changes": with_ctes(_BRONZE + [_CUR], CLASSIFY_SQL),
    "duplicate_trip_versions": with_ctes(
        [("r", "SELECT * FROM trip_raw WHERE starttime IS NOT NULL AND bikeid IS NOT NULL"),
         ("v", f"SELECT starttime, bikeid, CAST(count(*) AS BIGINT) AS versions FROM (SELECT DISTINCT {_CONTENT} FROM r) "
               "GROUP BY starttime, bikeid")],
        "SELECT r.starttime, r.bikeid, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT r.meta_filename) AS "
        "BIGINT) AS files, any_value(v.versions) AS versions FROM r JOIN v ON r.starttime = v.starttime AND r.bikeid = "
        "v.bikeid GROUP BY r.starttime, r.bikeid HAVING count(*) >= 2"),
    "scd_current_conflicts": with_ctes([_CUR], "SELECT starttime, bikeid, CAST(count(*) AS BIGINT) AS current_versions, "
                                       "CAST(count(DISTINCT scd_key) AS BIGINT) AS distinct_scd_keys FROM cur GROUP BY "
                                       "starttime, bikeid HAVING count(*) >= 2"),
    "trips_as_of": "SELECT * FROM trip_history WHERE scd_start_timestamp <= TIMESTAMP '2019-03-15 00:00:00' AND "
                   "(scd_end_timestamp IS NULL OR TIMESTAMP '2019-03-15 00:00:00' < scd_end_timestamp)",
    "stream_ingest_weather": with_ctes(_WEATHER_ONLY, "SELECT * FROM bronze_weather"),
    "weather_key_collisions": with_ctes(
        _WEATHER_ONLY + [("w", "SELECT * FROM weather_raw WHERE time_readable IS NOT NULL"),
                         ("v", f"SELECT time_readable, count(*) AS versions FROM (SELECT DISTINCT {', '.join(_WEATHER_COLS)} "
                               "FROM w) GROUP BY time_readable")],
        "SELECT w.time_readable, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT w.city_id) AS BIGINT) AS "
        "cities, any_value(b.city_id) AS kept_city_id FROM w JOIN v ON w.time_readable = v.time_readable LEFT JOIN "
        "bronze_weather b ON b.time_readable = w.time_readable GROUP BY w.time_readable HAVING count(*) >= 2 AND "
        "any_value(v.versions) >= 2"),
    "landing_file_status": with_ctes(_BRONZE, """
SELECT f.file_path, f.file_name, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows, CAST(coalesce(b.n, 0) AS BIGINT) AS bronze_rows,
       CASE WHEN NOT ends_with(f.file_name, '.csv') THEN 'not_data' WHEN coalesce(l.n, 0) = 0 THEN 'empty'
            WHEN coalesce(b.n, 0) > 0 THEN 'loaded' ELSE 'superseded' END AS status
FROM landing_files f
LEFT JOIN (SELECT meta_filename, count(*) AS n FROM trip_raw GROUP BY 1) l ON l.meta_filename = f.file_name
LEFT JOIN (SELECT meta_filename, count(*) AS n FROM bronze_trips GROUP BY 1) b ON b.meta_filename = f.file_name
WHERE f.container = 'trips'"""),
})


# SCD2 runs, written as joins ------------------------------------------------------------------

_RUN = "TIMESTAMP '2020-02-01 00:00:00'"
_MS = 1580515200000
_HCOLS = ["scd_key"] + _TRIP_COLS + ["scd_start_timestamp", "scd_end_timestamp", "scd_is_current"]
_EQ_HB = " AND ".join(f"h.{c} IS NOT DISTINCT FROM b.{c}" for c in _TRIP_COLS)
_IN_WINDOW = ("coalesce(TRY_CAST({t}.starttime AS TIMESTAMP) BETWEEN TIMESTAMP '2019-04-20 00:00:00' "
              "AND TIMESTAMP '2019-05-20 00:00:00', false)")


def _scd_run_sql(windowed: bool) -> str:
    inw = (lambda t: _IN_WINDOW.format(t=t)) if windowed else (lambda t: "true")
    rep_ms = _MS + 1 if windowed else _MS
    cols = ", ".join(f"h.{c}" for c in _HCOLS)
    bcols = ", ".join(f"b.{c}" for c in _TRIP_COLS)
    absent = "" if windowed else f"""
UNION ALL SELECT {cols} FROM hist h WHERE h.scd_is_current AND (h.starttime IS NULL OR h.bikeid IS NULL)
UNION ALL SELECT {cols} FROM cur h WHERE NOT EXISTS (SELECT 1 FROM src b WHERE b.starttime = h.starttime AND b.bikeid = h.bikeid)"""
    return f"""
WITH hist AS (SELECT {", ".join(_HCOLS)} FROM trip_history),
src AS (SELECT * FROM bronze_trips b WHERE {inw('b')}),
cur AS (SELECT * FROM hist h WHERE h.scd_is_current AND {inw('h')} AND h.starttime IS NOT NULL AND h.bikeid IS NOT NULL),
cmp AS (SELECT h.*, EXISTS (SELECT 1 FROM src b WHERE b.starttime = h.starttime AND b.bikeid = h.bikeid AND {_EQ_HB}) AS same,
               EXISTS (SELECT 1 FROM src b WHERE b.starttime = h.starttime AND b.bikeid = h.bikeid) AS has_src
        FROM cur h)
SELECT {cols} FROM hist h WHERE NOT (h.scd_is_current AND {inw('h')})
UNION ALL SELECT {", ".join(f"h.{c}" for c in _HCOLS)} FROM cmp h WHERE h.same
UNION ALL SELECT {", ".join(f"h.{c}" for c in ["scd_key"] + _TRIP_COLS + ["scd_start_timestamp"])}, {_RUN}, false
          FROM cmp h WHERE h.has_src AND NOT h.same
UNION ALL SELECT concat_ws('-', b.starttime, b.bikeid, '{_MS}'), {bcols}, {_RUN}, CAST(NULL AS TIMESTAMP), true
          FROM src b WHERE NOT EXISTS (SELECT 1 FROM cur h WHERE h.starttime = b.starttime AND h.bikeid = b.bikeid)
UNION ALL SELECT concat_ws('-', b.starttime, b.bikeid, '{rep_ms}'), {bcols}, {_RUN}, CAST(NULL AS TIMESTAMP), true
          FROM src b WHERE EXISTS (SELECT 1 FROM cmp h WHERE h.starttime = b.starttime AND h.bikeid = b.bikeid
                                   AND h.has_src AND NOT h.same){absent}
"""


_COMPARED = [c for c in _TRIP_COLS if c not in ("starttime", "bikeid")]

TRIP_CORRECTION_DIFF_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY starttime, bikeid ORDER BY scd_start_timestamp, scd_key) AS n
  FROM trip_history WHERE starttime IS NOT NULL AND bikeid IS NOT NULL)
""" + "\nUNION ALL\n".join(
    f"SELECT a.starttime, a.bikeid, b.scd_start_timestamp AS changed_at, '{c}' AS column_name, a.{c} AS old_value, "
    f"b.{c} AS new_value FROM v a JOIN v b ON a.starttime = b.starttime AND a.bikeid = b.bikeid AND b.n = a.n + 1 "
    f"WHERE a.{c} IS DISTINCT FROM b.{c}" for c in _COMPARED)

STATION_DIRECTORY_SQL = f"""
WITH app AS (
  SELECT {_STATION.format('start_station_id')} AS station_id, start_station_name AS name,
         TRY_CAST(start_station_latitude AS DECIMAL(9,6)) AS lat, TRY_CAST(start_station_longitude AS DECIMAL(9,6)) AS lon,
         TRY_CAST(starttime AS TIMESTAMP) AS ts, 'start' AS role FROM bronze_trips
  UNION ALL
  SELECT {_STATION.format('end_station_id')}, end_station_name, TRY_CAST(end_station_latitude AS DECIMAL(9,6)),
         TRY_CAST(end_station_longitude AS DECIMAL(9,6)), TRY_CAST(starttime AS TIMESTAMP), 'end' FROM bronze_trips),
ranked AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts DESC NULLS LAST, name ASC NULLS LAST,
                                        lat ASC NULLS FIRST, lon ASC NULLS FIRST) AS rn
           FROM app WHERE station_id IS NOT NULL)
SELECT station_id, any_value(name) FILTER (WHERE rn = 1) AS station_name,
       any_value(lat) FILTER (WHERE rn = 1) AS latitude, any_value(lon) FILTER (WHERE rn = 1) AS longitude,
       CAST(count(*) FILTER (WHERE role = 'start') AS BIGINT) AS trips_started,
       CAST(count(*) FILTER (WHERE role = 'end') AS BIGINT) AS trips_ended,
       CAST(count(DISTINCT name) AS BIGINT) AS names
FROM ranked GROUP BY station_id
"""

_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
_INT_COLS = ["tripduration", "start_station_id", "end_station_id", "bikeid", "birth_year", "gender"]
_TIME_COLS = ["starttime", "stoptime"]
_COORD_COLS = ["start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"]


def _fails(c: str) -> str | None:
    if c in _INT_COLS:
        return f"({c} IS NOT NULL AND NOT (regexp_full_match({c}, '{_NUM}') AND {_int(c)} IS NOT NULL))"
    if c in _TIME_COLS:
        return f"({c} IS NOT NULL AND NOT (regexp_full_match({c}, '{_TIME}') AND TRY_CAST({c} AS TIMESTAMP) IS NOT NULL))"
    if c in _COORD_COLS:
        return (f"({c} IS NOT NULL AND NOT (regexp_full_match({c}, '{_NUM}') AND "
                f"TRY_CAST({c} AS DECIMAL(9,6)) IS NOT NULL))")
    return None


QUARANTINE_SQL = "SELECT * FROM (SELECT *, CASE WHEN starttime IS NULL OR bikeid IS NULL THEN 'null_key' " + " ".join(
    f"WHEN {_fails(c)} THEN '{c}'" for c in _TRIP_COLS if _fails(c)) + " END AS reason FROM trip_raw) WHERE reason IS NOT NULL"

PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, "
    + (f"CAST(count(*) FILTER (WHERE {_fails(c)}) AS BIGINT)" if _fails(c) else "CAST(NULL AS BIGINT)")
    + f" AS bad_count, min({c}) AS min_text, max({c}) AS max_text FROM trip_raw" for c in _TRIP_COLS)

_MARK = ("CASE WHEN upper(trim(increment_unit)) = 'DAY' THEN CAST(last_extracted_date AS TIMESTAMP) "
         "ELSE last_extracted_timestamp END")

STEP_WATERMARK_SQL = f"""
SELECT entity_name,
  CASE WHEN ok AND u = 'DAY' THEN last_extracted_date + INTERVAL 1 DAY ELSE last_extracted_date END::DATE AS last_extracted_date,
  CASE WHEN ok AND u = 'HOUR' THEN last_extracted_timestamp + INTERVAL 1 HOUR
       WHEN ok AND u = 'SECOND' THEN last_extracted_timestamp + INTERVAL 1 SECOND
       ELSE last_extracted_timestamp END AS last_extracted_timestamp,
  increment_unit, CASE WHEN ok THEN {_RUN} ELSE last_updated_at END AS last_updated_at,
  CASE WHEN ok THEN 'ok' ELSE 'error' END AS status
FROM (SELECT *, upper(trim(increment_unit)) AS u,
        (upper(trim(increment_unit)) = 'DAY' AND last_extracted_date IS NOT NULL)
        OR (upper(trim(increment_unit)) IN ('HOUR', 'SECOND') AND last_extracted_timestamp IS NOT NULL) AS ok
      FROM extract_marks)
"""

INITIALIZE_WATERMARKS_SQL = f"""
SELECT * FROM extract_marks
UNION ALL
SELECT s.e, CAST(NULL AS DATE), TIMESTAMP '1900-01-01 00:00:00', 'SECOND', {_RUN}
FROM (VALUES ('dim_weather'), ('fact_trips'), ('dim_date')) s(e)
WHERE s.e NOT IN (SELECT entity_name FROM extract_marks)
"""

LATE_TRIP_ROWS_SQL = f"""
SELECT r.starttime, r.bikeid, r.meta_filename, f.modified_at
FROM trip_raw r JOIN landing_files f ON f.file_name = r.meta_filename,
     (SELECT {_MARK} AS w, last_updated_at AS loaded FROM extract_marks WHERE entity_name = 'fact_trips') m
WHERE f.modified_at > m.loaded AND TRY_CAST(r.starttime AS TIMESTAMP) IS NOT NULL
  AND TRY_CAST(r.starttime AS TIMESTAMP) <= m.w
"""

WEATHER_DAILY_SUMMARY_SQL = """
SELECT s.date_readable, s.city_id, s.observations, s.min_celsius, s.max_celsius, s.avg_celsius, s.avg_humidity,
       m.weather_main AS main_condition
FROM (SELECT date_readable, city_id, CAST(count(*) AS BIGINT) AS observations, min(temperature_celsius) AS min_celsius,
             max(temperature_celsius) AS max_celsius, avg(temperature_celsius) AS avg_celsius,
             avg(humidity) AS avg_humidity FROM dim_weather GROUP BY date_readable, city_id) s
LEFT JOIN (SELECT * FROM (SELECT date_readable, city_id, weather_main, row_number() OVER (
               PARTITION BY date_readable, city_id ORDER BY count(*) DESC, weather_main) AS rn
           FROM dim_weather WHERE weather_main IS NOT NULL GROUP BY date_readable, city_id, weather_main) WHERE rn = 1) m
  ON m.date_readable IS NOT DISTINCT FROM s.date_readable AND m.city_id IS NOT DISTINCT FROM s.city_id
"""

WEATHER_COVERAGE_SQL = """
SELECT c.date, CAST(count(w.time_readable) AS BIGINT) AS observations,
       CAST(count(DISTINCT hour(w.time_readable)) AS BIGINT) AS hours_covered,
       min(w.time_readable) AS first_time, max(w.time_readable) AS last_time
FROM calendar c LEFT JOIN dim_weather w ON w.date_readable = c.date GROUP BY c.date
"""

MATCH_QUALITY_SQL = """
SELECT start_date, CAST(count(*) AS BIGINT) AS trips,
  CAST(count(*) FILTER (WHERE scd_dim_weather_id IS NOT NULL AND weather_time BETWEEN start_time - INTERVAL 31 MINUTE
                        AND start_time + INTERVAL 31 MINUTE) AS BIGINT) AS near,
  CAST(count(*) FILTER (WHERE scd_dim_weather_id IS NOT NULL AND NOT (weather_time BETWEEN start_time - INTERVAL 31 MINUTE
                        AND start_time + INTERVAL 31 MINUTE)) AS BIGINT) AS fallback,
  CAST(count(*) FILTER (WHERE scd_dim_weather_id IS NULL) AS BIGINT) AS none
FROM matched_trips GROUP BY start_date
"""

RECONCILE_SQL = """
SELECT coalesce(s.k, f.k) AS dim_date_id_trip, CAST(coalesce(s.n, 0) AS BIGINT) AS staged_trips,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fact_trips, CAST(coalesce(s.n, 0) - coalesce(f.n, 0) AS BIGINT) AS difference
FROM (SELECT dim_date_id_trip AS k, count(*) AS n FROM matched_trips GROUP BY 1) s
FULL OUTER JOIN (SELECT dim_date_id_trip AS k, sum(trip_count) AS n FROM fact GROUP BY 1) f
  ON s.k IS NOT DISTINCT FROM f.k
"""

SANITY_SQL = """
SELECT bike_id, start_time, rule FROM (
  SELECT bike_id, start_time, 'stop_before_start' AS rule FROM staged_trips WHERE stop_time < start_time
  UNION ALL SELECT bike_id, start_time, 'duration_mismatch' FROM staged_trips
    WHERE abs(epoch_us(stop_time) - epoch_us(start_time) - trip_duration_seconds * 1000000.0) > 1000000
  UNION ALL SELECT bike_id, start_time, 'over_one_day' FROM staged_trips WHERE trip_duration_seconds > 86400
  UNION ALL SELECT bike_id, start_time, 'outside_calendar' FROM staged_trips
    WHERE start_date IS NULL OR start_date NOT BETWEEN DATE '2018-01-01' AND DATE '2020-01-31'
  UNION ALL SELECT bike_id, start_time, 'distance_over_50km' FROM staged_trips WHERE trip_distance_meters > 50000
  UNION ALL SELECT bike_id, start_time, 'age_out_of_range' FROM staged_trips WHERE age < 0 OR age > 100)
"""



def _with_bronze(body: str) -> str:
    """Prefix the bronze trips CTE to a statement that starts with its own WITH."""
    return "WITH bronze_trips AS (\n" + BRONZE_TRIPS_SQL + "\n),\n" + body.strip().removeprefix("WITH ")


ORACLE_SQL.update({
    "snapshot_trips_window": _with_bronze(_scd_run_sql(True)),
    "snapshot_trips_merge": _with_bronze(_scd_run_sql(False)),
    "snapshot_trips_initial": with_ctes(_BRONZE, f"SELECT concat_ws('-', starttime, bikeid, '{_MS}') AS scd_key, "
                                        f"{_TRIP_SELECT}, {_RUN} AS scd_start_timestamp, CAST(NULL AS TIMESTAMP) AS "
                                        "scd_end_timestamp, true AS scd_is_current FROM bronze_trips b WHERE "
                                        + _IN_WINDOW.format(t="b")),
    "snapshot_weather_initial": with_ctes([("bronze_weather", BRONZE_WEATHER_SQL), ("weather_history", WEATHER_HISTORY_SQL)],
                                          f"SELECT concat_ws('-', time_readable, '{_MS}') AS scd_key, "
                                          f"{', '.join(_WEATHER_COLS)}, {_RUN} AS scd_start_timestamp, CAST(NULL AS "
                                          "TIMESTAMP) AS scd_end_timestamp, true AS scd_is_current FROM weather_history"),
    "trip_correction_diff": TRIP_CORRECTION_DIFF_SQL,
    "station_directory": _with_bronze(STATION_DIRECTORY_SQL),
    "step_watermark": STEP_WATERMARK_SQL,
    "initialize_watermarks": INITIALIZE_WATERMARKS_SQL,
    "late_trip_rows": LATE_TRIP_ROWS_SQL,
    "weather_daily_summary": with_ctes(WEATHER_CTES, WEATHER_DAILY_SUMMARY_SQL),
    "weather_coverage_by_day": with_ctes(WEATHER_CTES + [("calendar", CALENDAR_SQL)], WEATHER_COVERAGE_SQL),
    "match_quality_by_day": with_ctes(FACT_CTES, MATCH_QUALITY_SQL),
    "reconcile_fact_totals": with_ctes(FACT_CTES, RECONCILE_SQL),
    "trip_sanity_violations": with_ctes(TRIP_CTES, SANITY_SQL),
    "load_dim_date": CALENDAR_SQL,
    "incremental_extract_trips": with_ctes(TRIP_CTES, f"SELECT bike_id, start_time FROM staged_trips WHERE start_time > "
                                           f"(SELECT {_MARK} FROM extract_marks WHERE entity_name = 'fact_trips')"),
})


# Trip fact kept by the stream: staged from bronze rows, later landing files winning ----------------

STAGED_BRONZE_TYPED_SQL = STAGED_TRIPS_TYPED_SQL.replace(
    "scd_key, scd_start_timestamp\nFROM trip_history WHERE scd_is_current",
    "meta_filename AS scd_key, CAST(NULL AS TIMESTAMP) AS scd_start_timestamp, f.fp\n"
    "FROM bronze_trips b LEFT JOIN (SELECT file_name, max(file_path) AS fp FROM landing_files WHERE container = 'trips' "
    "AND ends_with(file_name, '.csv') GROUP BY file_name) f ON b.meta_filename = f.file_name")
STAGED_BRONZE_SQL = STAGED_TRIPS_SQL.replace("ORDER BY scd_start_timestamp DESC NULLS LAST,", "ORDER BY fp DESC NULLS LAST,")
STREAM_FACT_CTES = ([("bronze_trips", BRONZE_TRIPS_SQL), ("staged_typed", STAGED_BRONZE_TYPED_SQL),
                     ("staged_trips", STAGED_BRONZE_SQL)] + WEATHER_CTES +
                    [("calendar", CALENDAR_SQL), ("matched_trips", MATCHED_TRIPS_SQL), ("banded_trips", BANDED_TRIPS_SQL),
                     ("fact", FACT_TRIPS_SQL)])
ORACLE_SQL["stream_fact_trips"] = with_ctes(STREAM_FACT_CTES, "SELECT * FROM fact")
ORACLE_SQL["stream_snapshot_trips"] = ORACLE_SQL["snapshot_trips_merge"]
ORACLE_SQL["stream_hourly_departures"] = """
SELECT CAST(date_trunc('hour', TRY_CAST(starttime AS TIMESTAMP)) AS TIMESTAMP) AS hour_start,
       TRY_CAST(trunc(TRY_CAST(start_station_id AS DOUBLE)) AS INTEGER) AS start_station_id,
       CAST(count(DISTINCT (starttime, bikeid)) AS BIGINT) AS trips
FROM trip_raw
WHERE TRY_CAST(starttime AS TIMESTAMP) IS NOT NULL AND bikeid IS NOT NULL
  AND TRY_CAST(trunc(TRY_CAST(start_station_id AS DOUBLE)) AS INTEGER) IS NOT NULL
GROUP BY 1, 2
"""


# Facts over other histories, restatements and control tables ------------------------------------

_TRIP_CHAIN = ["staged_typed", "staged_trips", "matched_trips", "banded_trips", "fact"]


def fact_ctes_over(history: str, prefix: str) -> list[tuple[str, str]]:
    """The trip chain (staging to fact) over another history table, its sub-queries renamed by `prefix`."""
    chain = [("staged_typed", STAGED_TRIPS_TYPED_SQL), ("staged_trips", STAGED_TRIPS_SQL),
             ("matched_trips", MATCHED_TRIPS_SQL), ("banded_trips", BANDED_TRIPS_SQL), ("fact", FACT_TRIPS_SQL)]
    out = []
    for name, sql in chain:
        body = sql.replace("FROM trip_history WHERE scd_is_current", f"FROM {history} WHERE scd_is_current")
        for other in _TRIP_CHAIN:
            body = re.sub(rf"\b{other}\b", f"{prefix}{other}", body)
        out.append((f"{prefix}{name}", body))
    return out


def _scd_run_ctes(windowed: bool, name: str) -> list[tuple[str, str]]:
    return [(name, _scd_run_sql(windowed).strip())]


_SHARED = WEATHER_CTES + [("calendar", CALENDAR_SQL)]
_FACT_SELECT = ", ".join(["trip_count", "dim_date_id_trip", "max_start_time", "scd_dim_weather_id",
                          "trip_duration_min_range", "period_of_day", "trip_distance_range", "trip_distance_sum_km",
                          "user_type", "age_range", "gender"])

SNAPSHOT_CHANGE_METRICS_SQL = f"""
WITH bronze_trips AS ({BRONZE_TRIPS_SQL}),
hist AS (SELECT * FROM trip_history),
src AS (SELECT * FROM bronze_trips b WHERE {_IN_WINDOW.format(t='b')}),
cur AS (SELECT * FROM hist h WHERE h.scd_is_current AND {_IN_WINDOW.format(t='h')} AND h.starttime IS NOT NULL
        AND h.bikeid IS NOT NULL),
cmp AS (SELECT h.*, EXISTS (SELECT 1 FROM src b WHERE b.starttime = h.starttime AND b.bikeid = h.bikeid AND {_EQ_HB}) AS same,
               EXISTS (SELECT 1 FROM src b WHERE b.starttime = h.starttime AND b.bikeid = h.bikeid) AS has_src FROM cur h)
SELECT
  (SELECT count(*) FROM src) AS source_in_window,
  (SELECT count(*) FROM bronze_trips b WHERE NOT {_IN_WINDOW.format(t='b')}) AS source_outside_window,
  (SELECT count(*) FROM hist h WHERE NOT {_IN_WINDOW.format(t='h')}) AS history_outside_window,
  (SELECT count(*) FROM src b WHERE NOT EXISTS (SELECT 1 FROM cur h WHERE h.starttime = b.starttime AND h.bikeid = b.bikeid)) AS new_keys,
  (SELECT count(*) FROM src b WHERE EXISTS (SELECT 1 FROM cmp h WHERE h.starttime = b.starttime AND h.bikeid = b.bikeid
                                            AND h.has_src AND NOT h.same)) AS changed_keys,
  (SELECT count(*) FROM cmp WHERE same) AS unchanged_rows,
  (SELECT count(*) FROM cmp WHERE NOT has_src)
    + (SELECT count(*) FROM hist h WHERE h.scd_is_current AND {_IN_WINDOW.format(t='h')}
       AND (h.starttime IS NULL OR h.bikeid IS NULL)) AS dropped_rows
"""

ORACLE_SQL.update({
    "snapshot_change_metrics": SNAPSHOT_CHANGE_METRICS_SQL,
    "star_trips": with_ctes(FACT_CTES, f"SELECT f.*, c.date, c.year, c.quarter, c.month_name, w.weather_main, "
                            "w.weather_detail, w.temperature_celsius FROM fact f LEFT JOIN calendar c ON "
                            "f.dim_date_id_trip = c.dim_date_id LEFT JOIN dim_weather w ON "
                            "f.scd_dim_weather_id = w.scd_dim_weather_id"),
    "report_calendar_slicer": with_ctes([("calendar", CALENDAR_SQL)],
                                        "SELECT DISTINCT year, quarter, month, month_name FROM calendar"),
    "commit_watermarks": with_ctes(FACT_CTES, f"""
SELECT * FROM extract_marks WHERE entity_name NOT IN ('dim_weather', 'fact_trips')
UNION ALL SELECT 'dim_weather', CAST(NULL AS DATE), (SELECT max(TRY_CAST(time_readable AS TIMESTAMP)) FROM weather_history),
                 'SECOND', {_RUN}
UNION ALL SELECT 'fact_trips', CAST(NULL AS DATE), (SELECT max(max_start_time) FROM fact), 'SECOND', {_RUN}"""),
    "freshness_report": with_ctes(TRIP_CTES + WEATHER_CTES, f"""
SELECT entity_name, {_MARK} AS watermark,
       CASE entity_name WHEN 'dim_weather' THEN (SELECT max(TRY_CAST(time_readable AS TIMESTAMP)) FROM weather_history)
                        WHEN 'fact_trips' THEN (SELECT max(start_time) FROM staged_trips) END AS source_max,
       (epoch_us(CASE entity_name WHEN 'dim_weather' THEN (SELECT max(TRY_CAST(time_readable AS TIMESTAMP)) FROM weather_history)
                  WHEN 'fact_trips' THEN (SELECT max(start_time) FROM staged_trips) END) - epoch_us({_MARK})) / 3600000000.0
         AS lag_hours
FROM extract_marks"""),
})

_OLD = fact_ctes_over("trip_history", "old_")
_MARCH = "dim_date_id_trip BETWEEN '20190301' AND '20190331'"
_WM = "(SELECT last_extracted_timestamp FROM extract_marks WHERE entity_name = 'fact_trips')"
_LOOKBACK_DAYS = "('20190413', '20190414', '20190415', '20190416', '20190417', '20190418', '20190419')"

ORACLE_SQL.update({
    "refresh_mart": with_ctes(_BRONZE + _SHARED + [("new_history", _scd_run_sql(True))]
                              + fact_ctes_over("new_history", "new_"), f"SELECT {_FACT_SELECT} FROM new_fact"),
    "restate_fact_days": with_ctes(
        _BRONZE + _SHARED + _OLD + [("merged_history", _scd_run_sql(False))] + fact_ctes_over("merged_history", "new_"),
        f"SELECT {_FACT_SELECT} FROM old_fact WHERE dim_date_id_trip IS NULL OR NOT ({_MARCH}) "
        f"UNION ALL SELECT {_FACT_SELECT} FROM new_fact WHERE {_MARCH}"),
    "lookback_fact_reload": with_ctes(
        _BRONZE + _SHARED + _OLD + [("merged_history", _scd_run_sql(False))] + fact_ctes_over("merged_history", "new_")
        + [("reloaded", f"SELECT DISTINCT dim_date_id_trip AS d FROM new_banded_trips WHERE start_time > {_WM} "
                        f"UNION SELECT * FROM (VALUES {', '.join(f'({x})' for x in _LOOKBACK_DAYS.strip('()').split(', '))}) v(d)")],
        f"SELECT {_FACT_SELECT} FROM old_fact o WHERE NOT EXISTS (SELECT 1 FROM reloaded r WHERE r.d IS NOT DISTINCT FROM "
        f"o.dim_date_id_trip) UNION ALL SELECT {_FACT_SELECT} FROM new_fact n WHERE EXISTS (SELECT 1 FROM reloaded r "
        f"WHERE r.d IS NOT DISTINCT FROM n.dim_date_id_trip)"),
})

SNAPSHOT_ALL_SPECS_SQL = with_ctes(_BRONZE + [("weather_bronze", BRONZE_WEATHER_SQL), ("new_history", _scd_run_sql(True))], """
, cursors AS (
  SELECT 'trip_raw' AS t, (SELECT max(TRY_CAST(starttime AS TIMESTAMP)) FROM new_history) AS m
  UNION ALL SELECT 'weather_raw', (SELECT max(TRY_CAST(time_readable AS TIMESTAMP)) FROM weather_bronze b, (
      SELECT extract_timestamp_from AS lo, extract_timestamp_from + to_days(extract_range_in_days) AS hi
      FROM snapshot_specs WHERE source_table_name = 'weather_raw') s
    WHERE TRY_CAST(b.time_readable AS TIMESTAMP) BETWEEN s.lo AND s.hi))
SELECT p.bronze_lakehouse_name, p.silver_warehouse_name, p.source_table_name, p.key_columns, p.timestamp_column_name,
       CASE WHEN p.is_active AND p.timestamp_column_name IS NOT NULL THEN c.m ELSE p.extract_timestamp_from END
         AS extract_timestamp_from,
       p.extract_range_in_days, p.is_active,
       CASE WHEN p.is_active AND p.timestamp_column_name IS NOT NULL THEN TIMESTAMP '2020-02-01 00:00:00'
            ELSE p.last_updated_at END AS last_updated_at
FROM snapshot_specs p LEFT JOIN cursors c ON c.t = p.source_table_name
""")
ORACLE_SQL["snapshot_all_specs"] = SNAPSHOT_ALL_SPECS_SQL


#: Published tables with their rows, repeated keys and fact rows without a dimension row.
PUBLISH_GOLD_SQL = """
SELECT 'dim_date' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT dim_date_id) AS duplicate_keys,
       CAST(NULL AS BIGINT) AS rows_without_day, CAST(NULL AS BIGINT) AS rows_without_weather FROM calendar
UNION ALL
SELECT 'dim_weather', (SELECT count(*) FROM dim_weather),
       (SELECT count(*) FROM (SELECT 1 FROM dim_weather GROUP BY scd_dim_weather_id HAVING count(*) > 1)), NULL, NULL
UNION ALL
SELECT 'fact_trips', (SELECT count(*) FROM fact), 0,
       (SELECT count(*) FROM fact WHERE dim_date_id_trip IS NULL OR dim_date_id_trip NOT IN (SELECT dim_date_id FROM calendar)),
       (SELECT count(*) FROM fact WHERE scd_dim_weather_id IS NULL
                                     OR scd_dim_weather_id NOT IN (SELECT scd_dim_weather_id FROM dim_weather))
"""

#: Trip points with the coordinate texts as stored.
TRIP_POINTS_SQL = STAGED_TRIPS_TYPED_SQL.replace(
    "scd_start_timestamp\nFROM", "scd_start_timestamp,\n       'POINT(' || t.start_station_longitude || ' ' || t.start_station_latitude || ')' AS start_location,"
    "\n       'POINT(' || t.end_station_longitude || ' ' || t.end_station_latitude || ')' AS end_location\nFROM").replace(
    "FROM trip_history WHERE", "FROM trip_history t WHERE")

#: Current versions put in order; each but the last ends where the next starts.
REPAIR_HISTORY_SQL = f"""
WITH rows AS (SELECT DISTINCT {", ".join(_HCOLS)} FROM trip_history),
ranked AS (
  SELECT *, lead(scd_start_timestamp) OVER w AS next_start, row_number() OVER w < count(*) OVER (PARTITION BY starttime, bikeid) AS closed
  FROM rows WHERE scd_is_current AND starttime IS NOT NULL AND bikeid IS NOT NULL
  WINDOW w AS (PARTITION BY starttime, bikeid ORDER BY scd_start_timestamp NULLS FIRST, scd_key NULLS FIRST)
)
SELECT * FROM rows WHERE (scd_is_current AND starttime IS NOT NULL AND bikeid IS NOT NULL) IS NOT TRUE
UNION
SELECT {", ".join(_HCOLS[:-2])}, CASE WHEN closed THEN next_start ELSE scd_end_timestamp END, NOT closed FROM ranked
"""

#: Trips that start elsewhere than the bike's previous trip ended.
BIKE_MOVES_SQL = f"""
SELECT station_id, month, CAST(sum(away) AS BIGINT) AS moved_away, CAST(sum(1 - away) AS BIGINT) AS moved_here FROM (
  SELECT unnest([left_at, from_station]) AS station_id, unnest([1, 0]) AS away, strftime(start, '%Y%m') AS month FROM (
    SELECT *, lag(to_station) OVER (PARTITION BY bike ORDER BY start, starttime, bikeid) AS left_at FROM (
      SELECT {_int("bikeid")} AS bike, TRY_CAST(starttime AS TIMESTAMP) AS start, starttime, bikeid,
             {_int("start_station_id")} AS from_station, {_int("end_station_id")} AS to_station FROM bronze_trips)
    WHERE bike IS NOT NULL AND start IS NOT NULL) WHERE left_at <> from_station)
GROUP BY station_id, month
"""

ORACLE_SQL.update({
    "publish_gold_tables": with_ctes(FACT_CTES, PUBLISH_GOLD_SQL),
    "export_trip_points": with_ctes([("typed", TRIP_POINTS_SQL)], f"""
SELECT bike_id, start_time, stop_time, start_station_id, start_location, end_station_id, end_location FROM typed
QUALIFY row_number() OVER (PARTITION BY start_time, bike_id ORDER BY scd_start_timestamp DESC NULLS LAST, {_TRIP_TIE}) = 1"""),
    "repair_trip_history": REPAIR_HISTORY_SQL,
    "station_bike_moves": with_ctes(_BRONZE, BIKE_MOVES_SQL),
})

#: Every departure and arrival, and the balance after each instant of a station's day.
DOCK_NEED_SQL = f"""
SELECT station_id, date, CAST(sum(departed) AS BIGINT) AS departures, CAST(sum(1 - departed) AS BIGINT) AS arrivals,
       CAST(greatest(-min(balance), 0) AS BIGINT) AS bikes_needed, CAST(greatest(max(balance), 0) AS BIGINT) AS docks_needed
FROM (SELECT *, sum(1 - 2 * departed) OVER (PARTITION BY station_id, date ORDER BY t RANGE UNBOUNDED PRECEDING) AS balance
      FROM (SELECT *, CAST(t AS DATE) AS date FROM (
        SELECT {_int("start_station_id")} AS station_id, TRY_CAST(starttime AS TIMESTAMP) AS t, 1 AS departed FROM bronze_trips
        UNION ALL SELECT {_int("end_station_id")}, TRY_CAST(stoptime AS TIMESTAMP), 0 FROM bronze_trips)
      WHERE station_id IS NOT NULL AND t IS NOT NULL))
GROUP BY station_id, date
"""

#: Each hour looks up the observations around its beginning on its own.
HOURLY_DEMAND_SQL = """
, observed AS (
  SELECT TRY_CAST(time_readable AS TIMESTAMP) AS t, TRY_CAST(temperature AS DOUBLE) - 273.15 AS celsius, weather_main FROM weather_raw
  WHERE round(TRY_CAST(city_latitude AS DECIMAL(9,6)), 0) = 41 AND round(TRY_CAST(city_longitude AS DECIMAL(9,6)), 0) = -74
    AND TRY_CAST(time_readable AS TIMESTAMP) IS NOT NULL AND TRY_CAST(temperature AS DOUBLE) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(time_readable AS TIMESTAMP) ORDER BY
    TRY_CAST(metadata_file_last_modified AS TIMESTAMP) DESC NULLS LAST, TRY_CAST(metadata_file_row_number AS INTEGER) DESC NULLS LAST,
    """ + ", ".join(f"{c} ASC NULLS FIRST" for c in _WEATHER_COLS) + """) = 1),
hours AS (
  SELECT h, (SELECT max(t) FROM observed WHERE t <= h) AS t0, (SELECT min(t) FROM observed WHERE t >= h) AS t1
  FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 HOUR) r(h))
SELECT h AS hour_start, (SELECT count(*) FROM bronze_trips WHERE date_trunc('hour', TRY_CAST(starttime AS TIMESTAMP)) = h) AS trips,
       CASE WHEN t0 < t1 THEN a.celsius + (b.celsius - a.celsius) * epoch(h - t0) / epoch(t1 - t0) ELSE coalesce(a.celsius, b.celsius) END
         AS temperature_celsius,
       CASE WHEN t0 IS NULL THEN b.weather_main ELSE a.weather_main END AS weather_main, coalesce(t0 = h, false) AS observed
FROM hours LEFT JOIN observed a ON a.t = t0 LEFT JOIN observed b ON b.t = t1
"""

ORACLE_SQL.update({
    "station_dock_need": with_ctes(_BRONZE, DOCK_NEED_SQL),
    "hourly_demand_table": with_ctes(_BRONZE, HOURLY_DEMAND_SQL),
})
