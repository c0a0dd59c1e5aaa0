"""Reading the landed and stored tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: The 16 text columns of a landed trip row, in file order.
TRIP_COLUMNS = [
    "tripduration", "starttime", "stoptime", "start_station_id", "start_station_name",
    "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
    "end_station_latitude", "end_station_longitude", "bikeid", "usertype", "birth_year", "gender",
    "meta_filename",
]
#: Natural key of a trip row.
TRIP_KEYS = ["starttime", "bikeid"]

#: The 18 text columns of a landed weather row, in file order.
WEATHER_COLUMNS = [
    "time_readable", "city_name", "country", "city_id", "city_findname", "city_latitude",
    "city_longitude", "city_location", "weather_description", "weather_main", "temperature",
    "humidity", "pressure", "wind_speed", "wind_deg", "metadata_filename",
    "metadata_file_row_number", "metadata_file_last_modified",
]
#: Upsert key of the bronze weather table (time alone, as the landing copy does).
WEATHER_KEYS = ["time_readable"]

#: Columns SCD2 history adds to the tracked columns.
SCD_COLUMNS = ["scd_start_timestamp", "scd_end_timestamp", "scd_is_current"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, `<tables_dir>/<name>.parquet`.

    Zone-less times keep their clock reading only in a UTC session, so every
    job that reads tables pins it here.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at `path`."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def history_columns(tracked: list[str]) -> list[str]:
    """Column order of an SCD2 history table over `tracked` columns."""
    return ["scd_key", *tracked, *SCD_COLUMNS]
