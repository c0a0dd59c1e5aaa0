"""Streams read a stored table alike as one file and as a folder of part files."""

from velomart.session import new_work_dir
from velomart.sources.tables import read_table
from velomart.streaming.jobs import stream_hourly_departures


def test_hourly_departures_of_a_file_and_of_a_folder(spark, sf_small):
    tables = new_work_dir(spark, "folder-tables")
    read_table(spark, sf_small, "trip_raw").repartition(2).write.parquet(f"{tables}/trip_raw.parquet")
    whole, parts = stream_hourly_departures(spark, sf_small), stream_hourly_departures(spark, tables)
    assert whole.count() > 100 and whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
