"""Repeated windowed snapshots catch an empty history up with bronze."""

from pyspark.sql import functions as F

from velomart.functions.scalar import text_to_timestamp
from velomart.plans.bronze import load_bronze_trips
from velomart.plans.refresh import snapshot_catchup
from velomart.session import new_work_dir
from velomart.sources.tables import TRIP_COLUMNS, read_table

NAMES = ["trip_raw", "landing_files", "snapshot_specs", "trip_history"]


def test_catchup_from_empty_history_holds_every_bronze_row_from_the_window_start(spark, sf_small):
    tables = new_work_dir(spark, "catchup-tables")
    for name in NAMES:
        df = read_table(spark, sf_small, name)
        if name == "trip_history":
            df = df.limit(0)
        df.write.parquet(f"{tables}/{name}.parquet")
    spec = read_table(spark, tables, "snapshot_specs").filter(F.col("source_table_name") == "trip_raw").first()
    start = spec["extract_timestamp_from"]

    hist = snapshot_catchup(spark, tables)

    bronze = load_bronze_trips(spark, tables)
    expected = bronze.filter(text_to_timestamp("starttime") >= F.lit(start)).select(*TRIP_COLUMNS)
    current = hist.filter("scd_is_current").select(*TRIP_COLUMNS)
    assert hist.filter(~F.col("scd_is_current")).count() == 0
    assert expected.count() > 1000
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0
