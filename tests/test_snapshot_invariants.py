"""Invariants of the SCD2 snapshot jobs over the stored tables, checked against brute-force expectations."""

from pyspark.sql import functions as F

from velomart.functions.scalar import text_to_timestamp
from velomart.plans.bronze import load_bronze_trips
from velomart.plans.snapshot import snapshot_trips_merge, snapshot_trips_window, trip_window
from velomart.sources.tables import TRIP_COLUMNS, TRIP_KEYS, history_columns, read_table


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_window_run(spark, odd_dir):
    window = trip_window(spark, odd_dir)
    before = read_table(spark, odd_dir, "trip_history").select(*history_columns(TRIP_COLUMNS))
    after = snapshot_trips_window(spark, odd_dir)
    inside = window.contains_or_false()
    # History outside the window (or without a readable time) is untouched.
    assert _bag(after.filter(~inside)) == _bag(before.filter(~inside))
    # Closed in-window versions stay.
    closed = before.filter(inside & ~F.col("scd_is_current"))
    assert closed.exceptAll(after.select(*before.columns)).isEmpty()
    # Every in-window bronze key ends with a current version equal to its bronze row.
    src = load_bronze_trips(spark, odd_dir).filter(inside)
    current = after.filter(F.col("scd_is_current")).select(*TRIP_COLUMNS)
    assert src.exceptAll(current).isEmpty()
    # At most one version opened by this run per key.
    opened = after.filter(F.col("scd_start_timestamp") == F.lit("2020-02-01 00:00:00").cast("timestamp_ntz"))
    assert opened.groupBy(*TRIP_KEYS).count().filter("count > 1").isEmpty()
    # In-window current versions whose key has no in-window bronze row are gone.
    orphans = before.filter(inside & F.col("scd_is_current")).join(src.select(*TRIP_KEYS), TRIP_KEYS, "left_anti") \
        .select(*before.columns)
    assert orphans.join(after, "scd_key", "left_semi").filter(
        text_to_timestamp("starttime").isNotNull()).isEmpty()


def test_merge_run(spark, odd_dir):
    before = read_table(spark, odd_dir, "trip_history").select(*history_columns(TRIP_COLUMNS))
    after = snapshot_trips_merge(spark, odd_dir)
    src = load_bronze_trips(spark, odd_dir)
    current = after.filter(F.col("scd_is_current"))
    # Every bronze key has a current version equal to its bronze row, and at most one new one.
    assert src.exceptAll(current.select(*TRIP_COLUMNS)).isEmpty()
    opened = after.filter(F.col("scd_start_timestamp") == F.lit("2020-02-01 00:00:00").cast("timestamp_ntz"))
    assert opened.groupBy(*TRIP_KEYS).count().filter("count > 1").isEmpty()
    # Current versions of keys absent from bronze stay current and unchanged.
    absent = before.filter(F.col("scd_is_current")).join(src.select(*TRIP_KEYS), TRIP_KEYS, "left_anti")
    assert absent.select(*before.columns).exceptAll(after.select(*before.columns)).isEmpty()
    # Nothing is lost: every earlier version is still there, possibly closed.
    assert before.select("scd_key").exceptAll(after.select("scd_key")).isEmpty()
