"""Operators on small hand-built tables: SCD2 cases, upsert, dedup, bands, watermarks."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from velomart.functions import scalar as fx
from velomart.operators import watermarks as wm
from velomart.operators.dedup import latest_per_key
from velomart.operators.scd2 import TimeWindow, classify_changes, epoch_ms, make_window, parse_key_list, scd2_apply, scd2_initial
from velomart.operators.upsert import upsert

RUN = datetime(2020, 2, 1)
OLD = datetime(2019, 1, 1)
HIST = "scd_key string, k string, t string, v string, scd_start_timestamp timestamp_ntz, scd_end_timestamp timestamp_ntz, scd_is_current boolean"
SRC = "k string, t string, v string"


def _hist(spark, rows):
    return spark.createDataFrame([(f"{k}-old", k, t, v, OLD, None if cur else RUN, cur) for k, t, v, cur in rows], HIST)


def _by_key(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["k"], []).append((r["v"], r["scd_is_current"], r["scd_key"]))
    return {k: sorted(v, key=lambda x: (str(x[0]), x[1])) for k, v in out.items()}


WIN = TimeWindow("t", datetime(2019, 4, 20), 30)
IN, OUT = "2019-04-25 10:00:00", "2019-03-01 10:00:00"


def test_scd2_cases(spark):
    hist = _hist(spark, [
        ("same", IN, "a", True), ("chg", IN, "a", True), ("nulls", IN, None, True), ("tonull", IN, None, True),
        ("gone", IN, "a", True), ("closed", IN, "a", False), ("outside", OUT, "a", True), ("notime", None, "a", True),
    ])
    src = spark.createDataFrame([("same", IN, "a"), ("chg", IN, "b"), ("nulls", IN, None), ("tonull", IN, "b"),
                                 ("new", IN, "a"), ("outside", OUT, "b")], SRC)
    got = _by_key(scd2_apply(hist, src, ["k", "t"], RUN, window=WIN))
    ms = epoch_ms(RUN)
    assert got["same"] == [("a", True, "same-old")]
    assert got["chg"] == [("a", False, "chg-old"), ("b", True, f"chg-{IN}-{ms + 1}")]
    assert got["nulls"] == [(None, True, "nulls-old")]
    assert sorted(x[1] for x in got["tonull"]) == [False, True]
    assert got["new"] == [("a", True, f"new-{IN}-{ms}")]
    assert "gone" not in got
    assert got["closed"] == [("a", False, "closed-old")]
    assert got["outside"] == [("a", True, "outside-old")]
    assert got["notime"] == [("a", True, "notime-old")]


def test_scd2_merge_keeps_absent_and_inserts_once(spark):
    hist = _hist(spark, [("gone", IN, "a", True), ("dup", IN, "a", True), ("dup", IN, "a", True)])
    src = spark.createDataFrame([("dup", IN, "b"), ("new", IN, "x")], SRC)
    got = _by_key(scd2_apply(hist, src, ["k", "t"], RUN, on_missing="keep", replacement_offset_ms=0))
    assert got["gone"] == [("a", True, "gone-old")]
    assert [x for x in got["dup"] if x[1]] == [("b", True, f"dup-{IN}-{epoch_ms(RUN)}")]
    assert len(got["new"]) == 1


def test_initial_and_rerun_change_nothing(spark):
    src = spark.createDataFrame([("a", IN, "1"), ("b", OUT, "2")], SRC)
    first = scd2_initial(src, ["k", "t"], RUN, WIN)
    assert first.count() == 1
    again = scd2_apply(first, src, ["k", "t"], datetime(2020, 3, 1), window=WIN)
    assert sorted(again.collect()) == sorted(first.collect())


def test_classify(spark):
    hist = _hist(spark, [("same", IN, "a", True), ("chg", IN, "a", True), ("miss", IN, "a", True)])
    src = spark.createDataFrame([("same", IN, "a"), ("chg", IN, "b"), ("new", IN, "a")], SRC)
    got = {r["k"]: r["change"] for r in classify_changes(hist, src, ["k", "t"], ["k", "t", "v"]).collect()}
    assert got == {"same": "unchanged", "chg": "changed", "miss": "missing", "new": "new"}


def test_window_rules():
    assert make_window("t", datetime(2019, 1, 1), 0) is None
    assert make_window(None, datetime(2019, 1, 1), 5) is None
    assert make_window("t", "2019-01-01T00:00:00Z", 2).end == datetime(2019, 1, 3)
    assert parse_key_list(" station id , snapshot time") == ["station_id", "snapshot_time"]


def test_upsert_and_latest(spark):
    target = spark.createDataFrame([("1", "old"), ("2", "keep")], "k string, v string")
    source = spark.createDataFrame([("1", "new"), ("3", "ins")], "k string, v string")
    assert sorted(tuple(r) for r in upsert(target, source, ["k"]).collect()) == [("1", "new"), ("2", "keep"), ("3", "ins")]
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), (None, 1, "z"), (None, 3, "w")], "k string, n int, v string")
    best = {r["k"]: r["v"] for r in latest_per_key(rows, ["k"], [F.col("n").desc()]).collect()}
    assert best == {"a": "y", None: "w"}


def test_scalar_golden(spark):
    # Worked values of the trip derivations: truncating minutes, wrapping clock, bands with gaps.
    df = spark.createDataFrame([(659, 40.7, -74.0, 40.705, -74.0, "2019-01-01 08:05:00.00049"),
                                (90061, 40.7, -74.0, 40.7, -74.0, "2019-01-01 23:50:00.0005")],
                               "s int, a1 double, o1 double, a2 double, o2 double, t string")
    r = df.select(fx.duration_minutes("s").alias("m"), fx.duration_clock("s").alias("c"),
                  fx.great_circle_m("a1", "o1", "a2", "o2").alias("d"), fx.to_timestamp_ms("t").alias("ts"),
                  fx.period_of_day(fx.text_to_timestamp("t")).alias("p")).collect()
    assert (r[0]["m"], r[0]["c"], r[0]["p"]) == (10, "00:10:59", "Morning")
    assert abs(r[0]["d"] - 555.97) < 0.01
    assert r[0]["ts"] == datetime(2019, 1, 1, 8, 5, 0)
    assert r[1]["ts"] == datetime(2019, 1, 1, 23, 50, 0, 1000)
    assert (r[1]["c"], r[1]["d"], r[1]["p"]) == ("01:01:01", 0.0, "Night")
    bands = spark.createDataFrame([(1000.53, 10, -1), (2223.9, 51, 65), (None, None, None)],
                                  "d double, m int, a int").select(
        fx.distance_band("d").alias("d"), fx.duration_band("m").alias("m"), fx.age_band("a").alias("a")).collect()
    assert [tuple(b) for b in bands] == [("5+", "0-10 min", "Unknown"), ("2-3 Km", "50+", "65+"),
                                         ("5+", "50+", "Unknown")]
    cell = spark.createDataFrame([("-73.5",), ("40.5",)], "c string").select(
        fx.geo_cell(fx.text_to_decimal("c")).alias("c")).collect()
    assert [x["c"] for x in cell] == [-74, 41]


def test_watermark_steps(spark):
    marks = spark.createDataFrame([
        ("d", date(2020, 1, 31), None, " day", OLD), ("h", None, datetime(2019, 6, 30, 14, 30), "HOUR", OLD),
        ("bad", None, None, "WEEK", OLD), ("nodate", None, datetime(2019, 1, 1), "DAY", OLD)],
        "entity_name string, last_extracted_date date, last_extracted_timestamp timestamp_ntz, "
        "increment_unit string, last_updated_at timestamp_ntz")
    got = {r["entity_name"]: r for r in wm.step_watermarks(marks, RUN).collect()}
    assert got["d"]["last_extracted_date"] == date(2020, 2, 1) and got["d"]["status"] == "ok"
    assert got["h"]["last_extracted_timestamp"] == datetime(2019, 6, 30, 15, 30)
    assert got["bad"]["status"] == "error" and got["nodate"]["status"] == "error"
    assert wm.watermark_of(marks, "absent") == wm.NO_WATERMARK
    assert wm.watermark_of(marks, "d") == datetime(2020, 1, 31)
    seeded = wm.initialize_watermarks(marks, ["d", "x"], RUN)
    assert seeded.count() == 5
    assert sorted(r["entity_name"] for r in wm.initialize_watermarks(seeded, ["d", "x"], RUN).collect()) == sorted(
        r["entity_name"] for r in seeded.collect())
    with pytest.raises(ValueError):
        wm.step_extract(marks, "last_extracted_timestamp", marks, "bad")
