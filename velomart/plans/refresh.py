"""Orchestration: snapshot every spec'd table, then the nightly bronze-to-gold refresh.

The orchestration itself is plain Python on the Spark driver; only control
rows (specs, watermarks, file names, counts) reach it.  Every data step is a
Spark job, and every step is logged to the append-only execution log.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from velomart.functions.scalar import text_to_timestamp, to_timestamp_ms
from velomart.operators import watermarks as wm
from velomart.operators.dedup import drop_null_keys
from velomart.operators.audit import LOG_SCHEMA, ExecutionLog, RowCounts, observed_counts
from velomart.operators.scd2 import CHANGES, make_window, parse_key_list, sanitize_columns, sanitize_name, scd2_apply, scd2_initial
from velomart.plans import mart
from velomart.plans.bronze import bronze_trips, load_bronze_trips, load_bronze_weather, trip_files, with_file_order
from velomart.plans.gold import Mart, weather_watermark_values
from velomart.plans.incremental import load_fact_incremental
from velomart.plans.ingest import BRONZE_DATE
from velomart.plans.snapshot import apply_window_to_table, window_days, write_history
from velomart.plans.specs import SPEC_COLUMNS, spec_rows
from velomart.plans.staging import DEFAULT_RUN_TS, stage_trips, stage_weather
from velomart.session import new_work_dir
from velomart.sources.sinks import write_table
from velomart.sources.tables import TRIP_COLUMNS, TRIP_KEYS, history_columns, read_table

#: Histories that already exist among the stored tables, by source table.
STORED_HISTORIES = {"trip_raw": "trip_history"}
#: Tables that are snapshotted at the same time.
SNAPSHOTS_AT_ONCE = 2


def bronze_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The bronze table a spec names: upserted trips or weather, or a control table as it is."""
    if name == "trip_raw":
        return load_bronze_trips(spark, tables_dir)
    if name == "weather_raw":
        return load_bronze_weather(spark, tables_dir)
    return read_table(spark, tables_dir, name)


def snapshot_spec(spark: SparkSession, tables_dir: str, work: str, run_ts: datetime, spec: dict) -> dict:
    """Snapshot one spec's table into its history: name, path, newest event time and what the run counted."""
    name, keys = spec["source_table_name"], parse_key_list(spec["key_columns"])
    ts = sanitize_name(spec["timestamp_column_name"]) if spec["timestamp_column_name"] else None
    window = make_window(ts, spec["extract_timestamp_from"], spec["extract_range_in_days"])
    rows, changes = RowCounts(), None
    # Stored once, as the run reads it several times.
    source = write_table(rows.watch("rows_read", sanitize_columns(bronze_source(spark, tables_dir, name))), f"{work}/bronze/{name}")
    path, stored = f"{work}/history/{name}", STORED_HISTORIES.get(name)
    if stored is None:
        hist = write_history(rows.watch("rows_written", scd2_initial(source, keys, run_ts, window)), path, ts)
    else:
        old, changes = read_table(spark, tables_dir, stored).select(*history_columns(source.columns)), Observation()
        if window is not None:
            write_history(old, path, ts)
            hist = apply_window_to_table(spark, path, source, keys, window, run_ts, changes=changes)
        else:
            hist = write_history(scd2_apply(old, source, keys, run_ts, changes=changes), path, ts)
    newest = hist.agg(F.max(text_to_timestamp(ts)).alias("m")).first()["m"] if ts else None
    return {"name": name, "path": path, "moves": ts is not None, "newest": newest, "stalled": newest in (None, spec["extract_timestamp_from"]),
            "counts": rows.get() | (observed_counts(changes, CHANGES) if changes else {})}


def run_together(work: Callable[[dict], dict], items: list[dict], at_once: int) -> list[dict]:
    """The results of `work` for every item, some at a time; after a failure no further one is begun."""
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(work, item) for item in items]
        try:
            return [done.result() for done in running]
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            raise


def snapshot_specs_run(spark: SparkSession, tables_dir: str, work: str, run_ts: datetime, log: ExecutionLog | None = None,
                       context: dict | None = None, at_once: int = SNAPSHOTS_AT_ONCE) -> tuple[DataFrame, dict[str, str]]:
    """Snapshot each active spec into its history table; returns (updated specs, history paths).

    Tables are snapshotted `at_once` at a time, so that a small one does not
    wait for a large one.  What each run counted goes into `context`.
    """
    specs = read_table(spark, tables_dir, "snapshot_specs")
    active = [spec for spec in spec_rows(specs) if spec["is_active"]]
    done = run_together(lambda spec: snapshot_spec(spark, tables_dir, work, run_ts, spec), active, at_once)
    if context is not None:
        context.update({run["name"]: run["counts"] for run in done})
    upd = spark.createDataFrame([(run["name"], run["newest"]) for run in done if run["moves"]], "__name string, __new timestamp_ntz")
    out = specs.join(upd, specs["source_table_name"] == upd["__name"], "left")
    moved = F.col("__name").isNotNull()
    result = out.select(*[
        F.when(moved, F.col("__new")).otherwise(F.col("extract_timestamp_from")).alias(c) if c == "extract_timestamp_from"
        else F.when(moved, F.lit(run_ts).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c) if c == "last_updated_at"
        else F.col(c) for c in SPEC_COLUMNS])
    stalled = [run["name"] for run in done if run["moves"] and run["stalled"]]
    if log is not None and stalled:
        log.write("CURSOR_STALLED", "WARNING", {"tables": stalled})
    return result, {run["name"]: run["path"] for run in done}


def snapshot_all_specs(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Snapshot every active spec table, then advance each spec's cursor; returns the spec table."""
    work = new_work_dir(spark, "snapshot_all")
    log = ExecutionLog(spark, f"{work}/execution_log", f"snapshot-{run_ts:%Y%m%d}", "snapshot_all_specs")
    with log.step("SNAPSHOT_ALL_SPECS") as ctx:
        specs, _ = snapshot_specs_run(spark, tables_dir, work, run_ts, log, ctx)
        specs = write_table(specs, f"{work}/snapshot_specs")
    return specs


def refresh_mart_run(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS,
                     execution_id: str | None = None, gold_fact_path: str | None = None) -> tuple[DataFrame, str]:
    """Nightly refresh: snapshot all specs, load the weather dimension, then the trip fact.

    Returns (fact, execution log path).  A failing step is logged and stops the run.
    """
    execution_id = execution_id or f"nightly-{run_ts:%Y%m%d}"
    work = new_work_dir(spark, "refresh")
    log = ExecutionLog(spark, f"{work}/execution_log", execution_id, "refresh_mart")
    with log.step("SNAPSHOT_ALL_SPECS") as ctx:
        specs, paths = snapshot_specs_run(spark, tables_dir, work, run_ts, log, ctx)
        write_table(specs, f"{work}/snapshot_specs")
    trip_history = spark.read.parquet(paths["trip_raw"]).drop("scd_event_date")
    weather_history = spark.read.parquet(paths["weather_raw"]).drop("scd_event_date")
    marks = read_table(spark, tables_dir, "extract_marks")
    with log.step("LOAD_DIM_WEATHER") as ctx:
        calendar, rows = write_table(mart.dim_date(spark), f"{work}/gold/dim_date"), RowCounts()
        staged = stage_weather(rows.watch("rows_read", weather_history))
        dim = write_table(rows.watch("rows_written", mart.dim_weather(staged)), f"{work}/gold/dim_weather")
        values = weather_watermark_values(weather_history).unionByName(calendar.agg(
            F.lit("dim_date").alias("entity_name"), F.max("date").cast("timestamp_ntz").alias("new_timestamp")))
        marks = write_table(wm.commit_watermarks(marks, values, run_ts), f"{work}/extract_marks-dimensions")
        ctx.update(rows.get())
    with log.step("LOAD_FACT_TRIPS") as ctx:
        m, rows = Mart(staged=stage_trips(trip_history), weather_history=weather_history, dim_weather=dim, dim_date=calendar), RowCounts()
        fact, marks = load_fact_incremental(spark, gold_fact_path, m.trips(), marks, run_ts, f"{work}/gold", rows=rows)
        ctx.update(rows.get())
    return fact, f"{work}/execution_log"


def refresh_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact after a nightly refresh from bronze to gold."""
    fact, _ = refresh_mart_run(spark, tables_dir)
    return fact


def load_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The execution log rows one nightly refresh appends."""
    _, path = refresh_mart_run(spark, tables_dir, execution_id="nightly-20200201")
    return spark.read.schema(LOG_SCHEMA).parquet(path).filter(F.col("step_status").isin("STARTED", "SUCCESS", "FAILED"))


def snapshot_catchup(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Windowed trip snapshots, one after another, until history has caught up with bronze.

    Each window starts where the last one ended, or at the next start time in
    bronze if there are none for a while; clock errors in the history do not
    move it.  Returns the history.
    """
    specs = read_table(spark, tables_dir, "snapshot_specs")
    spec = [s for s in spec_rows(specs) if s["source_table_name"] == "trip_raw"][0]
    ts = sanitize_name(spec["timestamp_column_name"])
    keys = parse_key_list(spec["key_columns"])
    work = new_work_dir(spark, "catchup")
    # The landed rows are stored by date once; each run derives the bronze trips of its window's days from them.
    landing = read_table(spark, tables_dir, "landing_files")
    listed = with_file_order(read_table(spark, tables_dir, "trip_raw").select(*TRIP_COLUMNS), trip_files(landing)).drop("__file_path")
    dated = drop_null_keys(listed, TRIP_KEYS)[0].withColumn(BRONZE_DATE, F.to_date(to_timestamp_ms(ts)))
    dated.write.partitionBy(BRONZE_DATE).parquet(f"{work}/landed_trips")
    landed = spark.read.schema(dated.schema).parquet(f"{work}/landed_trips")
    path = f"{work}/trip_history"
    hist = write_history(read_table(spark, tables_dir, "trip_history"), path, ts)
    window, runs = make_window(ts, spec["extract_timestamp_from"], spec["extract_range_in_days"]), 0
    while window is not None:
        source = bronze_trips(landed.where(window_days(window)), landing)
        hist = apply_window_to_table(spark, path, source, keys, window, run_ts + timedelta(seconds=runs))
        start = text_to_timestamp(ts)
        later = (F.col(BRONZE_DATE) >= F.lit(window.end.date())) & (start > F.lit(window.end).cast("timestamp_ntz"))
        following = landed.where(later).agg(F.min(start)).first()[0]
        window, runs = make_window(ts, following, spec["extract_range_in_days"]), runs + 1
    return hist
