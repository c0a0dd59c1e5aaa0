"""Load watermarks: one control row per entity recording how far it has been loaded.

Columns: `entity_name`, `last_extracted_date`, `last_extracted_timestamp`,
`increment_unit` (DAY, HOUR or SECOND, in any case and with stray blanks)
and `last_updated_at`.  All operations here are DataFrame transformations of
that small table; only a single watermark value is ever read to the driver,
to become a literal that the Parquet scan can push down.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.operators.upsert import upsert

#: Watermark assumed for an entity that has none.
NO_WATERMARK = datetime(1900, 1, 1)
WATERMARK_COLUMNS = ["entity_name", "last_extracted_date", "last_extracted_timestamp", "increment_unit",
                     "last_updated_at"]


def normalized_unit(col: str = "increment_unit") -> Column:
    return F.upper(F.trim(F.col(col)))


def watermark_expr() -> Column:
    """The effective watermark of a row: the date at midnight for DAY, else the timestamp."""
    return F.when(normalized_unit() == "DAY", F.col("last_extracted_date").cast("timestamp_ntz")).otherwise(
        F.col("last_extracted_timestamp"))


def watermark_of(marks: DataFrame, entity: str) -> datetime:
    """One entity's watermark as a value; 1900-01-01 when absent or NULL."""
    rows = marks.filter(F.col("entity_name") == entity).select(watermark_expr().alias("w")).limit(2).collect()
    if len(rows) > 1:
        raise ValueError(f"entity {entity!r} has several watermark rows")
    if not rows or rows[0]["w"] is None:
        return NO_WATERMARK
    return rows[0]["w"]


def incremental_extract(df: DataFrame, ts: str, watermark: datetime) -> DataFrame:
    """Rows strictly after the watermark (a literal filter that reaches the scan)."""
    return df.filter(F.col(ts) > F.lit(watermark).cast("timestamp_ntz"))


def high_water_marks(values: DataFrame) -> DataFrame:
    """Normalize (entity_name, new_timestamp) rows into watermark rows of unit SECOND."""
    return values.select(
        "entity_name",
        F.lit(None).cast("date").alias("last_extracted_date"),
        F.col("new_timestamp").cast("timestamp_ntz").alias("last_extracted_timestamp"),
        F.lit("SECOND").alias("increment_unit"),
    )


def commit_watermarks(marks: DataFrame, values: DataFrame, run_ts: datetime) -> DataFrame:
    """Upsert new high-water marks by entity, with no check that a mark only moves forward.

    `values` holds `entity_name` and `new_timestamp` (NULL for an empty table).
    """
    new = high_water_marks(values).withColumn("last_updated_at", F.lit(run_ts).cast("timestamp_ntz"))
    return upsert(marks.select(*WATERMARK_COLUMNS), new, ["entity_name"])


def initialize_watermarks(marks: DataFrame, entities: Sequence[str], run_ts: datetime,
                          start: datetime = NO_WATERMARK, unit: str = "SECOND") -> DataFrame:
    """Seed watermarks only for entities that have none; existing rows keep every value."""
    spark = marks.sparkSession
    seeds = spark.createDataFrame([(e,) for e in entities], "entity_name string").select(
        "entity_name", F.lit(None).cast("date").alias("last_extracted_date"),
        F.lit(start).cast("timestamp_ntz").alias("last_extracted_timestamp"),
        F.upper(F.trim(F.lit(unit))).alias("increment_unit"),
        F.lit(run_ts).cast("timestamp_ntz").alias("last_updated_at"))
    missing = seeds.join(marks.select("entity_name"), "entity_name", "left_anti")
    return marks.select(*WATERMARK_COLUMNS).unionByName(missing)


def step_watermarks(marks: DataFrame, run_ts: datetime) -> DataFrame:
    """Move each watermark one unit forward; a unit without its value, or unknown, is an error row."""
    unit = normalized_unit()
    day_ok = (unit == "DAY") & F.col("last_extracted_date").isNotNull()
    hour_ok = (unit == "HOUR") & F.col("last_extracted_timestamp").isNotNull()
    sec_ok = (unit == "SECOND") & F.col("last_extracted_timestamp").isNotNull()
    ok = day_ok | hour_ok | sec_ok
    ts = F.col("last_extracted_timestamp")
    return marks.select(
        "entity_name",
        F.when(day_ok, F.date_add("last_extracted_date", 1)).otherwise(F.col("last_extracted_date"))
        .alias("last_extracted_date"),
        F.when(hour_ok, F.timestamp_add("HOUR", F.lit(1), ts)).when(sec_ok, F.timestamp_add("SECOND", F.lit(1), ts))
        .otherwise(ts).cast("timestamp_ntz").alias("last_extracted_timestamp"),
        "increment_unit",
        F.when(ok, F.lit(run_ts).cast("timestamp_ntz")).otherwise(F.col("last_updated_at")).alias("last_updated_at"),
        F.when(ok, "ok").otherwise("error").alias("status"),
    )


def step_extract(df: DataFrame, ts: str, marks: DataFrame, entity: str) -> DataFrame:
    """The slice (old, new] that stepping an entity's watermark by one unit would load.

    Raises for an unknown entity or a unit whose value is missing.
    """
    stepped = step_watermarks(marks.filter(F.col("entity_name") == entity), datetime(1970, 1, 1))
    rows = stepped.join(marks.select("entity_name", watermark_expr().alias("old")), "entity_name").select(
        "status", "old", F.when(normalized_unit() == "DAY", F.col("last_extracted_date").cast("timestamp_ntz"))
        .otherwise(F.col("last_extracted_timestamp")).alias("new")).collect()
    if not rows or rows[0]["status"] != "ok":
        raise ValueError(f"cannot step watermark of {entity!r}")
    old, new = rows[0]["old"], rows[0]["new"]
    c = F.col(ts)
    return df.filter((c > F.lit(old).cast("timestamp_ntz")) & (c <= F.lit(new).cast("timestamp_ntz")))
