"""A trip history that is merged again and again without being shuffled.

The history is a catalog table in buckets by key, and incoming rows are dealt out
into as many parts.  Their join then pairs part with bucket: only the new rows are
shuffled, once, while the history, which grows with every run, stays where it is.
Each merge writes a new table and then notes its name, so a merge that breaks off
leaves the earlier history in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators.scd2 import scd2_apply
from velomart.plans.bronze import bronze_trips, trip_files
from velomart.sources.sinks import append_rows
from velomart.sources.tables import TRIP_COLUMNS

VERSION_SCHEMA = "version int, name string, columns string"


class BucketedHistory:
    """An SCD2 history in buckets by `keys`, its versions stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], buckets: int = 200):
        self.spark, self.folder, self.keys, self.buckets = spark, folder.rstrip("/"), list(keys), buckets
        self.versions = f"{self.folder}/_versions"

    def _store(self, rows: DataFrame, kind: str, deal: bool) -> str:
        """Write a catalog table in buckets; `deal` hands each bucket to one task beforehand."""
        name = f"{kind}_{uuid.uuid4().hex}"
        rows = rows.repartition(self.buckets, *self.keys) if deal else rows
        (rows.write.bucketBy(self.buckets, *self.keys).sortBy(*self.keys).option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name

    def _current(self) -> tuple[int, str]:
        """Number and catalog name of the latest version, which is made known to this session's catalog if need be."""
        latest = self.spark.read.schema(VERSION_SCHEMA).parquet(self.versions).agg(F.max(F.struct("version", "name", "columns")).alias("v")).first()["v"]
        if not self.spark.catalog.tableExists(latest.name):
            keys = ", ".join(f"`{key}`" for key in self.keys)
            self.spark.sql(f"CREATE TABLE {latest.name} ({latest.columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                           f"INTO {self.buckets} BUCKETS LOCATION '{self.folder}/{latest.name}'")
        return latest.version, latest.name

    def _note(self, version: int, name: str) -> None:
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in self.spark.table(name).schema)
        append_rows(self.spark.createDataFrame([(version, name, columns)], VERSION_SCHEMA).coalesce(1), self.versions)

    def start(self, history: DataFrame) -> None:
        """Begin with an existing history, which is dealt into buckets once."""
        self._note(1, self._store(history, "history", deal=True))

    def read(self) -> DataFrame:
        return self.spark.table(self._current()[1])

    def merged(self, source: DataFrame | str, run_ts: datetime) -> DataFrame:
        """The history after merging a source, which may be a table stored in the same buckets; keys absent from it stay current."""
        rows = self.spark.table(source) if isinstance(source, str) else source.repartition(self.buckets, *self.keys)
        return scd2_apply(self.read(), rows, self.keys, run_ts, on_missing="keep", replacement_offset_ms=0)

    def merge(self, source: DataFrame, run_ts: datetime) -> DataFrame:
        """Version one row per key of `source` into the history; returns the new history."""
        version, _ = self._current()
        self._note(version + 1, self._store(self.merged(source, run_ts), "history", deal=False))
        return self.read()


def merge_landed_trips(history: BucketedHistory, trip_raw: DataFrame, landing: DataFrame, arrived: DataFrame, run_ts: datetime) -> DataFrame:
    """Version the trips that new files brought into a trip history; returns the new history.

    `landing` lists all files there are, `arrived` those since the last merge.
    Trips whose valid row comes from an earlier file were merged with that file,
    so only rows of the new files are merged.  Files before the first new one in
    path order cannot replace any of its rows and are left out from the start.
    """
    first = trip_files(arrived).agg(F.min("file_path")).first()[0]
    landing = landing.where(F.col("file_path") >= F.lit(first))
    names = arrived.select(F.col("file_name").alias("meta_filename"))
    valid = bronze_trips(trip_raw, landing).join(names, "meta_filename", "left_semi")
    return history.merge(valid.select(*TRIP_COLUMNS), run_ts)
