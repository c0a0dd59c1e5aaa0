"""Tables that change all at once or not at all.

Rows are written beside those that readers see, under the run that wrote them.
A release is one small file naming, for every table and partition, the run that
holds its rows.  Readers follow the latest release, so they see all of its
tables together; a write that breaks off leaves rows that nobody reads.  A
release may replace some partitions only and go on using the others' rows.

Rows of earlier runs stay on storage for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velomart.sources.sinks import in_partitions, rebalanced

RUN = "release_run"
RELEASE_SCHEMA = ("number long, run string, tables array<struct<name: string, schema: string, partition_column: string, "
                  "parts: array<struct<run: string, value: string>>>>")


class ReleasedTables:
    """The tables released together under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.log = f"{self.folder}/_releases"

    def latest(self) -> Row | None:
        """What the latest release consists of; None before the first."""
        try:
            releases = self.spark.read.schema(RELEASE_SCHEMA).parquet(self.log)
        except AnalysisException:  # nothing written yet
            return None
        return releases.agg(F.max_by(F.struct("*"), F.struct("number", "run")).alias("latest")).first()["latest"]

    def release(self, tables: Mapping[str, DataFrame], partition_by: Mapping[str, str] | None = None,
                only: Mapping[str, Collection] | None = None, shuffled: bool = True) -> None:
        """Write tables and then switch readers to them; tables not given stay as released before.

        `partition_by` names a table's partition column.  Of a table in `only`,
        just the partitions named there are replaced (None for NULL), those
        without new rows being emptied.  Not `shuffled` by partition beforehand, rows
        are written where they are read, in up to a file per task and partition.
        """
        partition_by, only, run = partition_by or {}, only or {}, uuid.uuid4().hex
        before = self.latest()
        entries = {entry.name: entry for entry in before.tables} if before else {}
        for name, rows in tables.items():
            column, path = partition_by.get(name), f"{self.folder}/{name}/{RUN}={run}"
            if column is None:
                rows.write.parquet(path)
                parts = [(run, None)]
            else:
                (rebalanced(rows, [column]) if shuffled else rows).write.partitionBy(column).parquet(path)
                written = self.spark.read.schema(rows.schema).parquet(path).select(F.col(column).cast("string").alias("value")).distinct()
                values = {row.value for row in written.collect()}  # as short as the table's list of partitions
                parts = [(run, value) for value in values]
                if name in only and name in entries:
                    replaced = values | {None if value is None else str(value) for value in only[name]}
                    parts += [tuple(part) for part in entries[name].parts if part.value not in replaced]
            entries[name] = (name, json.dumps(rows.schema.jsonValue()), column, parts)
        number = before.number + 1 if before else 1
        self.spark.createDataFrame([(number, run, list(entries.values()))], RELEASE_SCHEMA).coalesce(1).write.mode("append").parquet(self.log)

    def read(self, name: str, release: Row | None = None) -> DataFrame:
        """One table of the given release, or of the latest."""
        release = release or self.latest()
        entry = next((entry for entry in release.tables if entry.name == name), None) if release else None
        if entry is None:
            raise ValueError(f"no table {name!r} has been released in {self.folder}")
        schema, values = StructType.fromJson(json.loads(entry.schema)), {}
        for part in entry.parts:
            values.setdefault(part.run, set()).add(part.value)
        if not values:
            return self.spark.createDataFrame([], schema)
        folder = f"{self.folder}/{name}"
        rows = (self.spark.read.schema(StructType([*schema.fields]).add(RUN, "string")).option("basePath", folder)
                .parquet(*(f"{folder}/{RUN}={run}" for run in values)))
        if entry.partition_column is not None:
            value = F.col(entry.partition_column).cast("string")
            rows = rows.where(reduce(or_, ((F.col(RUN) == run) & in_partitions(value, held) for run, held in values.items())))
        return rows.select(*schema.names)

    def read_all(self) -> dict[str, DataFrame]:
        """All tables of the latest release, none of them from another one."""
        release = self.latest()
        return {entry.name: self.read(entry.name, release) for entry in release.tables} if release else {}

    def name_tables(self) -> list[str]:
        """Let the session read the tables of the latest release by name, as in ``spark.table("fact_trips")``.

        The names keep to that release until they are set again.
        """
        tables = self.read_all()
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return list(tables)
