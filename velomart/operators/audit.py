"""Append-only execution log of refresh steps.

Each step gets a STARTED row and then a SUCCESS or FAILED row (names and
statuses upper-cased), with the row counts Spark measured during the step
as context.  The counts are observed while rows pass through the load, so no table
is read again for them.  Earlier rows are never rewritten.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = ("execution_id string, pipeline_name string, step_name string, step_status string, "
              "log_timestamp timestamp_ntz, additional_context string")


def observed_counts(observation: Observation, names: Sequence[str]) -> dict[str, int]:
    """The observed counts by name, all 0 if there was nothing to observe.

    Where Spark finds on the way that no rows can come, it drops that part of the
    plan together with its observation, whose result then cannot be read.
    """
    try:
        return observation.get
    except Py4JJavaError:
        return dict.fromkeys(names, 0)


class RowCounts:
    """Numbers of rows, observed while the frames given to `watch` are written."""

    def __init__(self):
        self._observed: dict[str, Observation] = {}

    def watch(self, name: str, rows: DataFrame) -> DataFrame:
        """`rows`, to be counted under `name` in the next job that computes them."""
        self._observed[name] = Observation()
        return rows.observe(self._observed[name], F.count(F.lit(1)).alias("rows"))

    def get(self) -> dict[str, int]:
        """The counts of all watched frames, each of which must have been computed."""
        return {name: observed_counts(observed, ["rows"])["rows"] for name, observed in self._observed.items()}


class ExecutionLog:
    def __init__(self, spark: SparkSession, path: str, execution_id: str, pipeline_name: str):
        self.spark, self.path = spark, path
        self.execution_id, self.pipeline_name = execution_id, pipeline_name
        self._last, self._lock = datetime.min, threading.Lock()

    def _now(self) -> datetime:
        # Strictly increasing within a run, so the log's order survives a coarse clock.
        with self._lock:
            self._last = max(datetime.now(UTC).replace(tzinfo=None), self._last + timedelta(microseconds=1))
            return self._last

    def write(self, step: str, status: str, context: dict | None = None) -> None:
        row = (self.execution_id, self.pipeline_name, step.strip().upper(), status.strip().upper(), self._now(),
               json.dumps(context or {}, sort_keys=True, default=str))
        self.spark.createDataFrame([row], LOG_SCHEMA).write.mode("append").parquet(self.path)

    @contextmanager
    def step(self, name: str):
        """Log a step's start, then its success with the context it filled in, or its failure."""
        context: dict = {}
        self.write(name, "STARTED")
        try:
            yield context
        except Exception as exc:
            context["error"] = repr(exc)
            self.write(name, "FAILED", context)
            raise
        self.write(name, "SUCCESS", context)

    def read(self):
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path)
