"""Slowly changing dimension type 2 over text tables.

A history table holds every version of a key: the tracked columns, an
`scd_key`, the version's start and end timestamps and an is-current flag.
A run compares the source (one row per key) with the current versions:

* a key only in the source is inserted as a new current version;
* a key whose current version differs in any tracked column (NULL equal to
  NULL) has that version closed at the run time and the source row opened;
* an unchanged key keeps its version;
* a current version whose key is absent from the source is dropped
  (``on_missing='drop'``, the windowed snapshot) or kept (``'keep'``, the
  merge form).

Closed versions and, for a windowed run, rows outside the window always pass
through untouched.

Plan shape: one full outer join by key pairs the current versions with the
source, and each pair yields the versions that remain and open.  The current
versions are numbered within their key on the way; the join reuses that
shuffle.  A key with many current versions (a broken history) gets at most
one new row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from velomart.functions.scalar import scd_key, text_to_timestamp

EPOCH = datetime(1970, 1, 1)


def epoch_ms(ts: datetime) -> int:
    """Milliseconds since 1970-01-01 of a zone-less timestamp."""
    return int((ts - EPOCH) / timedelta(milliseconds=1))


@dataclass(frozen=True)
class TimeWindow:
    """Closed window [start, start + days] on a text time column read as a timestamp.

    A window is off unless the column, the start and a positive day count are
    all given; see :func:`make_window`.
    """
    column: str
    start: datetime
    days: float

    @property
    def end(self) -> datetime:
        return self.start + timedelta(days=self.days)

    def contains(self) -> Column:
        ts = text_to_timestamp(self.column)
        return ts.between(F.lit(self.start).cast("timestamp_ntz"), F.lit(self.end).cast("timestamp_ntz"))

    def contains_or_false(self) -> Column:
        """In-window test where NULL or unreadable times count as outside."""
        return F.coalesce(self.contains(), F.lit(False))


def make_window(column: str | None, start, days) -> TimeWindow | None:
    """A window only when time column, start and a positive day count are all set."""
    if not column or start is None or days is None or int(days) <= 0:
        return None
    if isinstance(start, str):
        start = datetime.fromisoformat(start.replace("Z", "").replace("T", " ").split(".")[0])
    return TimeWindow(column, start, int(days))


def sanitize_name(name: str) -> str:
    """A column name with surrounding blanks trimmed and inner spaces as '_'."""
    return name.strip().replace(" ", "_")


def parse_key_list(keys: str | Sequence[str]) -> list[str]:
    """Key names given as a list or as comma-separated text, sanitized."""
    if isinstance(keys, str):
        keys = keys.split(",")
    return [sanitize_name(k) for k in keys if k.strip()]


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename columns so that spaces become '_' (names usable as keys)."""
    return df.toDF(*[sanitize_name(c) for c in df.columns])


def _all_set(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def scd2_initial(source: DataFrame, keys: Sequence[str], run_ts: datetime,
                 window: TimeWindow | None = None) -> DataFrame:
    """Every (in-window) source row becomes a current version opened at `run_ts`."""
    rows = source if window is None else source.filter(window.contains_or_false())
    tracked = list(source.columns)
    return rows.select(
        scd_key(list(keys), epoch_ms(run_ts)).alias("scd_key"), *tracked,
        F.lit(run_ts).cast("timestamp_ntz").alias("scd_start_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("scd_end_timestamp"),
        F.lit(True).alias("scd_is_current"),
    )


def compare_with_current(history_current: DataFrame, source: DataFrame, keys: Sequence[str],
                         tracked: Sequence[str], dealt_by: str | None = None) -> DataFrame:
    """Pair current versions with the source: `version`, `source`, `equal`, `first` and `opens`.

    There is a row per current version (`source` is NULL without a source row)
    and one per source row without a version.  `equal` tells that all tracked
    columns agree, NULL equal to NULL; `first` marks one version of each key;
    `opens` is true once per key whose source row becomes a new version.

    Either side is shuffled by key once.  A key with several current versions
    opens one new version: if its versions differ among themselves, at least
    one differs from the source, so its first version can tell alone.

    With `dealt_by`, a column that the keys determine and by which both sides have been
    repartitioned, the pairs are found where the rows lie and keep that column.  (A join
    would shuffle both sides again, as it wants them dealt out by all of its keys.)
    """
    keys, tracked = list(keys), list(tracked)
    in_order = Window.partitionBy(*keys).orderBy("scd_key")
    whole_key = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*tracked)
    numbered = history_current.withColumns({
        "__first": F.row_number().over(in_order) == 1,
        "__varied": ~F.min(values).over(whole_key).eqNullSafe(F.max(values).over(whole_key))})
    # Named after the windows, the keys are still known to be those that the rows are dealt by.
    versions = numbered.select(*[F.col(k).alias(f"__h_{k}") for k in keys], F.struct(*history_current.columns).alias("version"),
                               F.col("__first").alias("first"), "__varied")
    rows = source.select(*[F.col(k).alias(f"__s_{k}") for k in keys],
                         F.struct(*dict.fromkeys([*keys, *tracked])).alias("source"))
    if dealt_by:
        together = [f"__h_{k}" for k in keys]
        of_key = Window.partitionBy(*together)
        both = versions.unionByName(rows.toDF(*together, "source"), allowMissingColumns=True)
        pairs = (both.withColumns({"source": F.first("source", ignorenulls=True).over(of_key), "__versions": F.count("version").over(of_key)})
                 .filter(F.col("version").isNotNull() | (F.col("__versions") == 0)).withColumnRenamed(f"__h_{dealt_by}", dealt_by))
    else:
        pairs = versions.join(rows, reduce(and_, [F.col(f"__h_{k}") == F.col(f"__s_{k}") for k in keys]), "full_outer")
    held, given = F.col("version").isNotNull(), F.col("source").isNotNull()
    equal = reduce(and_, [F.col(f"version.{c}").eqNullSafe(F.col(f"source.{c}")) for c in tracked], held & given)
    return (pairs.withColumn("equal", equal)
            .select(*([dealt_by] if dealt_by else []), "version", "source", "equal", "first",
                    (given & (~held | (F.col("first") & (F.col("__varied") | ~F.col("equal"))))).alias("opens")))


#: Names of the `change_counts`.
CHANGES = ["new_keys", "changed_keys", "unchanged_rows", "absent_rows"]


def change_counts() -> list[Column]:
    """What a run does to its keys, counted over the pairs of `compare_with_current`."""
    held = F.col("version").isNotNull()
    counted = [~held, held & F.col("opens"), F.col("equal"), F.col("source").isNull()]
    return [F.count_if(condition).alias(name) for name, condition in zip(CHANGES, counted)]


def scd2_apply(history: DataFrame, source: DataFrame, keys: Sequence[str], run_ts: datetime,
               window: TimeWindow | None = None, on_missing: str = "drop",
               replacement_offset_ms: int = 1, changes: Observation | None = None, dealt_by: str | None = None) -> DataFrame:
    """One SCD2 run of `source` (one row per non-NULL key) onto `history`.

    With a `window`, only history rows whose time lies inside it take part;
    rows outside it, or with a NULL or unreadable time, pass through.  Closed
    versions always pass through.  Replacement versions get the run's epoch
    milliseconds plus `replacement_offset_ms` in their `scd_key`.  `changes`
    observes the `change_counts` while the new history is written.

    `dealt_by` names a column of both sides that the keys determine and by which the
    source has been repartitioned.  The history is then dealt out by it too, nothing is
    shuffled again, and the result is dealt out alike and ends in that column.
    """
    if on_missing not in ("drop", "keep"):
        raise ValueError("on_missing must be 'drop' or 'keep'")
    keys, tracked = list(keys), [c for c in source.columns if c != dealt_by]
    dealt = [dealt_by] if dealt_by else []
    out_cols = ["scd_key", *tracked, "scd_start_timestamp", "scd_end_timestamp", "scd_is_current"]
    history = history.select(*out_cols, *dealt)
    if dealt_by:
        history = history.repartition(dealt_by)
    part_of_run = F.col("scd_is_current")
    if window is not None:
        part_of_run = part_of_run & window.contains_or_false()
        source = source.filter(window.contains_or_false())
    stays = ~part_of_run
    if on_missing == "keep":
        stays = stays | (part_of_run & ~_all_set(keys))

    pairs = compare_with_current(history.filter(part_of_run & _all_set(keys)), source.filter(_all_set(keys)),
                                 [*dealt, *keys], tracked, dealt_by)
    if changes is not None:
        pairs = pairs.observe(changes, *change_counts())
    run_time, ms = F.lit(run_ts).cast("timestamp_ntz"), epoch_ms(run_ts)
    held, given = F.col("version").isNotNull(), F.col("source").isNotNull()
    closes = held & given & ~F.col("equal")
    keeps = held & (given | F.lit(on_missing == "keep"))
    old = F.when(keeps, F.struct(
        F.col("version.scd_key").alias("scd_key"), *[F.col(f"version.{c}").alias(c) for c in tracked],
        F.col("version.scd_start_timestamp").alias("scd_start_timestamp"),
        F.when(closes, run_time).otherwise(F.col("version.scd_end_timestamp")).alias("scd_end_timestamp"),
        (~closes).alias("scd_is_current")))
    source_keys = [f"source.{k}" for k in keys]
    new = F.when(F.col("opens"), F.struct(
        F.when(held, scd_key(source_keys, ms + replacement_offset_ms)).otherwise(scd_key(source_keys, ms)).alias("scd_key"),
        *[F.col(f"source.{c}").alias(c) for c in tracked], run_time.alias("scd_start_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("scd_end_timestamp"), F.lit(True).alias("scd_is_current")))
    return history.filter(stays).unionByName(pairs.select(*dealt, F.inline(F.array_compact(F.array(old, new)))))


def classify_changes(history: DataFrame, source: DataFrame, keys: Sequence[str],
                     tracked: Sequence[str] | None = None) -> DataFrame:
    """One row per key on either side labelled new, changed, unchanged or missing.

    History side: current versions with every key part set.  'unchanged' means
    every current version equals the source row in all tracked columns.
    """
    keys = list(keys)
    tracked = list(tracked or source.columns)
    current = history.filter(F.col("scd_is_current") & _all_set(keys)).select(*dict.fromkeys(["scd_key", *keys, *tracked]))
    pairs = compare_with_current(current, source.filter(_all_set(keys)), keys, tracked)
    label = (F.when(F.col("version").isNull(), "new").when(F.col("source").isNull(), "missing")
             .when(F.col("opens"), "changed").otherwise("unchanged"))
    return pairs.filter(F.col("version").isNull() | F.col("first")).select(
        *[F.coalesce(f"version.{k}", f"source.{k}").alias(k) for k in keys], label.alias("change"))


def rows_valid_at(history: DataFrame, t: datetime) -> DataFrame:
    """Versions valid at instant `t`: started at or before it and not yet ended."""
    tl = F.lit(t).cast("timestamp_ntz")
    return history.filter((F.col("scd_start_timestamp") <= tl) &
                          (F.col("scd_end_timestamp").isNull() | (tl < F.col("scd_end_timestamp"))))
