"""Keep one row per key: the newest delivery, the latest version, the best candidate.

All of these are `row_number() = 1` over a key window.  Spark plans that as a
`WindowGroupLimit` below the shuffle, so each map task keeps only its best
row per key before anything moves, and a key that holds a large share of the
rows never reaches the reducer in full.  Rows repartitioned beforehand all
move, but unsorted, which costs less where few keys repeat.  The ordering
always ends in a total tie-breaker over the remaining columns, so a recomputed
task (after an executor loss) picks exactly the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(c) -> Column:
    return c if isinstance(c, Column) else F.col(c).asc_nulls_last()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, tie_break: Sequence[str] | None = None) -> DataFrame:
    """Rows ranked first per `keys` by `order` (Column sort expressions or ascending names).

    NULL key values form a group of their own, as in SQL `PARTITION BY`.
    `tie_break` (default: every other column, ascending) makes the choice deterministic.
    """
    keys = list(keys)
    used = set(keys)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in used]
    ordering = [_order(c) for c in order] + [F.col(c).asc_nulls_first() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    rn = "__rank_in_key"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (usable, quarantined) by whether every key part is set."""
    ok = None
    for k in keys:
        cond = F.col(k).isNotNull()
        ok = cond if ok is None else ok & cond
    return df.filter(ok), df.filter(~ok)
