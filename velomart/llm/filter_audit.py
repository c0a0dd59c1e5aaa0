"""How quality filters interact: what each of them removes in every order of applying them.

Each document fails or passes every filter, whatever the order.  Its part of the
corpus is therefore summed up by a table with one axis per filter and the places
pass and fail on each: with five filters 2x2x2x2x2 counts.  What a step of an
order removes is a contraction of that table: pass on the axes of the filters
before it, fail on its own, all on the rest.

The corpus is read once and reduced to these counts; the orders cost nothing more.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm.storage import store

#: The filters: A few words, B repetitive wording, C many capitals, D markup characters, E copy of another document.
FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT, MARKUP = 100, 80, 10, r"[#$%&*|]"

#: What an axis of the table of counts is weighed with: its documents that pass, that fail, or all.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each filter that looks at one text alone; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))
    count, capitals = F.size(words), F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return [count < LEAST_WORDS, F.size(F.array_distinct(words)) * F.lit(100) < count * LEAST_DISTINCT_PERCENT,
            capitals * 100 > F.length(text).cast("long") * MOST_CAPITALS_PERCENT, text.rlike(MARKUP)]


def count_outcomes(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and outcome of all filters: part, outcome, documents, good and toxic.

    `outcome` has a binary digit per filter, set if the document fails it, the
    first filter's the highest.  The part is `lang`, null counting as empty.  A
    document is a copy if a smaller doc_id has the same text, whatever other
    filters do; rows without a doc_id are no copies and have none.
    """
    checked = store(documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        sum((F.when(fails, F.lit(2 << place)).otherwise(0) for place, fails in enumerate(reversed(text_failures(F.col("text"))))), F.lit(0)).alias("outcome")), "checked-texts")
    # Stored, so that the join that follows can split a text with very many copies over several tasks.
    shared = store(checked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").select("digest", "first"), "shared-texts")
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copy = F.when(F.col("doc_id") > F.col("first"), 1).otherwise(0)
    return (checked.join(shared, "digest", "left").withColumn("outcome", F.col("outcome") + copy).join(judged, "doc_id", "left")
            .groupBy("part", "outcome").agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))


def contract(table: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of totals per row of `weights`, which holds a pair (pass, fail) for each filter.

    The first axis of `table` lists what is counted, and each further one is a filter's.
    """
    axes = range(1, table.ndim)
    operands = [item for axis in axes for item in (weights[:, axis - 1], [table.ndim, axis])]
    return np.einsum(table, [0, *axes], *operands, [table.ndim, 0])


def audit_part(part: str, table: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """The report of one part from its table of documents, good and toxic ones."""
    steps = [(order, step) for order in permutations(range(len(filters))) for step in range(len(filters))]

    def total(weigh) -> np.ndarray:
        return contract(table, np.array([[weigh(order.index(axis), step) for axis in range(len(filters))] for order, step in steps]))

    removed = total(lambda place, step: PASS if place < step else FAIL if place == step else ALL)
    own = np.array([order[step] for order, step in steps])
    return pd.DataFrame({
        "part": part, "filter_order": ["".join(filters[axis] for axis in order) for order, _ in steps], "step": [step + 1 for _, step in steps],
        "kept": total(lambda place, step: PASS if place <= step else ALL)[:, 0], "removed": removed[:, 0],
        "redundant": total(lambda place, step: FAIL if place == step else ALL)[:, 0] - removed[:, 0],
        "unique_fails": total(lambda place, step: FAIL if place == step else PASS)[:, 0],
        "good_lost": removed[:, 1], "toxic_lost": removed[:, 2],
        "shapley": np.array([removed[own == axis, 0].sum() for axis in range(len(filters))])[own]})


def audit(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: what is kept and removed, and what that removal costs.

    `redundant` documents fail the step's filter but were removed before,
    `unique_fails` fail no other filter, and `shapley` sums what the filter
    removes over all orders.  `good_lost` and `toxic_lost` count removed documents
    with these labels; several labels of a doc_id count if one of them says so.
    An empty table has no parts.
    """
    def report(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((3, 2 ** len(FILTERS)), dtype=np.int64)
        table[:, rows["outcome"]] = rows[["documents", "good", "toxic"]].to_numpy().T
        return audit_part(key[0], table.reshape(3, *[2] * len(FILTERS)))

    return count_outcomes(documents, labels).groupBy("part").applyInPandas(report, REPORT)
