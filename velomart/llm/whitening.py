"""Whitening embeddings: uncorrelated components of equal variance, from exact integer sums.

Entries are scaled to whole numbers, so that sums over any number of vectors are
exact in whatever order they are added.  Variances are all that is gathered: that
of every dimension and that of the sum of every two.  As
var(a + b) = var(a) + var(b) + 2 cov(a, b), they hold all covariances.  Entries are
centred at the whole number next to their mean before they are squared, and what
that leaves is corrected exactly.

Tasks send one number per pair of dimensions; only these, never vectors, reach the
driver, which finds the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from velomart.llm.storage import store

#: Steps that the distance from 0 to 1 is divided into.
SCALE = 256
#: Entries of this size and more don't fit the whole numbers used here, and count as not finite.
LARGEST = 2.0 ** 31 / SCALE


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda entry: F.abs(entry) < LARGEST), F.lit(False))


def whole_numbers(vector: Column) -> Column:
    """Entries in steps of 1/SCALE, rounded down."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * SCALE).cast("int"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _safe(numbers: np.ndarray, largest_term: Callable[[int], int]) -> np.ndarray:
    """`numbers`, as Python's unbounded integers where a term of the given size for the largest could exceed 64 bits."""
    return numbers if largest_term(int(np.abs(numbers).max(initial=0))) < 2 ** 63 else numbers.astype(object)


def add_up(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact totals of what `terms` gives for each block of vectors."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum((terms(_matrix(batch["x"])).astype(object) for batch in batches if len(batch)), 0)
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"place": range(len(total)), "total": [str(number) for number in total]})

    totals = (vectors.select("x").mapInPandas(add, "place int, total string").groupBy("place")
              .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    return [int(row["total"]) for row in totals.orderBy("place").collect()]


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into components: `axes` has a column per component, by falling variance."""
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vector: Column) -> Column:
        """Struct of `deviation`, the squared distance from the mean times count squared, and the whitened components.

        A deviation that no long can hold is null.
        """
        count, sums, weights = self.count, self.sums, self.axes / np.sqrt(self.variances)

        @pandas_udf("deviation long, whitened array<double>")
        def of(vectors: pd.Series) -> pd.DataFrame:
            if not len(vectors):
                return pd.DataFrame({"deviation": [], "whitened": []})
            centred = _safe(_matrix(vectors), lambda most: 2 * count * most) * count - sums
            squares = (_safe(centred, lambda most: most ** 2 * centred.shape[1]) ** 2).sum(axis=1)
            return pd.DataFrame({"deviation": pd.array([int(s) if s < 2 ** 63 else None for s in squares], dtype="Int64"),
                                 "whitened": list(centred.astype(np.float64) / count @ weights)})

        return of(vector)


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on a stored table of vectors `x` of one length; None without any.

    Directions in which the vectors don't vary are no components.
    """
    count = vectors.count()
    if not count:
        return None
    sums = add_up(vectors, lambda x: x.sum(axis=0))
    dims, middle = len(sums), np.array([round(s / count) for s in sums])

    def squares(x: np.ndarray) -> np.ndarray:
        near = _safe(x - middle, lambda most: (2 * most) ** 2 * len(x))
        return np.concatenate([(near ** 2).sum(axis=0), *(((near[:, :1 + i] + near[:, 1 + i:2 + i]) ** 2).sum(axis=0) for i in range(dims - 1))])

    squared = add_up(vectors, squares)
    rest = [s - count * int(m) for s, m in zip(sums, middle)]  # the sums after centring
    # count squared times each variance, in whole numbers
    own = [count * squared[i] - rest[i] ** 2 for i in range(dims)]
    covariance, place = np.diag([v / count ** 2 for v in own]), dims
    for i in range(1, dims):
        for j in range(i):
            both = count * squared[place] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * count ** 2)
            place += 1
    variances, axes = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variances, kind="stable") if variances[i] > 1e-12 * np.trace(covariance)][:components]
    return Whitening(count, np.array(sums), axes[:, order], variances[order], float(np.trace(covariance)))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = len(whitening.variances)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    whitened = vectors.select(whitening.apply(F.col("x"))["whitened"].alias("w"))
    found = whitened.agg(F.count(F.lit(1)), *(F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs)).first()[1:]
    return max((abs(value - (i == j)) for value, (i, j) in zip(found, pairs)), default=0.0)


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """One row per usable vector and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    The fit counts each different vector once, so copies don't bend it; n is how
    many there are.  Rows with a null vector or entries that are null or not
    finite are left out, as are vectors of another length than most have (of
    lengths equally common, the greatest counts).  `explained` is the component's
    share of all variance.  Fewer components are returned where the vectors vary
    in fewer directions.
    """
    rows = store(embeddings.where(usable(F.col("embedding"))).select("vec_id", whole_numbers(F.col("embedding")).alias("x")), "scaled-vectors")
    commonest = rows.groupBy(F.size("x").alias("dims")).count().agg(F.max(F.struct("count", "dims"))["dims"]).first()[0]
    rows = rows.where(F.size("x") == (commonest or 0))
    distinct = store(rows.select("x").distinct(), "distinct-vectors")
    whitening = fit(distinct, components)
    if whitening is None:
        whitening, error = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0), 0.0
    else:
        error = identity_error(distinct, whitening)
    explained = F.array(*(F.lit(float(v / whitening.total_variance)) for v in whitening.variances)).cast("array<double>")
    return (rows.select("vec_id", whitening.apply(F.col("x")).alias("result"))
            .select("vec_id", "result.deviation", F.posexplode("result.whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(whitening.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error")))
