"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.storage import store


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node that it reaches, for every node with an edge.

    `edges` has the columns a and b.  Each round hangs a node's larger
    neighbours, then its smaller ones, under its smallest neighbour, so paths
    shorten until every node points straight at its root.  The rounds grow with
    the logarithm of the longest path; no step gathers a node's neighbours.
    """
    edges = store(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .where("high <> low").distinct(), "edges")
    state = None
    while state != (state := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()):
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        raised = both.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("root").alias("low"))
        raised = raised.distinct()
        lowest = raised.groupBy("high").agg(F.min("low").alias("root"))
        edges = store(raised.join(lowest, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
                      .union(lowest.select("high", F.col("root").alias("low"))).distinct(), "edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
