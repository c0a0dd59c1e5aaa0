"""Approximate nearest neighbours with one navigable small-world graph per shard.

Distinct vectors are dealt into shards of bounded size.  Each shard's graph has
levels: every vector lies on level 0 and each further level keeps one vector in
`LINKS`.  A level's links are flat arrays, one row of neighbour positions per
vector, chosen from its nearest vectors so that they point in different
directions.  A search enters at the top level, follows links towards the query
and goes down with the best vectors found.  Query blocks visit every shard, whose
graph is sent and opened once for all of them, and the nearest of all shards are
merged.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.llm.storage import store

#: Distinct vectors per shard, on average; bounds a shard's memory and the time to build its graph.
SHARD_VECTORS = 16_384
#: Queries searched together.
QUERY_BLOCK = 512
#: Links of a vector on each level, and nearest vectors from which they are chosen.
LINKS, CHOICES = 24, 64
#: Vectors that a search keeps in view on level 0, and on the levels above.
BREADTH, UPPER_BREADTH = 96, 24

RESULT_FIELDS = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or all zero, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of `a` and all rows of `b`."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T), 0)


def link_level(vectors: np.ndarray, links: int = LINKS, choices: int = CHOICES) -> np.ndarray:
    """Neighbour positions per vector, nearest first, filled up with -1.

    A near vector is linked unless an already linked one is nearer to it than the
    vector itself; half of the places are kept for links back from vectors that
    chose this one, so that every vector can be reached.
    """
    count = len(vectors)
    choices = min(choices, count - 1)
    table = np.full((count, links), -1, dtype=np.int32)
    if choices < 1:
        return table
    forward = links // 2
    for start in range(0, count, 256):
        block = np.arange(start, min(start + 256, count))
        distance = _squared(vectors[block], vectors)
        distance[np.arange(len(block)), block] = np.inf
        near = np.argpartition(distance, choices - 1, axis=1)[:, :choices]
        gap = np.take_along_axis(distance, near, 1)
        order = np.argsort(gap, axis=1)
        near, gap = np.take_along_axis(near, order, 1), np.take_along_axis(gap, order, 1)
        around = vectors[near]
        norms = (around * around).sum(2)
        between = norms[:, :, None] + norms[:, None, :] - 2 * (around @ around.transpose(0, 2, 1))
        chosen = np.zeros(near.shape, dtype=bool)
        for c in range(choices):
            hidden = (chosen & (between[:, c, :] < gap[:, c, None])).any(1)
            chosen[:, c] = ~hidden & (chosen.sum(1) < forward)
        rank = np.cumsum(chosen, axis=1) - 1
        rows, places = np.nonzero(chosen)
        table[block[rows], rank[rows, places]] = near[rows, places]
    source, place = np.nonzero(table >= 0)
    target = table[source, place].astype(np.int64)
    one_way = ~np.isin(target * count + source, source * count + target)
    source, place, target = source[one_way], place[one_way], target[one_way]
    order = np.lexsort((place, target))  # a vector's most eager choosers come first
    source, target = source[order], target[order]
    turn = np.arange(len(target)) - np.searchsorted(target, target)
    used = (table >= 0).sum(1)
    fits = turn + used[target] < links
    table[target[fits], (turn + used[target])[fits]] = source[fits]
    return table


def build_graph(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Flat arrays of a shard's graph: per level its members and their links."""
    levels = np.floor(-np.log(np.random.default_rng(0).random(len(vectors)) + 1e-12) / np.log(LINKS)).astype(int)
    graph = {}
    for level in range(levels.max() + 1):
        members = np.nonzero(levels >= level)[0].astype(np.int32)
        graph[f"members{level}"], graph[f"links{level}"] = members, link_level(vectors[members])
    return graph


def _walk(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, start: np.ndarray, breadth: int) -> np.ndarray:
    """Positions of the nearest vectors found from `start` on one level, nearest first, -1 where there are none.

    All queries take a step together: each expands the nearest vector in view
    that it has not expanded yet, until there is none left.
    """
    count, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(vectors) + 1), dtype=bool)
    seen[:, -1] = True  # the place that -1 points to
    seen[rows, start] = True
    away = lambda r, at: np.where(at < 0, np.inf, ((vectors[at] - queries[r][:, None, :]) ** 2).sum(2))
    view, gap = start, away(np.arange(count), start)
    done = view < 0
    while True:
        waiting = np.where(done, np.inf, gap)
        active = np.nonzero(np.isfinite(waiting.min(1)))[0]
        if not len(active):
            return view
        pick = waiting[active].argmin(1)
        done[active, pick] = True
        fresh = links[view[active, pick]]
        fresh = np.where(seen[active[:, None], fresh], -1, fresh)
        seen[active[:, None], fresh] = True
        new_view = np.concatenate([view[active], fresh], 1)
        new_gap = np.concatenate([gap[active], away(active, fresh)], 1)
        new_done = np.concatenate([done[active], fresh < 0], 1)
        order = np.argsort(new_gap, axis=1, kind="stable")[:, :breadth]
        if view.shape[1] < breadth:
            pad = ((0, 0), (0, breadth - view.shape[1]))
            view, gap, done = np.pad(view, pad, constant_values=-1), np.pad(gap, pad, constant_values=np.inf), np.pad(done, pad, constant_values=True)
        width = order.shape[1]
        for old, new in ((view, new_view), (gap, new_gap), (done, new_done)):
            old[active, :width] = np.take_along_axis(new, order, 1)


def search_graph(queries: np.ndarray, vectors: np.ndarray, graph: dict[str, np.ndarray]) -> np.ndarray:
    """Positions of the vectors nearest to each query, nearest first, filled up with -1."""
    top = len(graph) // 2 - 1
    start = np.zeros((len(queries), 1), dtype=np.int32)
    for level in range(top, -1, -1):
        members = graph[f"members{level}"]
        found = _walk(queries, vectors[members], graph[f"links{level}"], start, BREADTH if level == 0 else UPPER_BREADTH)
        if level:
            below = np.append(np.searchsorted(graph[f"members{level - 1}"], members), -1)
            start = below[found].astype(np.int32)
    return found


def _pack(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float32)


def build_index(embeddings: DataFrame, k: int) -> DataFrame:
    """The stored index, one row per shard: dims, shard and its packed arrays.

    Equal vectors are one node with the k + 1 smallest of their numbers; no
    search for k neighbours can return a later one.
    """
    ranked = embeddings.withColumn("copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
    nodes = store(ranked.where(F.col("copy") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                  .withColumn("dims", F.size("embedding")), "vectors")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ids", key=lambda ids: ids.str[0])
        vectors, lengths = _stack(rows["embedding"]), rows["ids"].map(len).to_numpy()
        packed = _pack(vectors=vectors, ids=np.concatenate(rows["ids"].to_numpy()).astype(np.int64),
                       ends=np.cumsum(lengths), **build_graph(vectors))
        return pd.DataFrame([(*key, packed)], columns=["dims", "shard", "graph"])

    return store(nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
                 .groupBy("dims", "shard").applyInPandas(build, "dims int, shard int, graph binary"), "graphs")


def _search_block(query_ids: np.ndarray, queries: np.ndarray, shard: dict[str, np.ndarray], k: int) -> pd.DataFrame:
    """The k nearest of one shard for each query, by exact distances in double precision."""
    graph = {name: shard[name] for name in shard if name.startswith(("members", "links"))}
    vectors, ids, ends = shard["vectors"], shard["ids"], shard["ends"]
    starts, found = ends - np.diff(ends, prepend=0), search_graph(queries, vectors, graph)
    query, place = np.nonzero(found >= 0)
    node = found[query, place]
    score = np.sqrt(((vectors[node].astype(np.float64) - queries[query].astype(np.float64)) ** 2).sum(1))
    copies = ends[node] - starts[node]
    at = np.repeat(starts[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    rows = pd.DataFrame({"query_id": np.repeat(query_ids[query], copies), "vec_id": ids[at], "score": np.repeat(score, copies)})
    rows = rows[rows["query_id"] != rows["vec_id"]].sort_values(["query_id", "score", "vec_id"])
    return rows.groupby("query_id").head(k)


def nearest(embeddings: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest vectors found for each query row: query_id, rank, vec_id and Euclidean distance as score.

    Queries are the rows where `is_query` holds; a row is never its own
    neighbour, and ties go to the smaller vec_id.  Rows that repeat a vec_id with
    its vector each count as a neighbour.  Rows that are not `usable`
    take no part, and vectors are compared with those of equal length only.
    """
    vectors = store(embeddings.where(usable(F.col("embedding"))).select("vec_id", "embedding", is_query.alias("is_query")), "usable")
    index = build_index(vectors.drop("is_query"), k)
    queries = vectors.where("is_query").distinct()
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], _pack(ids=rows["vec_id"].to_numpy(), vectors=_stack(rows["embedding"])))],
                            columns=["dims", "queries"])

    packed = (queries.groupBy(F.size("embedding").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
              .applyInPandas(block, "dims int, queries binary"))
    # Every block of queries goes to every shard; both are few, whatever the number of vectors in them.
    visits = packed.join(index.groupBy("dims").agg(F.collect_list("shard").alias("shards")), "dims").withColumn("shard", F.explode("shards"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                arrays = np.load(io.BytesIO(row.packed))
                if row.is_query:
                    yield _search_block(arrays["ids"], arrays["vectors"], shard, k)
                else:
                    shard = {name: arrays[name] for name in arrays.files}

    # A shard's graph comes first, then all blocks that visit it.
    found = (index.select("dims", "shard", F.lit(False).alias("is_query"), F.col("graph").alias("packed"))
             .union(visits.select("dims", "shard", F.lit(True), "queries"))
             .repartition("dims", "shard").sortWithinPartitions("dims", "shard", "is_query").select("is_query", "packed")
             .mapInPandas(search, RESULT_FIELDS))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
