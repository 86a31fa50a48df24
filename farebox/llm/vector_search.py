"""Nearest vectors by cosine, found by walking directed graphs.

The vectors are dealt into shards.  In each shard every vector points to some near ones: a greedy
search of the graph so far proposes them, and of these an edge is kept only if no kept
neighbour is much nearer to its end.  So edges lead in all directions, and few steps cross a
shard.  A query walks the graph of each shard with a beam of best finds, and its best finds of
all shards are put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.frames import written
from farebox.llm.vector_codes import usable

#: Different vectors in a shard, on average.  Larger shards take more memory and time to build, and less time to search.
SHARD_ROWS = 10_000
#: Queries that one task takes through a shard; more of them go to further tasks.
QUERIES = 20_000
#: Edges of a vector, and finds that a search keeps.  The first BEAM vectors of a shard are where every search starts.
DEGREE, BEAM = 32, 96
#: An edge goes if a kept neighbour is nearer to its end than the squared distance divided by this.
RELAXED = 1.4
#: Searches that run side by side.
TOGETHER = 500


def _squares(vectors: np.ndarray, ids: np.ndarray, towards: np.ndarray) -> np.ndarray:
    """Squared distances between unit vectors: of each row of ``ids`` to its own vector in ``towards``."""
    return 2 - 2 * np.matmul(vectors[ids], towards[:, :, None])[:, :, 0]


def beam_search(queries: np.ndarray, vectors: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, squared distances) of the best finds of each query, nearest first; place -1 where there are fewer than BEAM.

    All queries take a step at once: each looks at the neighbours of its nearest finds that it has not left yet.
    """
    n, start = len(queries), min(BEAM, len(vectors))
    row, column = np.arange(n)[:, None], np.arange(1, 4 * DEGREE + 1, dtype=np.int16)
    seen = np.zeros((n, len(vectors)), np.int16)
    seen[:, :start] = 1
    found = np.full((n, BEAM), -1)
    found[:, :start] = np.arange(start)
    far = np.full((n, BEAM), np.inf, np.float32)
    far[:, :start] = _squares(vectors, found[:, :start], queries)
    left = np.arange(BEAM) >= np.full((n, 1), start)
    order = np.argsort(far, axis=1)
    found, far = found[row, order], far[row, order]
    active = np.arange(n)
    while len(active):
        own = active[:, None]
        # The nearest finds not yet left; those already left or missing come last and lead nowhere.
        leave = np.argsort(left[active], axis=1, kind="stable")[:, :4]
        ends = np.where(left[own, leave][:, :, None], -1, edges[found[own, leave]]).reshape(len(active), -1)
        left[own, leave] = True
        new = (ends >= 0) & (seen[own, ends] == 0)
        # A vector that several edges reach counts once: the last of them leaves its mark.
        query, edge = np.nonzero(new)
        seen[active[query], ends[query, edge]] = column[edge]
        new[query, edge] = seen[active[query], ends[query, edge]] == column[edge]
        query, edge = np.nonzero(new)
        distance = np.full(ends.shape, np.inf, np.float32)
        distance[query, edge] = 2 - 2 * np.einsum("ij,ij->i", vectors[ends[query, edge]], queries[active[query]])
        far_all = np.concatenate([far[active], distance], axis=1)
        order = np.argsort(far_all, axis=1, kind="stable")[:, :BEAM]
        pick = np.arange(len(active))[:, None]
        far[active] = far_all[pick, order]
        found[active] = np.concatenate([found[active], np.where(new, ends, -1)], axis=1)[pick, order]
        left[active] = np.concatenate([left[active], ~new], axis=1)[pick, order]
        active = active[~left[active].all(axis=1)]
    return found, far


def pruned(own: np.ndarray, ends: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """At most DEGREE of the proposed ``ends`` (-1: none) for each vector of ``own``: near ones in different directions."""
    distance = np.where((ends < 0) | (ends == own[:, None]), np.inf, _squares(vectors, ends, vectors[own]))
    near = vectors[ends]
    between = 2 - 2 * np.matmul(near, near.swapaxes(1, 2))
    kept, row = np.full((len(own), DEGREE), -1), np.arange(len(own))
    for place in range(DEGREE):
        best = distance.argmin(axis=1)
        some = np.isfinite(distance[row, best])
        if not some.any():
            break
        kept[some, place] = ends[row, best][some]
        distance[RELAXED * between[row, best] <= distance] = np.inf
        distance[row, best] = np.inf
    return kept


def _linked_back(new: np.ndarray, edges: np.ndarray, vectors: np.ndarray) -> None:
    """Adds the way back of the edges from ``new``; a vector with too many edges keeps the nearest and prunes them."""
    start = np.repeat(new, DEGREE)
    end = edges[new].ravel()
    start, end = start[end >= 0], end[end >= 0]
    known = np.unique(end)
    old = edges[known]
    start = np.concatenate([start, old[old >= 0]])
    end = np.concatenate([end, np.repeat(known, (old >= 0).sum(axis=1))])
    end, start = np.divmod(np.unique(end * len(vectors) + start), len(vectors))
    distance = 2 - 2 * np.einsum("ij,ij->i", vectors[start], vectors[end])
    order = np.lexsort([distance, end])
    start, end = start[order], end[order]
    place = np.arange(len(end)) - np.searchsorted(end, end)
    near = place < 3 * DEGREE
    proposed = np.full((len(known), 3 * DEGREE), -1)
    proposed[np.searchsorted(known, end[near]), place[near]] = start[near]
    full = proposed[:, DEGREE] >= 0
    edges[known[~full]] = proposed[~full, :DEGREE]
    for at in range(0, full.sum(), TOGETHER):
        own = np.flatnonzero(full)[at : at + TOGETHER]
        edges[known[own]] = pruned(known[own], proposed[own], vectors)


def linked(vectors: np.ndarray) -> np.ndarray:
    """The edges of every unit vector to others: (vector, DEGREE) places, -1 for none."""
    edges = np.full((len(vectors), DEGREE), -1)
    done = min(BEAM, len(vectors))
    first = np.arange(done)
    edges[:done] = pruned(first, np.tile(first, (done, 1)), vectors)
    while done < len(vectors):
        new = np.arange(done, min(2 * done, done + TOGETHER, len(vectors)))
        found, _ = beam_search(vectors[new], vectors[:done], edges)
        edges[new] = pruned(new, found, vectors)
        _linked_back(new, edges, vectors)
        done += len(new)
    return edges


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scaled(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors multiplied by powers of two, which changes no cosine and keeps all squares in range."""
    vectors = _matrix(column)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _units(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _vectors(rows: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """(vec_id, vector) of the usable rows, one for each id."""
    own = usable(rows, vector).select(F.col(vector_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    return own.where(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build(rows: DataFrame, k: int, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The stored index of all ``rows``: (shard, place, vector, ids, edges).

    Equal vectors are one entry with their k + 1 smallest ids, all that a search for k can return.
    """
    first = Window.partitionBy("vector").orderBy("vec_id")
    alike = _vectors(rows, vector_id, vector).withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1)
    alike = written(alike.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "different-vectors")
    shards = max(1, -(-alike.count() // SHARD_ROWS))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("order", "ascending")])
        edges = linked(_units(_scaled(table["vector"])))
        places = pa.array(range(len(table)), pa.int32())
        columns = [table["shard"], places, table["vector"], table["ids"], pa.array(list(edges.astype(np.int32)), pa.list_(pa.int32()))]
        return pa.table(columns, ["shard", "place", "vector", "ids", "edges"])

    digest = F.xxhash64("vector")
    dealt = alike.select(F.pmod(digest, F.lit(shards)).cast("int").alias("shard"), digest.alias("order"), "vector", "ids")
    index = dealt.groupBy("shard").applyInArrow(link, "shard int, place int, vector array<double>, ids array<long>, edges array<int>")
    return written(index, "vector-graph")


def search(index: DataFrame, queries: DataFrame, k: int, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest vectors found for each row of ``queries``, but for its own id.

    score is the cosine in double precision; the nearest comes first, then the smaller id.  Rows without
    an id or a finite vector other than zero take no part, neither as queries nor in the index.  Of several
    vectors with one id the smallest counts.
    """
    asked = written(_vectors(queries, vector_id, vector), "vector-queries")
    blocks = max(1, -(-asked.count() // QUERIES))

    shards = index.agg(F.coalesce(F.max("shard"), F.lit(0)) + 1).first()[0]
    kind = "query_id long, ids array<long>, score double"

    def walk(shard: pa.Table, own: pa.Table) -> pa.Table:
        if not len(shard) or not len(own):
            return pa.table([pa.array([], x) for x in (pa.int64(), pa.list_(pa.int64()), pa.float64())], ["query_id", "ids", "score"])
        shard = shard.sort_by([("place", "ascending")])
        vectors, edges, wanted = _scaled(shard["vector"]), _matrix(shard["edges"]), _scaled(own["vector"])
        units, norms = _units(vectors), np.linalg.norm(vectors, axis=1)
        query, place, score = [], [], []
        for at in range(0, len(own), TOGETHER):
            part = wanted[at : at + TOGETHER]
            found, _ = beam_search(_units(part), units, edges)
            cosine = np.einsum("qcd,qd->qc", vectors[found], part) / norms[found] / np.linalg.norm(part, axis=1)[:, None]
            cosine[found < 0] = -np.inf
            best = np.argsort(-cosine, axis=1, kind="stable")[:, : k + 1]
            number, rank = np.nonzero(np.take_along_axis(found, best, 1) >= 0)
            query.append(at + number)
            place.append(found[number, best[number, rank]])
            score.append(cosine[number, best[number, rank]])
        query, place, score = (pa.array(np.concatenate(x)) for x in (query, place, score))
        return pa.table([own["vec_id"].take(query), shard["ids"].take(place), score], ["query_id", "ids", "score"])

    each = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    each = each.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "block", "vec_id", "vector")
    parts = index.select("shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "place", "vector", "ids", "edges")
    found = parts.groupBy("shard", "block").cogroup(each.groupBy("shard", "block")).applyInArrow(walk, kind)
    pairs = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
