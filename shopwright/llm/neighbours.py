"""Approximate nearest neighbours over balanced posting lists.

Centroids come from a bounded sample, halved again and again at the median. A vector goes to the list
of its nearest centroid, and also to those that are nearly as near. Centroids are found in a neighbour
graph held in memory. A query reads each list whose centroid is not much farther than the nearest one. How
much farther depends on the data and its size, so it is measured: some queries are compared with every
vector, and the ratio is set so that the lists read hold the neighbours found so.
Lists are spread over Spark's shuffle; long ones are dealt over several cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that centroids are fitted on, at most: those with the smallest hash of their id.
SAMPLE = 20_000
#: Vectors for each list, and for each cell of a long list; a list has at least 8 vectors of the sample.
LIST, CELL = 400, 4000
#: A vector is copied to up to COPIES lists within COPY_RATIO of its nearest centroid's distance.
COPIES, COPY_RATIO = 2, 1.05
#: Nearest centroids that each one is linked to, and candidates that a search for a vector's own lists keeps.
LINKS, WIDTH = 16, 12
#: The share of true neighbours that the lists read must hold, measured on up to PROBES queries.
RECALL, PROBES = 0.95, 200


def balanced_centroids(vectors: np.ndarray, size: float) -> np.ndarray:
    """Means of groups of equal size, made by halving at the median between two means."""
    parts, done = [vectors], []
    while parts:
        part = parts.pop()
        if len(part) <= size or len(part) < 2:
            done.append(part.mean(axis=0))
            continue
        ends = part[[0, int(np.argmax(((part - part[0]) ** 2).sum(axis=1)))]]
        for _ in range(8):
            side = part @ (ends[1] - ends[0]) > (ends[1] ** 2 - ends[0] ** 2).sum() / 2
            if side.all() or not side.any():
                break
            ends = np.stack([part[~side].mean(axis=0), part[side].mean(axis=0)])
        order = np.argsort(part @ (ends[1] - ends[0]), kind="stable")
        parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
    means = np.stack(done)
    scale = np.abs(means).max() or 1.0
    return means[np.unique(np.round(means / scale, 9), axis=0, return_index=True)[1]]  # copies of one vector share a list


@dataclass
class PostingLists:
    """The centroid and number of cells of each list, a graph over the centroids, and how far queries read.

    The graph links each centroid to its nearest ones and to a few spread over all. ``scale`` is added to both
    sides of distance ratios, so that there is one for a query that lies on a centroid too.
    """

    centroids: np.ndarray
    cells: np.ndarray
    links: np.ndarray
    scale: float = 0.0
    ratio: float = 1.0

    @classmethod
    def build(cls, centroids: np.ndarray) -> PostingLists:
        n, norm, near = len(centroids), (centroids**2).sum(axis=1), []
        for part in np.split(centroids, range(500, n, 500)):
            near.append(np.argsort(norm - 2 * part @ centroids.T, axis=1, kind="stable")[:, 1 : LINKS + 1])
        far = (np.arange(n)[:, None] + np.array([1, n // 3, n // 2])) % n
        return cls(centroids, np.ones(n, dtype=np.int64), np.hstack([np.concatenate(near), far]))

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search for all vectors at once: the ``width`` nearest lists found, in order, and their distances."""
        n, rows = len(self.centroids), np.arange(len(vectors))[:, None]
        norm, own, width = (self.centroids**2).sum(axis=1), (vectors**2).sum(axis=1)[:, None], min(width, n)
        best = np.tile(np.linspace(0, n - 1, width).astype(np.int64), (len(vectors), 1))
        value = own + norm[best] - 2 * vectors @ self.centroids[best[0]].T if len(vectors) else np.empty((0, width))
        seen, todo = np.zeros((len(vectors), n), dtype=bool), np.ones(best.shape, dtype=bool)
        seen[rows, best] = True
        live = np.arange(len(vectors) if width < n else 0)
        while len(live):
            at = np.argmin(np.where(todo[live], value[live], np.inf), axis=1)
            todo[live, at] = False
            new = np.sort(self.links[best[live, at]], axis=1)
            fresh = ~seen[live[:, None], new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[live[:, None], new] = True
            far = own[live] + norm[new] - 2 * np.matmul(self.centroids[new], vectors[live][:, :, None])[:, :, 0]
            lists, far = np.hstack([best[live], new]), np.hstack([value[live], np.where(fresh, far, np.inf)])
            keep = np.argpartition(far, width - 1, axis=1)[:, :width]
            best[live], value[live] = np.take_along_axis(lists, keep, axis=1), np.take_along_axis(far, keep, axis=1)
            todo[live] = np.take_along_axis(np.hstack([todo[live], fresh]), keep, axis=1)
            live = live[todo[live].any(axis=1)]
        order = np.argsort(value, axis=1, kind="stable")
        return best[rows, order], np.sqrt(np.maximum(value[rows, order], 0))

    def homes(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists that hold each vector, as (row, list) pairs."""
        lists, far = (x[:, :COPIES] for x in self.nearest(vectors, WIDTH))
        row, nth = np.nonzero(far <= far[:, :1] * COPY_RATIO)
        return row, lists[row, nth]

    def to_read(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists within ``ratio`` of each vector's nearest one, as (row, list) pairs.

        A search that ends within the ratio starts again with twice the width, so none of them is cut off.
        """
        left, width, found = np.arange(len(vectors)), 2 * WIDTH, []
        while len(left):
            lists, far = self.nearest(vectors[left], width)
            inside = far + self.scale <= (far[:, :1] + self.scale) * self.ratio
            whole = ~inside[:, -1] | (lists.shape[1] == len(self.centroids))
            row, nth = np.nonzero(inside & whole[:, None])
            found.append((left[row], lists[row, nth]))
            left, width = left[~whole], 2 * width
        empty = np.empty(0, dtype=np.int64)
        return tuple(np.concatenate(c) for c in zip((empty, empty), *found))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<f8").reshape(len(column), -1) if len(column) else np.empty((0, 1))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, list of numbers) as (id, bytes of doubles)."""
    for batch in batches:
        rows = [np.asarray(v, dtype="<f8").tobytes() for v in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["id", "vector"])


def usable(vector: Column) -> Column:
    """Whether a vector has numbers only, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _closest(ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` smallest scores, in order; an id counts once and ties go to the smaller id."""
    order = np.lexsort((ids, score))
    return order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]


def _fit(vectors: DataFrame, rows: int) -> PostingLists:
    """Fit centroids in one task on the sample, and estimate the length of each list from it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        sample = _matrix(pa.concat_arrays([b.column(1) for b in found]))
        share = len(sample) / rows
        centroids = balanced_centroids(sample, max(8, LIST * share))
        lists = PostingLists.build(centroids)
        members = np.bincount(np.concatenate([lists.homes(sample[i : i + 1000])[1] for i in range(0, len(sample), 1000)]), minlength=len(centroids))
        cells = np.ceil(np.maximum(members / share, 1) / CELL).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array([c.tobytes() for c in centroids], pa.binary())], ["cells", "centroid"])

    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).mapInArrow(_packed, "id long, vector binary")
    found = sample.repartition(1).sortWithinPartitions("id", "vector").mapInArrow(run, "cells long, centroid binary").collect()
    lists = PostingLists.build(np.stack([np.frombuffer(r["centroid"], dtype="<f8") for r in found]))
    lists.cells = np.array([r["cells"] for r in found])
    return lists


def _set_ratio(rows: DataFrame, lists: PostingLists, k: int) -> None:
    """Set how much farther than the nearest a list may be for a query to find the share RECALL of its ``k``
    true neighbours.

    The queries with the smallest hashes are compared with all vectors. Each true neighbour is found
    from the ratio of the nearest list that holds it.
    """
    probes = rows.where("query").orderBy(F.xxhash64("id"), "id").limit(PROBES).select("id", "vector").collect()
    if not probes:
        return
    asked, x = np.array([r["id"] for r in probes]), np.array([r["vector"] for r in probes], dtype="<f8")
    far = np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] + (lists.centroids**2).sum(axis=1) - 2 * x @ lists.centroids.T, 0))
    lists.scale = float(far.min(axis=1).mean()) or 1.0
    shared = rows.sparkSession.sparkContext.broadcast((lists, asked, x, (far + lists.scale) / (far.min(axis=1)[:, None] + lists.scale)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, asked, x, ratios = shared.value
        best = [(np.empty(0, np.int64), np.empty(0), np.empty(0))] * len(x)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            members = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype("<f8").reshape(len(ids), -1)
            scores = (x**2).sum(axis=1)[:, None] + (members**2).sum(axis=1) - 2 * x @ members.T
            for i, score in enumerate(scores):
                limit = best[i][1][-1] if len(best[i][0]) == k else np.inf
                at = np.flatnonzero((score <= limit) & (ids != asked[i]))
                at = at[_closest(ids[at], score[at], k)]
                if len(at):
                    row, home = lists.homes(members[at])
                    first = np.full(len(at), np.inf)
                    np.minimum.at(first, row, ratios[i, home])
                    both = [np.concatenate(c) for c in zip(best[i], (ids[at], score[at], first), strict=True)]
                    keep = _closest(both[0], both[1], k)
                    best[i] = (both[0][keep], both[1][keep], both[2][keep])
        probe = np.repeat(np.arange(len(x)), [len(b[0]) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(probe), *[pa.array(np.concatenate(c)) for c in zip(*best, strict=True)]], ["probe", "id", "score", "ratio"])

    found = rows.select("id", "vector").mapInArrow(compare, "probe long, id long, score double, ratio double")
    found = found.groupBy("probe", "id").agg(F.min(F.struct("score", "ratio")).alias("best"))
    rank = F.row_number().over(Window.partitionBy("probe").orderBy("best.score", "id"))
    ratios = sorted(r["ratio"] for r in found.withColumn("rank", rank).where(F.col("rank") <= k).select("best.ratio").collect())
    if ratios:
        lists.ratio = ratios[int(np.ceil(RECALL * len(ratios))) - 1] * (1 + 1e-9)


def nearest_neighbours(table: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query row: (query_id, rank, id, score), by Euclidean distance.

    Rows with a null id, and vectors that are null, zero or not finite, take no part; nor do vectors of
    another length than most. Rows that repeat an id are one neighbour, as near as the nearest of them,
    and never neighbours of each other. Ties go to the smaller id. Without usable rows the result is empty.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    out = "query_id long, id long, score double"
    if lengths is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    rows = rows.where(F.size("vector") == lengths["length"])
    fitted = _fit(rows.select("id", "vector"), lengths["count"])
    _set_ratio(rows, fitted, k)
    shared = table.sparkSession.sparkContext.broadcast(fitted)
    single = table.schema[vector_col].dataType.elementType.simpleString() == "float"
    stored = "<f4" if single else "<f8"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids, asks = part.column(0).to_numpy(), part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                x = part.column(1).flatten().to_numpy(zero_copy_only=False).astype("<f8").reshape(len(ids), -1)
                row, own = lists.homes(x)
                cell = own << 32 | ids[row] % lists.cells[own]
                asked, read = lists.to_read(x[asks])
                asked = np.flatnonzero(asks)[asked]
                times = lists.cells[read]
                ask_cell = np.repeat(read << 32, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                row, query = np.concatenate([row, np.repeat(asked, times)]), np.arange(len(row) + len(ask_cell)) >= len(row)
                raw = [v.tobytes() for v in x.astype(stored)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([cell, ask_cell])), pa.array(ids[row]), pa.array(query), pa.array([raw[i] for i in row], pa.binary())], ["cell", "id", "query", "vector"])

    def search(cell: pa.Table) -> pa.Table:
        ids, query = cell["id"].to_numpy(), cell["query"].to_numpy().astype(bool)
        x = np.frombuffer(b"".join(cell["vector"].to_pylist()), dtype=stored).reshape(len(ids), -1).astype("<f8")
        members, known = x[~query], ids[~query]
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for i, v in zip(ids[query], x[query], strict=True):
            other = known != i
            score, near = np.sqrt(((members[other] - v) ** 2).sum(axis=1)), known[other]
            order = _closest(near, score, k)
            found.append((np.full(len(order), i), near[order], score[order]))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["query_id", "id", "score"])

    dealt = rows.mapInArrow(deal, "cell long, id long, query boolean, vector binary")
    found = dealt.groupBy("cell").applyInArrow(search, out).groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
