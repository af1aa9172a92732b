"""Nearest neighbours against brute force."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shopwright.llm.neighbours import PostingLists, balanced_centroids, nearest_neighbours


def brute_force(rows, queries, k=10):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], dtype=float)
    found = {}
    for q in queries:
        score = np.sqrt(((x - x[ids == q][0]) ** 2).sum(axis=1))
        found[q] = [int(i) for i in ids[np.lexsort((ids, score))] if i != q][:k]
    return found


def recall(spark, table):
    rows = [(r["vec_id"], r["embedding"]) for r in table.select("vec_id", "embedding").collect()]
    want = brute_force(rows, [r[0] for r in rows if r[0] % 100 == 0])
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["id"])
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    return np.mean([len(set(got[q]) & set(want[q])) / 10 for q in want])


def test_recall(spark, data_root):
    assert recall(spark, spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")) >= 0.9


def test_recall_with_hundreds_of_lists(spark, scratch):
    x = np.random.default_rng(7).normal(size=(200_000, 64))
    x = (x / np.linalg.norm(x, axis=1)[:, None]).astype("f4")
    vectors = pa.ListArray.from_arrays(np.arange(0, x.size + 1, 64, dtype="i4"), x.ravel())
    pq.write_table(pa.table({"vec_id": np.arange(len(x)), "embedding": vectors}), f"{scratch}/vectors.parquet", row_group_size=25_000)
    got = {}
    for r in nearest_neighbours(spark.read.parquet(f"{scratch}/vectors.parquet"), F.col("vec_id") % 500 == 0).collect():
        got.setdefault(r["query_id"], set()).add(r["id"])
    assert len(got) == 400
    want = {q: set(np.argsort(-(x @ x[q]), kind="stable")[1:11].tolist()) for q in got}
    assert np.mean([len(got[q] & want[q]) / 10 for q in got]) >= 0.9


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [None, 1.0]), (None, [1.0, 0.0]), (7, [1.0]), (2, [1.0, 1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest_neighbours(spark.createDataFrame(rows[3:7], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_graph_search_and_distance_ratio():
    pick = np.random.default_rng(1)
    x = (pick.normal(size=(50, 1, 16)) * 4 + pick.normal(size=(50, 200, 16))).reshape(-1, 16)  # clusters
    lists = PostingLists.build(balanced_centroids(x, 20))
    probes = x[::100]
    far = np.sqrt(((probes[:, None] - lists.centroids) ** 2).sum(axis=2))
    found, value = lists.nearest(probes, 12)
    assert np.allclose(np.take_along_axis(far, found, axis=1), value)
    assert np.mean(found[:, 0] == far.argmin(axis=1)) >= 0.95
    lists.scale, lists.ratio = 1.0, 1.3
    want = far + 1 <= (far.min(axis=1)[:, None] + 1) * 1.3
    got = np.zeros_like(want)
    got[lists.to_read(probes)] = True
    assert (got & want).sum() >= 0.95 * want.sum() and got.sum(axis=1).max() > got.sum(axis=1).min()
