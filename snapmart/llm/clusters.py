"""Clustering of vectors around centroids, whose nearest one the threshold algorithm finds.

For every dimension the centroids' values lie in a sorted list. Each vector walks the
lists outward from its own values, all at once and one step at a time, and measures its
distance to every centroid it meets. A centroid that it hasn't met yet is at least as far
as the steps just taken add up to; once that sum exceeds the best distance, it stops.

All arithmetic is on integers, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.llm.graph import stored

ROWS = 4096  # vectors that walk at once
LIMIT = 1 << 27  # scaled components below it keep every squared distance within 64 bits


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the smaller number of equally near ones, and its squared distance."""
    n, size = x.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    below = np.stack([np.searchsorted(lists[:, d], x[:, d]) for d in range(size)], 1) - 1  # next step down, by row and dimension
    above = below + 1
    distance = np.full((n, len(centroids)), np.iinfo(np.int64).max)
    dimension, walking, far = np.arange(size), np.arange(n), np.iinfo(np.int64).max
    for _ in range(len(centroids)):
        low, high, v = below[walking], above[walking], x[walking]
        down = np.where(low >= 0, v - lists[np.maximum(low, 0), dimension], far)
        up = np.where(high < len(centroids), lists[np.minimum(high, len(centroids) - 1), dimension] - v, far)
        lower = down <= up
        met = np.zeros((len(walking), len(centroids)), bool)
        met[np.arange(len(walking))[:, None], order[np.where(lower, low, high), dimension]] = True
        row, centroid = np.nonzero(met & (distance[walking] == far))
        distance[walking[row], centroid] = ((v[row] - centroids[centroid]) ** 2).sum(1)
        below[walking] = low - lower
        above[walking] = high + ~lower
        frontier = (np.minimum(down, up) ** 2).sum(1)
        walking = walking[frontier <= distance[walking].min(1)]
        if not len(walking):
            break
    best = distance.argmin(1)
    return best, distance[np.arange(n), best]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def cluster_vectors(
    spark: SparkSession, vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, list[list[int]]]:
    """Assign every vector to the nearest of k centroids after some rounds of k-means; returns the rows and the centroids.

    Components x become floor(scale * x). Vectors of another size, and those with a
    null, non-finite or scaled component of 2**27 or more, are left out. The first centroids are
    the k vectors whose ids have the smallest hash, fewer when there are fewer. In each round a
    centroid moves to the mean of its vectors, rounded down; one without vectors stays.

    Rows are vec_id, cluster and distance (squared). Only k sums of each task's vectors are
    shuffled, and only k centroids reach the Spark driver. Repeated rows count as often as they stand.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.expr(f"size(v) = {size} AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs({scale} * x) < {LIMIT})")
    scaled = F.transform("v", lambda x: F.floor(scale * x).cast("int"))
    points = stored(rows.where(F.coalesce(sound, F.lit(False))).select("vec_id", scaled.alias("v")), "points")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.v for r in points.orderBy(key, "v").limit(k).collect()], np.int64).reshape(-1, size)

    def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for x in _blocks(batches, size):
            nearest, _ = nearest_centroids(x, centroids)
            np.add.at(total, nearest, x)
            count += np.bincount(nearest, minlength=len(count))
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(count[some]), pa.array(total[some].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    for _ in range(rounds if len(centroids) else 0):
        now = centroids
        parts = points.select("v").mapInArrow(lambda batches: sums(batches, now), "cluster long, n long, total array<long>")
        added = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[d]).alias(f"d{d}") for d in range(size)])
        centroids = now.copy()
        for r in added.collect():
            centroids[r.cluster] = [r[f"d{d}"] // r.n for d in range(size)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_centroids(x, centroids) for x in _blocks([batch], size)]
            if found:
                cluster, distance = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids.tolist()


def _blocks(batches, size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield _matrix(batch.column(batch.schema.get_field_index("v")).slice(at, ROWS), size)


def with_inertia(spark: SparkSession, assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add what the distances sum up to in each cluster and over all, and a digest of the final centroid."""
    assigned = stored(assigned, "assigned")
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(i, total, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[i])).encode()).hexdigest()) for i, total in sums.items()]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
