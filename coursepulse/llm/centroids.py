"""Clustering of vectors around centroids, in exact integer arithmetic.

The nearest centroid is found with the threshold algorithm (Fagin, Lotem and Naor, 2003).
For each dimension the centroids are sorted by their value there. From a vector's own
value, each list is walked outward, one centroid at a time, and every centroid met for the
first time gets its exact distance. No centroid that is still unmet can be nearer than the
sum, over all dimensions, of the squared steps to the next entries. The walk stops when
this sum exceeds the best distance so far.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from coursepulse.llm.common import stored

#: Vectors that are compared at once; bounds the memory of a task.
AT_ONCE = 512


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of each vector, the smaller number on ties."""
    (n, width), k = vectors.shape, len(centroids)
    number, best = np.zeros(n, "int64"), np.full(n, np.iinfo("int64").max)
    order = np.argsort(centroids, axis=0, kind="stable")
    lists = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(width)
    above = np.stack([np.searchsorted(lists[:, d], vectors[:, d]) for d in dims], axis=1) if n else np.zeros((0, width), "int64")
    below = above - 1
    met = np.zeros((n, k), bool)
    rows = np.arange(n)
    for _ in range(k):
        at, up, down = vectors[rows], above[rows], below[rows]
        # a list that ends on one side goes on on the other; none is at its end before all centroids are met
        step_up = np.where(up < k, lists[np.minimum(up, k - 1), dims] - at, np.iinfo("int64").max)
        step_down = np.where(down >= 0, at - lists[np.maximum(down, 0), dims], np.iinfo("int64").max)
        upward = step_up < step_down
        entry = order[np.where(upward, up, down), dims]
        above[rows], below[rows] = up + upward, down - ~upward
        fresh = np.zeros((len(rows), k), bool)
        fresh[np.arange(len(rows))[:, None], entry] = True
        fresh &= ~met[rows]
        met[rows] |= fresh
        row, centroid = np.nonzero(fresh)
        distance = ((at[row] - centroids[centroid]) ** 2).sum(axis=1)
        full = np.full(fresh.shape, np.iinfo("int64").max)
        full[row, centroid] = distance
        first = full.argmin(axis=1)
        least = full[np.arange(len(rows)), first]
        better = (least < best[rows]) | ((least == best[rows]) & (first < number[rows]))
        number[rows], best[rows] = np.where(better, first, number[rows]), np.where(better, least, best[rows])
        rows = rows[~met[rows].all(axis=1)]
        if not len(rows):
            break
        at, up, down = vectors[rows], above[rows], below[rows]
        next_up = np.where(up < k, lists[np.minimum(up, k - 1), dims] - at, np.iinfo("int64").max)
        next_down = np.where(down >= 0, at - lists[np.maximum(down, 0), dims], np.iinfo("int64").max)
        rows = rows[(np.minimum(next_up, next_down) ** 2).sum(axis=1) <= best[rows]]
        if not len(rows):
            break
    return number, best


def whole_vectors(vectors: DataFrame, width: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and the components as integers, floor(scale x), of vectors with `width` finite components."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter((F.size(vector_col) == width) & usable)
            .select(F.col(id_col).alias("vec_id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and components of AT_ONCE vectors at most."""
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            some = batch.slice(at, AT_ONCE)
            block = some.column(1).flatten().to_numpy(zero_copy_only=False).reshape(some.num_rows, -1)
            if np.abs(block).max() >= math.isqrt(2**61 // block.shape[1]):
                raise OverflowError("the squared distances of these components do not fit into 64 bits")
            yield some.column(0), block


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), "int64")
        for _, block in _blocks(batches):
            number, _ = nearest_centroids(block, centroids)
            np.add.at(totals, number, np.column_stack([np.ones(len(block), "int64"), block]))
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_pydict({"cluster": np.repeat(used, totals.shape[1]),
                                          "place": np.tile(np.arange(totals.shape[1]), len(used)), "total": totals[used].ravel()})

    sums = (vectors.mapInArrow(added, "cluster long, place long, total long").groupBy("cluster", "place")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    found: dict[int, dict[int, int]] = {}
    # one row for each centroid and dimension
    for r in sums.collect():
        found.setdefault(r["cluster"], {})[r["place"]] = int(r["total"])
    out = centroids.copy()
    for cluster, total in found.items():
        out[cluster] = [total[d + 1] // total[0] for d in range(centroids.shape[1])]
    return out


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, width: int = 64, scale: int = 64,
              id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """vec_id, cluster and squared distance of each vector, and the centroids.

    Components x become floor(scale x); where squared distances would not fit into 64
    bits (from about 2**27 on for 64 components) the run fails with an OverflowError. The first
    centroids are the vectors with the smallest SHA-256 of `<seed>:<id>`; in each round every
    vector goes to the nearest centroid and every centroid becomes the floor of its
    vectors' mean. Vectors that are null, of another width or hold a component that
    is null or not finite are left out. Rows with the same id, or none, are vectors
    of their own; of those with one hash, the smaller vector comes first. With fewer
    vectors than `clusters` each starts one. No vectors give no rows and no centroids.
    Other columns are ignored.
    """
    whole = whole_vectors(vectors, width, scale, id_col, vector_col)
    lot = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = whole.select(lot.alias("lot"), "vector").orderBy("lot", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], "int64").reshape(-1, width)
    if len(first):
        for _ in range(rounds):
            centroids = _moved(whole, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches):
            number, distance = nearest_centroids(block, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype("int32")), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    rows = whole.mapInArrow(assigned, f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")
    return stored(rows, "clusters"), centroids.tolist()


def with_inertia(rows: DataFrame) -> DataFrame:
    """`rows` of `clustered` with their distances summed over the cluster and over all."""
    # one row for each centroid
    sums = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return rows.join(F.broadcast(sums), "cluster")


def centroid_digest(centroids: list[list[int]]) -> Column:
    """SHA-256 of the centroid that the column `cluster` names: its components with commas between."""
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return F.get(F.array(*map(F.lit, digests)) if digests else F.array().cast("array<string>"), F.col("cluster"))
