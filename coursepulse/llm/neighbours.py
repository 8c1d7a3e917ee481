"""Approximate nearest neighbours by cosine with multi-probe p-stable hashing.

Each of several tables hashes a unit vector by random projections, shifted and
cut into cells of equal width. A query looks into its own bucket and into those
reached by moving some projections to the next cell, in the order in which these
are likely to hold near vectors: by the summed squared distances to the cell
borders crossed. What all tables find is ranked by exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from coursepulse.llm.common import HOT_KEYS, checkpointed, join_frequent

TABLES = 8
PROJECTIONS = 8
PROBES = 40
#: Width of a cell in standard deviations of a projection, which is 1 for unit vectors in any number of dimensions.
WIDTH = 2.5
#: Vectors of a bucket that one task compares.
BUCKET_ROWS = 20_000


def perturbations(projections: int, probes: int) -> list[tuple[int, ...]]:
    """The first `probes` sets of border ranks to cross, by expected cost; the empty set, the own bucket, comes first.

    Ranks 0 to 2 * `projections` - 1 number the borders from the nearest. The
    two borders of one projection have ranks that add up to the highest rank.
    """
    m = projections
    # expected squared distance to the border of each rank, for a uniform place in the cell
    cost = [(j * (j + 1)) / (4 * (m + 1) * (m + 2)) if j <= m else
            1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2))
            for j in range(1, 2 * m + 1)]
    out: list[tuple[int, ...]] = [()]
    heap = [(cost[0], (0,))]
    while heap and len(out) < probes:
        total, ranks = heapq.heappop(heap)
        if not any(2 * m - 1 - r in ranks for r in ranks):
            out.append(ranks)
        last = ranks[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*ranks[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*ranks, last + 1)))
    return out


class PStableHash:
    """Bucket numbers of unit vectors in every table."""

    def __init__(self, dimensions: int, seed: int, projections: int = PROJECTIONS, tables: int = TABLES):
        rng = np.random.default_rng(seed)
        self.lines = rng.standard_normal((tables, dimensions, projections)) / WIDTH
        self.shift = rng.random((tables, projections))
        self.sets = perturbations(projections, PROBES)
        self.mix = rng.integers(1, 1 << 62, projections) * 2 + 1

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """For each vector, tables x probes bucket numbers."""
        out = np.zeros((len(vectors), len(self.lines), probes), "int64")
        for t, (lines, shift) in enumerate(zip(self.lines, self.shift)):
            at = vectors @ lines + shift
            cell = np.floor(at).astype("int64")
            own = (cell * self.mix).sum(axis=1)
            inside = at - cell
            # moves to the cell below and above, by distance to the border
            order = np.argsort(np.concatenate([inside, 1 - inside], axis=1), axis=1)
            m = inside.shape[1]
            step = np.where(order < m, -self.mix[order % m], self.mix[order % m])
            for p, ranks in enumerate(self.sets[:probes]):
                out[:, t, p] = own + step[:, list(ranks)].sum(axis=1)
        return out


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype("float64") if len(vectors) else np.zeros((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # scaled first, as squares of very large or small numbers leave the range of doubles
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _usable(vector: Column) -> Column:
    """Not null, nor holding nulls or non-finite numbers, nor zero or empty."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, seed: int = 0, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The `k` nearest other rows found for each query row: query_id, rank, vec_id and score, the cosine.

    Ties go to the smaller id. Vectors that are null, zero or hold null or
    non-finite numbers take no part, nor do null ids. All vectors must have the
    length of the most common kind; others take no part either. A query for which
    the tables find fewer than `k` rows is compared with all vectors, in blocks.
    Of equal vectors only the `k` + 1 smallest ids can be among the nearest, so
    vectors are searched once for each distinct value. Rows that repeat id and
    vector count once. No rows give no rows.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           is_query.alias("query"))
            .filter(F.col("vec_id").isNotNull() & _usable(F.col("vector"))))
    common = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashing = PStableHash(common["d"], seed)
    rows = rows.filter(F.size("vector") == common["d"]).withColumn("value", F.sha2(F.to_json("vector"), 256))
    distinct = checkpointed(
        rows.groupBy("value").agg(F.first("vector").alias("vector"), F.max("query").alias("query"), F.count("*").alias("n"))
        .withColumn("place", F.monotonically_increasing_id()))
    distinct = checkpointed(distinct.join(_smallest_ids(rows.select("value", "vec_id"), k + 1), "value"))

    def entries(probes: int) -> Callable:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                for at in range(0, len(pdf), 1000):
                    some = pdf.iloc[at:at + 1000]
                    found = hashing.buckets(_unit(_matrix(some["vector"])), probes)
                    yield (some.loc[some.index.repeat(found[0].size)]
                           .assign(table=np.tile(np.repeat(np.arange(found.shape[1]), probes), len(some)), bucket=found.ravel()))
        return run

    kept = distinct.select("place", "vector", "ids")
    schema = "place long, vector array<double>, ids array<long>, table int, bucket long"
    index = kept.mapInPandas(entries(1), schema)
    asked = distinct.filter("query").select("place", "vector", "ids")
    # buckets of more than BUCKET_ROWS vectors are divided; at most 1 in BUCKET_ROWS entries makes one
    large = F.broadcast(checkpointed(index.groupBy("table", "bucket").count().filter(F.col("count") > BUCKET_ROWS)
                                     .select("table", "bucket", F.ceil(F.col("count") / BUCKET_ROWS).alias("parts"))))
    n = distinct.count()
    best = _search(asked.mapInPandas(entries(PROBES), schema).join(large, ["table", "bucket"], "left"),
                   index.join(large, ["table", "bucket"], "left"), k, n * TABLES)
    short = asked.join(best.groupBy("place").count().filter(F.col("count") > k), "place", "left_anti")
    whole = (F.lit(-1).alias("table"), F.lit(0).cast("long").alias("bucket"), F.lit(1 + n // BUCKET_ROWS).alias("parts"))
    best = best.unionByName(_search(short.select("*", *whole), kept.select("*", *whole), k, n))
    # back from distinct vectors to rows
    lists = (best.groupBy("place").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))).alias("found"))
             .join(distinct.select("place", "value", "n"), "place").select("value", "n", "found"))
    queries = rows.filter("query").select(F.col("vec_id").alias("query_id"), "value").distinct()
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (join_frequent(queries, checkpointed(lists), ["value"], "n", "query_id")
            .select("query_id", F.posexplode(others).alias("rank", "found"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", (-F.col("found.s")).alias("score")))


def _smallest_ids(rows: DataFrame, n: int) -> DataFrame:
    """`value` and its `n` smallest distinct ids, brought together in two steps so that no task gets all rows of a value."""
    def cut(ids: Column) -> Column:
        return F.slice(F.array_sort(F.array_distinct(ids)), 1, n)

    part = F.pmod(F.xxhash64("vec_id"), F.lit(HOT_KEYS))
    some = Window.partitionBy("value", part).orderBy("vec_id")
    few = rows.distinct().withColumn("at", F.row_number().over(some)).filter(F.col("at") <= n)
    return few.groupBy("value").agg(cut(F.collect_list("vec_id")).alias("ids"))


def _search(queries: DataFrame, index: DataFrame, k: int, size: int) -> DataFrame:
    """The `k` + 1 best ids (place, vec_id, score) for each query among the index rows of its buckets.

    `parts` tells into how many parts a bucket is divided; a query looks into all.
    """
    parts = F.coalesce("parts", F.lit(1))
    index = index.withColumn("part", F.pmod(F.xxhash64("place"), parts)).drop("parts")
    queries = queries.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts", "ids")
    queries = queries.toDF(*queries.columns)  # new column ids, as both sides come from one table
    bucket = ["table", "bucket", "part"]
    task = F.pmod(F.xxhash64(*bucket), F.lit(max(12, size // BUCKET_ROWS))).alias("task")

    def compare(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        out = []
        places = found.groupby(bucket).indices if len(asked) else {}
        for key, some in asked.groupby(bucket):
            if key in places:
                out += _best(some, found.iloc[places[key]], k)
        return pd.DataFrame(out, columns=["place", "vec_id", "score"])

    found = queries.groupBy(task).cogroup(index.groupBy(task)).applyInPandas(compare, "place long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "vec_id"))
    return checkpointed(found.groupBy("place", "vec_id").agg(F.max("score").alias("score"))
                        .withColumn("at", rank).filter(F.col("at") <= k + 1).drop("at"))


def _best(queries: pd.DataFrame, found: pd.DataFrame, k: int) -> list[tuple[int, int, float]]:
    """For each query the `k` + 1 nearest ids with their cosines, ties by id."""
    vectors, ids, out = _unit(_matrix(found["vector"])), found["ids"].to_numpy(), []
    for at in range(0, len(queries), 256):
        some = queries.iloc[at:at + 256]
        scores = _unit(_matrix(some["vector"])) @ vectors.T
        bounds = -np.partition(-scores, k, axis=1)[:, k] if len(vectors) > k else scores.min(axis=1)
        for place, row, bound in zip(some["place"], scores, bounds):
            near = [(-row[j], i) for j in np.flatnonzero(row >= bound) for i in ids[j]]
            out += [(place, i, -s) for s, i in heapq.nsmallest(k + 1, near)]
    return out
