"""Gradient-boosted trees over several classes, grown from histograms.

Each round adds one regression tree per class, fitted to the gradient of the
multinomial log loss (Friedman, 2001). The inputs are cut into bins once, and the
train rows are held as blocks of the bins of their stored entries, so that rare categories cost
nothing. Each tree level is one job: tasks add up gradients by node, input and bin, and only
these sums reach the driver, which picks the splits. Several train sets, such as
cross-validation folds, grow their trees in the same jobs.
"""

from __future__ import annotations

import copy
import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from coursepulse.functions.columns import CLASSES

BINS = 32
#: Most train rows for each task of a tree level, and the fewest that are worth a task where cores are free.
TASK_ROWS = 25_000
LEAST_TASK_ROWS = 2_500
#: Most rows of a block, for exact sums.
BLOCK_ROWS = 10_000
#: Rounds after which the rows store their margins anew; tasks add those of later trees as they go.
STORED_EVERY = 8
#: Task results that the driver adds up itself; more are first added up in tasks.
DRIVER_SUMS = 64


class Binning:
    """Upper borders of every input's bins but the last, and the places of the bins in one row of all bins."""

    def __init__(self, edges: list[np.ndarray]):
        self.edges = edges
        self.first = np.cumsum([0, *(len(e) + 1 for e in edges)])
        #: The bin of an entry that a sparse vector leaves out.
        self.zero = np.array([np.searchsorted(e, 0.0) for e in edges], "int64")


class Block:
    """Binned rows: a full column for every input that all rows store, and the stored entries of other inputs, sorted by input."""

    def __init__(self, vectors: pa.Array, binning: Binning):
        self.n = len(vectors)
        row, at, value = _entries(vectors)
        order = np.argsort(at, kind="stable")
        row, at, value = row[order].astype("int32"), at[order], value[order]
        counts = np.bincount(at, minlength=len(binning.edges))
        ends, bins = np.cumsum([0, *counts]), np.zeros(len(at), "uint8")
        for i in np.flatnonzero(counts):
            part = slice(ends[i], ends[i + 1])
            bins[part] = np.searchsorted(binning.edges[i], value[part])
        full = counts == self.n
        self.full, rest = np.flatnonzero(full), ~full[at]
        self.columns = bins[~rest].reshape(len(self.full), self.n)
        self.row, self.bin = row[rest], bins[rest]
        self.start = np.cumsum([0, *np.where(full, 0, counts)])
        self.zero = binning.zero

    def column(self, i: int) -> np.ndarray:
        """The bin of every row for one input."""
        k = np.searchsorted(self.full, i)
        if k < len(self.full) and self.full[k] == i:
            return self.columns[k]
        out = np.full(self.n, self.zero[i])
        part = slice(self.start[i], self.start[i + 1])
        out[self.row[part]] = self.bin[part]
        return out

    def inputs(self) -> np.ndarray:
        """The input of every entry outside the full columns."""
        return np.repeat(np.arange(len(self.zero)), np.diff(self.start))

    def matrix(self) -> np.ndarray:
        """The bins of all rows and inputs."""
        out = np.tile(self.zero.astype("uint8"), (self.n, 1))
        out[:, self.full] = self.columns.T
        out[self.row, self.inputs()] = self.bin
        return out

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, input and bin of all stored entries."""
        return (np.concatenate([np.tile(np.arange(self.n), len(self.full)), self.row]),
                np.concatenate([np.repeat(self.full, self.n), self.inputs()]), np.concatenate([self.columns.ravel(), self.bin]))

    def taken(self, keep: np.ndarray) -> Block:
        """Only the rows for which `keep` is true."""
        out, kept = copy.copy(self), keep[self.row]
        out.n, out.columns = int(keep.sum()), self.columns[:, keep]
        out.row, out.bin = (np.cumsum(keep) - 1)[self.row[kept]].astype("int32"), self.bin[kept]
        out.start = np.cumsum([0, *kept])[self.start]
        return out


def _entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position and value of the stored entries of ML vectors, sparse or dense."""
    indices, values = (vectors.field(name).to_pylist() for name in ("indices", "values"))
    values = [np.asarray(v, "float64") for v in values]
    at = [np.arange(len(v)) if i is None else np.asarray(i, "int64") for i, v in zip(indices, values)]
    row = np.repeat(np.arange(len(values)), [len(v) for v in values])
    none = np.zeros(0)
    return row, np.concatenate([none.astype("int64"), *at]), np.concatenate([none, *values])


@dataclass(frozen=True)
class Round:
    """One tree per class. Inner nodes are numbered level by level; rows with a higher bin than `cut` go right."""

    feature: np.ndarray  # class x inner node
    cut: np.ndarray
    value: np.ndarray  # class x leaf

    def leaves(self, block: Block, c: int, levels: int) -> np.ndarray:
        """Position within level `levels` of the node that each row reaches in the tree of class `c`."""
        at = np.zeros(block.n, "int64")
        for level in range(levels):
            right = np.zeros(block.n, bool)
            for node in range(1 << level):
                k = node + (1 << level) - 1
                here = at == node
                right[here] = (block.column(self.feature[c, k]) > self.cut[c, k])[here]
            at = 2 * at + right
        return at


def _add_margins(margins: np.ndarray, block: Block, trees: Round) -> None:
    for c in range(margins.shape[1]):
        margins[:, c] += trees.value[c, trees.leaves(block, c, trees.value.shape[1].bit_length() - 1)]


def _probabilities(margins: np.ndarray) -> np.ndarray:
    p = np.exp(margins - margins.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def _histogram(block: Block, binning: Binning, leaf: np.ndarray, nodes: int, weight: np.ndarray) -> np.ndarray:
    """Sums of the rows' weights by node and bin of every input."""
    first, sizes = binning.first[:-1], np.diff(binning.first)
    out, total = np.zeros((nodes, binning.first[-1])), np.bincount(leaf, weight, nodes)
    if len(block.row):
        inputs = block.inputs()
        at = leaf[block.row] * out.shape[1] + first[inputs] + block.bin
        out = np.bincount(at, weight[block.row], out.size).reshape(out.shape)
    # what is left out of the sparse rows lies in the bin of 0
    out[:, first + binning.zero] += total[:, None] - np.add.reduceat(out, first, axis=1)
    for i, column in zip(block.full, block.columns):
        size = sizes[i]
        out[:, first[i]:first[i] + size] = np.bincount(leaf * size + column, weight, nodes * size).reshape(nodes, size)
    return out


def _sums(block: Block, binning: Binning, label: np.ndarray, margins: np.ndarray, trees: Round, level: int) -> np.ndarray:
    """Rows and gradients by class, node of the level and bin of every input; on the last level, second derivatives too.

    Rows and gradients are added up as one number: whole rows above, and below them the gradients, raised
    by 1 and rounded to a fixed fraction, so that sums are exact.
    """
    classes, nodes, last = margins.shape[1], 1 << level, 2 << level == trees.value.shape[1]
    p, bits = _probabilities(margins), block.n.bit_length()
    one, unit = 2.0 ** (52 - bits), 2.0 ** (51 - 2 * bits)
    out = np.zeros((2 + last, classes, nodes, binning.first[-1]))
    for c in range(classes):
        leaf = trees.leaves(block, c, level)
        both = _histogram(block, binning, leaf, nodes, one + np.rint(((label == c) - p[:, c] + 1) * unit))
        out[0, c] = np.floor(both / one)
        out[1, c] = (both - out[0, c] * one) / unit - out[0, c]
        if last:
            out[2, c] = _histogram(block, binning, leaf, nodes, p[:, c] * (1 - p[:, c]))
    return out


def _split(sums: np.ndarray, binning: Binning) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input and bin of the best split of each node, and the sums (3 x class x node x side) of its two sides.

    A node without a useful split sends all rows to the left.
    """
    first, sizes = binning.first[:-1], np.diff(binning.first)
    total = np.add.reduceat(sums, first, axis=-1)[..., :1]
    left = sums.cumsum(axis=-1)
    left -= np.repeat(left[..., first] - sums[..., first], sizes, axis=-1)
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - total[1] ** 2 / total[0]
    # counts are whole numbers, up to rounding
    gain = np.where((left[0] > 0.5) & (right[0] > 0.5), gain, 0.0)
    top = gain.max(axis=-1)
    # the first of equally good splits, whatever the order in which tasks' sums were added and rounded
    first_best = (gain >= top[..., None] * (1 - 1e-9)).argmax(axis=-1)
    best = np.where(top > 1e-12, first_best, sizes[0] - 1)
    sides = np.stack([np.take_along_axis(x, best[None, ..., None], axis=-1)[..., 0] for x in (left, right)], axis=-1)
    feature = np.searchsorted(binning.first, best, side="right") - 1
    return feature, best - binning.first[feature], sides


class _Growing:
    """The trees of one train set while they grow."""

    def __init__(self, df: DataFrame, classes: Sequence[int], depth: int, step: float):
        counts = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
        self.n, self.classes, self.depth = sum(counts.values()), list(classes), depth
        share = np.array([counts.get(float(c), 0) for c in classes]) / self.n
        with np.errstate(divide="ignore"):
            self.start = np.log(share)
        present = np.count_nonzero(share)
        self.scale = step * (present - 1) / present
        self.binning = Binning(edges(df, self.n))
        self.rounds: list[Round] = []

    def begin(self) -> None:
        inner, classes = (1 << self.depth) - 1, len(self.classes)
        self.trees = Round(np.zeros((classes, inner), "int64"), np.zeros((classes, inner), "int64"), np.zeros((classes, inner + 1)))

    def add_level(self, level: int, sums: np.ndarray) -> None:
        nodes = slice((1 << level) - 1, (2 << level) - 1)
        self.trees.feature[:, nodes], self.trees.cut[:, nodes], sides = _split(sums, self.binning)
        if level == self.depth - 1:
            _, gradient, curvature = sides.reshape(3, len(self.classes), -1)
            self.trees.value[:] = np.where(curvature > 1e-12, self.scale * gradient / np.maximum(curvature, 1e-12), 0.0)
            self.rounds.append(self.trees)


def _added(a: dict[int, np.ndarray], b: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {k: a[k] + b[k] if k in a and k in b else a.get(k, b.get(k)) for k in a.keys() | b.keys()}


class BoostedTrees(Estimator):
    """Multinomial gradient boosting; a class that the train rows lack gets probability 0."""

    def __init__(self, rounds: int = 500, depth: int = 3, step: float = 0.1, classes=CLASSES):
        super().__init__()
        self.rounds, self.depth, self.step, self.classes = rounds, depth, step, list(classes)

    def _fit(self, df: DataFrame) -> BoostedTreesModel:
        return self.fit_together([df])[0]

    def fit_together(self, sets: Sequence[DataFrame]) -> list[BoostedTreesModel]:
        """A model of each train set; a tree level of all sets and classes is one job."""
        growing = [_Growing(df, self.classes, self.depth, self.step) for df in sets]
        context = sets[0].sparkSession.sparkContext
        # an RDD of numpy blocks, as jobs on it start faster than on a DataFrame
        held = context.union([_blocks(df, k, g, context.defaultParallelism // len(sets)) for k, (df, g) in enumerate(zip(sets, growing))]).persist(
            StorageLevel.MEMORY_AND_DISK)
        state = held
        binnings = context.broadcast([g.binning for g in growing])
        for number in range(self.rounds):
            if number % STORED_EVERY == 0:
                # made from the rows and all trees so far, so its lineage stays short
                if state is not held:
                    state.unpersist()
                state = held.map(_with_margins([(g.start, list(g.rounds)) for g in growing])).persist(StorageLevel.MEMORY_AND_DISK)
                stored = number
            for g in growing:
                g.begin()
            for level in range(self.depth):
                sums = state.mapPartitions(_level_sums([(g.rounds[stored:], g.trees) for g in growing], level, binnings))
                if sums.getNumPartitions() > DRIVER_SUMS:
                    total = sums.treeReduce(_added)
                else:
                    total = {}
                    for part in sums.collect():
                        total = _added(total, part)
                for k, g in enumerate(growing):
                    g.add_level(level, total[k])
        state.unpersist()
        held.unpersist()
        return [BoostedTreesModel(g.binning, g.start, g.rounds) for g in growing]


def binned_blocks(df: DataFrame, classes: Sequence[int], binning: Binning):
    """The rows of `df` as an RDD of (block, position of each row's label in `classes`)."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                block = Block(batch.column("features"), binning)
                label = np.searchsorted(classes, batch.column("label").to_numpy(zero_copy_only=False)).astype("uint8")
                yield pa.RecordBatch.from_pydict({"block": [pickle.dumps((block, label))]}, schema=schema)

    schema = pa.schema({"block": pa.binary()})
    return df.select("label", "features").mapInArrow(blocks, "block binary").rdd.map(lambda r: pickle.loads(bytes(r["block"])))


def _blocks(df: DataFrame, k: int, growing: _Growing, cores: int):
    """Blocks of a train set's rows as (number of the set, block, label)."""
    tasks = max(math.ceil(growing.n / TASK_ROWS), min(cores, growing.n // LEAST_TASK_ROWS))
    return binned_blocks(df.repartition(tasks), growing.classes, growing.binning).map(lambda held: (k, *held))


def _with_margins(trees: list[tuple[np.ndarray, list[Round]]]):
    def run(held):
        k, block, label = held
        start, rounds = trees[k]
        margins = np.tile(start, (block.n, 1))
        for t in rounds:
            _add_margins(margins, block, t)
        return k, block, label, margins
    return run


def _level_sums(trees: list[tuple[list[Round], Round]], level: int, binnings):
    def run(held):
        total = {}
        for k, block, label, margins in held:
            since, unfinished = trees[k]
            margins = margins.copy()
            for t in since:
                _add_margins(margins, block, t)
            total = _added(total, {k: _sums(block, binnings.value[k], label, margins, unfinished, level)})
        return [total]
    return run


def edges(df: DataFrame, n: int) -> list[np.ndarray]:
    """Upper borders of every input's bins but the last: the distinct quantiles of its stored entries, and 0 if some are left out."""
    @F.arrow_udf("array<struct<at: int, x: double>>")
    def entries(vectors: pa.Array) -> pa.Array:
        row, at, value = _entries(vectors)
        ends = np.searchsorted(row, np.arange(len(vectors) + 1)).astype("int32")
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
            [pa.array(at.astype("int32")), pa.array(value)], names=["at", "x"]))

    quantiles = F.percentile_approx("x", [i / BINS for i in range(1, BINS)], 10_000)
    rows = (df.select(F.inline(entries("features"))).groupBy("at")
            .agg(quantiles.alias("q"), F.count(F.lit(1)).alias("n")).collect())
    out = [np.zeros(1)] * len(df.first()["features"])
    for r in rows:
        out[r["at"]] = np.unique(r["q"] if r["n"] == n else [0.0, *r["q"]])
    return out


class BoostedTreesModel(Model):
    def __init__(self, binning: Binning, start: np.ndarray, grown: list[Round]):
        super().__init__()
        self.binning, self.start, self.grown = binning, start, grown

    def _transform(self, df: DataFrame) -> DataFrame:
        binning, start, grown = self.binning, self.start, self.grown

        @F.arrow_udf("struct<probability: array<double>, prediction: double>")
        def scored(vectors: pa.Array) -> pa.Array:
            block, margins = Block(vectors, binning), np.tile(start, (len(vectors), 1))
            for trees in grown:
                _add_margins(margins, block, trees)
            p = _probabilities(margins) if len(margins) else margins
            ends = pa.array((np.arange(len(p) + 1) * len(start)).astype("int32"))
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(p.ravel())), pa.array(p.argmax(axis=1).astype("float64"))],
                names=["probability", "prediction"])

        return (df.withColumn("_scored", scored("features"))
                .select(*df.columns, array_to_vector("_scored.probability").alias("probability"),
                        F.col("_scored.prediction").alias("prediction")))
