"""A random forest whose trees are grown side by side, several in each task.

The inputs are cut into bins once, as for boosted trees. Every group of trees gets the binned
train rows in one shuffle and grows each tree from a bootstrap sample of its own, level by
level, until its leaves hold one class or no tried input splits them. Fully grown trees have
nearly a leaf per row, so a group takes about `max_rows` rows at most. Where there are more,
each group draws its own, and the forest as a whole learns from all of them.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from coursepulse.functions.columns import CLASSES
from coursepulse.operators.boosting import BINS, Binning, Block, binned_blocks, edges

MAX_TREE_DEPTH = 30
#: Trees that one task grows.
GROUP_TREES = 10
#: Bins of rows and inputs up to which they are laid out as a full matrix.
MATRIX_CELLS = 1 << 28
#: Rows that are led through the trees at a time.
SCORED_ROWS = 5_000


class Bins:
    """The bin of any row and input of some blocks."""

    def __init__(self, blocks: list[Block], binning: Binning):
        self.width, self.n = len(binning.edges), sum(b.n for b in blocks)
        self.zero, self.matrix = binning.zero.astype("uint8"), None
        if self.n * self.width <= MATRIX_CELLS:
            self.matrix = np.concatenate([b.matrix() for b in blocks]).ravel()
            return
        starts = np.cumsum([0, *(b.n for b in blocks)])
        found = [b.entries() for b in blocks]
        key = np.concatenate([(row + s) * self.width + at for s, (row, at, _) in zip(starts, found)])
        order = np.argsort(key)
        self.key, self.bin = key[order], np.concatenate([x for _, _, x in found])[order]

    def at(self, row: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        key = row * self.width + inputs
        if self.matrix is not None:
            return self.matrix[key]
        place = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[place] == key, self.bin[place], self.zero[inputs])


@dataclass(frozen=True)
class Tree:
    """Nodes in the order of their levels. Rows with a higher bin than `cut` go to node `below` + 1, others to `below`.

    A leaf has `below` 0 and its place in `shares`, the distinct class shares of leaves, as `feature`.
    """

    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    shares: np.ndarray

    @property
    def numNodes(self) -> int:
        return len(self.below)

    def class_shares(self, bins: Bins) -> np.ndarray:
        at, row = np.zeros(bins.n, "int64"), np.arange(bins.n)
        while len(row):
            node = at[row]
            below = self.below[node]
            inner = below > 0
            row, node, below = row[inner], node[inner], below[inner]
            at[row] = below + (bins.at(row, self.feature[node]) > self.cut[node])
        return self.shares[self.feature[at]]


def _drawn_inputs(rng: np.random.Generator, nodes: int, width: int, tried: int) -> np.ndarray:
    """`tried` different inputs for every node (Floyd's sampling)."""
    out = np.empty((tried, nodes), "int64")
    for i, last in enumerate(range(width - tried, width)):
        drawn = rng.integers(0, last + 1, nodes)
        out[i] = np.where((out[:i] == drawn).any(axis=0), last, drawn)
    return out


class Weights:
    """Whole weights of rows by class, held as one number a row, with the sums of each class in bits of their own.

    Where the bits of a double do not suffice for all classes, they take several numbers.
    """

    def __init__(self, label: np.ndarray, drawn: np.ndarray, classes: int):
        self.bits, self.classes = int(drawn.sum()).bit_length(), classes
        self.each = max(1, 52 // self.bits)
        place = np.exp2(self.bits * (label.astype("int64") % self.each))
        self.parts = [np.where(label // self.each == i, drawn * place, 0.0) for i in range(math.ceil(classes / self.each))]

    def taken(self, keep: np.ndarray) -> Weights:
        out = copy.copy(self)
        out.parts = [p[keep] for p in self.parts]
        return out

    def sums(self, at: np.ndarray, n: int) -> list[np.ndarray]:
        """Sums of the rows at each of `n` places, still packed."""
        return [np.bincount(at, p, n).astype("int64") for p in self.parts]

    def by_class(self, sums: list[np.ndarray]) -> np.ndarray:
        """Packed sums as class x place."""
        mask = (1 << self.bits) - 1
        return np.stack([(sums[c // self.each] >> self.bits * (c % self.each)) & mask for c in range(self.classes)]).astype("float64")


def _best_cuts(node: np.ndarray, nodes: int, x: np.ndarray, weights: Weights, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Purity (summed squared class weights over weight) after the best split of each node by one input, and its bin.

    `total` holds the nodes' weights by class.
    """
    stride = BINS + 1  # an input with left-out entries has a border at 0 besides the quantiles
    sums = weights.sums(node * stride + x, nodes * stride)
    cells = np.flatnonzero(sums[0] if len(sums) == 1 else np.logical_or.reduce(sums))
    of = cells // stride
    start = np.searchsorted(of, np.arange(nodes))
    ends = [s[cells].cumsum() for s in sums]
    left = weights.by_class([e - np.concatenate([[0], e])[start][of] for e in ends])
    right = total[:, of] - left
    n_left, n_right = left.sum(axis=0), right.sum(axis=0)
    purity = (left * left).sum(axis=0) / np.maximum(n_left, 1) + (right * right).sum(axis=0) / np.maximum(n_right, 1)
    purity[n_right == 0] = 0.0
    best = np.maximum.reduceat(purity, start)
    hit = np.flatnonzero(purity == best[of])[::-1]
    cut = np.empty(nodes, "int64")
    cut[of[hit]] = cells[hit] % stride  # the first of equally good ones is written last
    return best, cut


def grown_tree(bins: Bins, label: np.ndarray, classes: int, rng: np.random.Generator) -> Tree:
    """A tree on a bootstrap sample of the rows, trying the square root of the number of inputs at each split."""
    drawn = np.bincount(rng.integers(0, bins.n, bins.n), minlength=bins.n)
    row = np.flatnonzero(drawn)
    weights = Weights(label[row], drawn[row], classes)
    node, nodes, made = np.zeros(len(row), "int64"), 1, 1
    tried = math.ceil(math.sqrt(bins.width))
    features, cuts, belows, sums = [], [], [], []
    for depth in range(MAX_TREE_DEPTH + 1):
        total = weights.by_class(weights.sums(node, nodes))
        top = (total * total).sum(axis=0) / total.sum(axis=0) + 1e-9
        feature, cut = np.full(nodes, -1), np.zeros(nodes, "int64")
        open_ = (total > 0).sum(axis=0) > 1
        if depth < MAX_TREE_DEPTH and open_.any():
            # nodes of one class are done
            number = np.cumsum(open_) - 1
            keep = open_[node]
            row, node, weights = row[keep], node[keep], weights.taken(keep)
            among, at = number[node], np.flatnonzero(open_)
            for inputs in _drawn_inputs(rng, len(at), bins.width, tried):
                purity, found = _best_cuts(among, len(at), bins.at(row, inputs[among]), weights, total[:, at])
                better = purity > top[at]
                to = at[better]
                top[to], feature[to], cut[to] = purity[better], inputs[better], found[better]
        split = feature >= 0
        below = np.where(split, made + 2 * (np.cumsum(split) - 1), 0)
        features.append(feature)
        cuts.append(cut)
        belows.append(below)
        sums.append(total)
        if not split.any():
            break
        keep = split[node]
        row, node, weights = row[keep], node[keep], weights.taken(keep)
        node = below[node] - made + (bins.at(row, feature[node]) > cut[node])
        nodes = 2 * int(split.sum())
        made += nodes
    feature, below, total = np.concatenate(features), np.concatenate(belows), np.concatenate(sums, axis=1).T
    leaf = feature < 0
    shares, place = np.unique(total[leaf] / total[leaf].sum(axis=1, keepdims=True), axis=0, return_inverse=True)
    feature[leaf] = place.ravel()
    return Tree(feature.astype("int32"), np.concatenate(cuts).astype("uint8"), below.astype("int32"), shares)


class BoundedForest(Estimator):
    """A random forest; see the module docstring."""

    def __init__(self, num_trees: int = 500, seed: int = 42, max_rows: int = 200_000, classes=CLASSES):
        super().__init__()
        self.num_trees, self.seed, self.max_rows, self.classes = num_trees, seed, max_rows, list(classes)

    def _fit(self, df: DataFrame) -> ForestModel:
        n = df.count()
        binning, seed, classes, trees = Binning(edges(df, n)), self.seed, len(self.classes), self.num_trees
        groups, share = math.ceil(trees / GROUP_TREES), min(1.0, self.max_rows / max(n, 1))
        shared = df.sparkSession.sparkContext.broadcast(binning)

        def dealt(part: int, blocks: Iterator) -> Iterator:
            rng = np.random.default_rng([seed, part])
            for block, label in blocks:
                for g in range(groups):
                    if share == 1.0:
                        yield g, (part, block, label)
                    else:
                        taken = rng.random(block.n) < share
                        yield g, (part, block.taken(taken), label[taken])

        def grown(g: int, found: Iterator) -> Iterator[Tree]:
            found = sorted((f for _, f in found), key=lambda f: f[0])
            if found:
                bins, label = Bins([b for _, b, _ in found], shared.value), np.concatenate([y for _, _, y in found])
                for t in range(g * GROUP_TREES, min(trees, (g + 1) * GROUP_TREES)):
                    yield grown_tree(bins, label, classes, np.random.default_rng([seed, groups, t]))

        blocks = binned_blocks(df, self.classes, binning)
        forest = (blocks.mapPartitionsWithIndex(dealt).partitionBy(groups, lambda g: g)
                  .mapPartitionsWithIndex(grown).collect())
        return ForestModel(binning, forest, df.sparkSession)


class ForestModel(Model):
    """Mean class shares of the leaves that a row reaches. The trees' size is bounded by the rows that they are grown from."""

    def __init__(self, binning: Binning, trees: list[Tree], spark):
        super().__init__()
        self.trees = trees
        self.shared = spark.sparkContext.broadcast((binning, trees))

    def _transform(self, df: DataFrame) -> DataFrame:
        shared = self.shared

        @F.arrow_udf("struct<probability: array<double>, prediction: double>")
        def scored(vectors: pa.Array) -> pa.Array:
            binning, trees = shared.value
            classes = trees[0].shares.shape[1]
            p = np.zeros((len(vectors), classes))
            step = max(1, min(SCORED_ROWS, MATRIX_CELLS // len(binning.edges)))
            for i in range(0, len(vectors), step):
                bins = Bins([Block(vectors.slice(i, step), binning)], binning)
                for tree in trees:
                    p[i:i + step] += tree.class_shares(bins)
            p /= p.sum(axis=1, keepdims=True)
            ends = pa.array((np.arange(len(p) + 1) * classes).astype("int32"))
            return pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(p.ravel())), pa.array(p.argmax(axis=1).astype("float64"))],
                names=["probability", "prediction"])

        return (df.withColumn("_scored", scored("features"))
                .select(*df.columns, array_to_vector("_scored.probability").alias("probability"),
                        F.col("_scored.prediction").alias("prediction")))
