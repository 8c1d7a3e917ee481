"""The classifiers on small made-up data: valid probabilities and learning what is learnable."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from coursepulse.operators import boosting, forest
from coursepulse.operators.boosting import BoostedTrees
from coursepulse.operators.models import (
    BoundedForest,
    KernelApproxSVC,
    PenalizedLogisticRegression,
    random_forest,
)


def _blobs(spark, n=150, seed=1):
    """Three separated clusters in two dimensions (made up for the test)."""
    rnd = random.Random(seed)
    centres = [(0.0, 0.0), (4.0, 0.0), (0.0, 4.0)]
    rows = [(float(c), [centres[c][0] + rnd.gauss(0, 0.7), centres[c][1] + rnd.gauss(0, 0.7)])
            for c in range(3) for _ in range(n // 3)]
    return spark.createDataFrame(rows, "label double, x array<double>").select(
        "label", array_to_vector("x").alias("features"))


def _rings(spark, n=240, seed=2):
    """Class 0 inside radius 1, class 1 on a ring of radius 3, class 2 on radius 5 (made up)."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        c = i % 3
        r = [0.5, 3.0, 5.0][c] + rnd.gauss(0, 0.3)
        a = rnd.uniform(0, 2 * math.pi)
        rows.append((float(c), [r * math.cos(a), r * math.sin(a)]))
    return spark.createDataFrame(rows, "label double, x array<double>").select(
        "label", array_to_vector("x").alias("features"))


def _check(scored, min_accuracy):
    rows = scored.select("label", "prediction", vector_to_array("probability").alias("p")).collect()
    for r in rows:
        assert sum(r["p"]) == pytest.approx(1.0, abs=1e-9)
        assert all(0.0 <= v <= 1.0 for v in r["p"])
        assert r["p"][int(r["prediction"])] == max(r["p"])
    acc = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    assert acc >= min_accuracy


@pytest.mark.parametrize("make", [
    lambda: PenalizedLogisticRegression(),
    lambda: random_forest(num_trees=20),
    lambda: BoostedTrees(rounds=5),
    lambda: KernelApproxSVC(n_components=100),
])
def test_models_fit_separable_blobs(spark, make):
    df = _blobs(spark)
    _check(make().fit(df).transform(df), 0.9)


def test_svm_separates_rings_where_a_linear_model_cannot(spark):
    df = _rings(spark)
    _check(KernelApproxSVC(n_components=200).fit(df).transform(df), 0.9)
    linear = PenalizedLogisticRegression().fit(df).transform(df)
    acc = linear.where(F.col("label") == F.col("prediction")).count() / df.count()
    assert acc < 0.8


@pytest.mark.parametrize("rare_rows", [0, 1, 3])
def test_svm_copes_with_a_rare_or_missing_class(spark, rare_rows):
    df = _blobs(spark)
    rare = df.where("label = 2").limit(rare_rows)
    train = df.where("label < 2").unionByName(rare)
    scored = KernelApproxSVC(n_components=50).fit(train).transform(df.where("label < 2"))
    _check(scored, 0.9)


def test_bounded_forest_draws_every_class_and_scores_all_rows(spark):
    df = _blobs(spark, n=600)
    model = BoundedForest(num_trees=10, max_rows=150).fit(df)
    scored = model.transform(df)
    assert scored.count() == 600
    _check(scored, 0.9)
    # a fully grown tree has at most one leaf for each row it is grown from
    assert max(t.numNodes for t in model.trees) < 2 * 200


def test_forest_takes_as_many_jobs_for_large_trees_as_for_small_ones(spark):
    context, jobs = spark.sparkContext, []
    for n in (30, 600):
        df = _rings(spark, n)
        context.setJobGroup(f"forest of {n}", "")
        model = BoundedForest(num_trees=25).fit(df)
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"forest of {n}")))
        context.setLocalProperty("spark.jobGroup.id", None)
        assert len(model.trees) == 25
    assert jobs[0] == jobs[1] < 12
    _check(model.transform(df), 0.95)


def test_forest_looks_up_wide_inputs_as_in_a_full_matrix(spark, monkeypatch):
    """Made-up rows with left-out entries; a row's own place decides its class."""
    rows = [(float(i % 3), Vectors.sparse(40, [(i % 3, 1.0), (3 + i % 37, 2.0)])) for i in range(300)]
    df = spark.createDataFrame(rows, ["label", "features"])
    binning = boosting.Binning(boosting.edges(df, 300))
    blocks = [b for b, _ in boosting.binned_blocks(df, [0, 1, 2], binning).collect()]
    full = forest.Bins(blocks, binning)
    monkeypatch.setattr(forest, "MATRIX_CELLS", 0)
    sparse = forest.Bins(blocks, binning)
    row, at = (x.ravel() for x in np.indices((300, 40)))
    assert full.matrix is not None and sparse.matrix is None
    assert (full.at(row, at) == sparse.at(row, at)).all()
    odd = blocks[0].taken(np.arange(blocks[0].n) % 2 == 1)
    assert (odd.matrix() == blocks[0].matrix()[1::2]).all()


@pytest.mark.parametrize("most, numbers", [(4, 1), (1 << 22, 3)])
def test_forest_adds_up_packed_weights_exactly(most, numbers):
    rng = np.random.default_rng(1)
    label, drawn, at = rng.integers(0, 3, 1000), rng.integers(0, most, 1000), rng.integers(0, 7, 1000)
    weights = forest.Weights(label, drawn, 3)
    assert len(weights.parts) == numbers
    found = weights.by_class(weights.sums(at, 8))
    assert found.tolist() == [[drawn[(label == c) & (at == i)].sum() for i in range(8)] for c in range(3)]


def test_boosted_trees_use_free_cores_for_rows_in_one_partition(spark, monkeypatch):
    monkeypatch.setattr(boosting, "LEAST_TASK_ROWS", 50)
    df = _rings(spark).coalesce(1)
    growing = boosting._Growing(df, [0, 1, 2], 3, 0.1)
    assert boosting._blocks(df, 0, growing, 8).getNumPartitions() == 4


def test_boosted_trees_are_the_same_however_rows_are_dealt(spark, monkeypatch):
    df, other = _rings(spark), _blobs(spark)
    one = BoostedTrees(rounds=30).fit(df)
    _check(one.transform(df), 0.95)
    # small tasks, more of them than the driver adds up, and trees of two train sets at once
    monkeypatch.setattr(boosting, "TASK_ROWS", 100)
    monkeypatch.setattr(boosting, "STORED_EVERY", 2)
    monkeypatch.setattr(boosting, "DRIVER_SUMS", 2)
    spread, second = BoostedTrees(rounds=5).fit_together([df.repartition(3), other])
    _check(second.transform(other), 0.95)
    assert len(spread.grown) == 5
    for a, b in zip(one.grown, spread.grown):
        assert abs(a.value - b.value).max() < 1e-9


def test_boosted_trees_follow_a_plain_version(spark):
    """One round on sparse and dense rows against a search over all splits."""
    rnd = random.Random(4)
    rows = [(float(rnd.randrange(3)), [rnd.randrange(5) - 2.0, float(rnd.random() < 0.2), 0.0]) for _ in range(200)]
    dense = spark.createDataFrame(rows, "label double, x array<double>").select("label", array_to_vector("x").alias("features"))
    sparse = spark.createDataFrame([(y, Vectors.sparse(3, [(i, v) for i, v in enumerate(x) if v])) for y, x in rows],
                                   ["label", "features"])
    start = [sum(y == c for y, _ in rows) / len(rows) for c in range(3)]

    def leaf(part):
        g, h = (sum((y == c) - start[c] for y, _ in part), len(part) * start[c] * (1 - start[c]))
        return 0.1 * 2 / 3 * g / h

    for c in range(3):
        best = None
        for i in range(3):
            for cut in {x[i] for _, x in rows}:
                sides = [[r for r in rows if r[1][i] <= cut], [r for r in rows if r[1][i] > cut]]
                if all(sides):
                    gain = sum(sum((y == c) - start[c] for y, _ in s) ** 2 / len(s) for s in sides)
                    best = max(best or (-1, None), (gain, sides), key=lambda b: b[0])
        for df in (dense, sparse):
            value = BoostedTrees(rounds=1, depth=1).fit(df).grown[0].value[c]
            assert value == pytest.approx([leaf(s) for s in best[1]])


def test_boosted_trees_without_a_class_give_it_no_probability(spark):
    df = _blobs(spark)
    scored = BoostedTrees(rounds=20).fit(df.where("label < 2")).transform(df.where("label < 2"))
    _check(scored, 0.95)
    assert scored.agg(F.max(vector_to_array("probability")[2])).first()[0] == 0.0
