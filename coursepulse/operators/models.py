"""The four classifiers, as Spark ML estimators that output class probabilities.

* Random forest: bootstrap samples, Gini impurity, the square root of the inputs
  tried per split, and trees of up to 30 levels, by our own estimator, as MLlib's takes a job
  for every few thousand nodes; probabilities are the mean of the trees' leaf shares.
  Each tree is grown from about 200,000 train rows at most by default.
* Boosted trees: 500 rounds of one tree of depth 3 per class, by our own estimator,
  as MLlib's is binary.
* Support vector classifier with a Gaussian kernel: approximated at scale with
  random Fourier features (Rahimi and Recht, 2007), one linear SVM per pair of
  classes, and a multinomial logistic calibration fitted on the pairwise
  margins of held-out train rows (after Platt, 1999). The result is an
  approximation of the exact kernel machine.
* Logistic regression: multinomial, minimising the summed log loss plus half
  the squared weights (C = 1); MLlib averages the loss, so its penalty is 1/n.

Every model is fitted on a `features` vector and `label` column and adds
`prediction` and `probability` (a vector of three class probabilities).
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions.columns import CLASSES
from coursepulse.operators.boosting import BoostedTrees
from coursepulse.operators.forest import BoundedForest


def _argmax(probs: list[Column]) -> Column:
    """Index of the largest value, the lowest index on ties."""
    best = None
    for i, p in enumerate(probs):
        cond = None
        for j, q in enumerate(probs):
            if j == i:
                continue
            c = (p > q) if j < i else (p >= q)
            cond = c if cond is None else cond & c
        best = F.when(cond, float(i)) if best is None else best.when(cond, float(i))
    return best.otherwise(float(len(probs) - 1))


def _with_probabilities(df: DataFrame, probs: list[Column], keep: list[str]) -> DataFrame:
    """Finish a scored frame: probability vector and prediction from per-class columns."""
    named = df.select(*keep, *[p.alias(f"_q{i}") for i, p in enumerate(probs)])
    qs = [F.col(f"_q{i}") for i in range(len(probs))]
    return named.select(*keep, array_to_vector(F.array(*qs)).alias("probability"),
                        _argmax(qs).alias("prediction"))


class PenalizedLogisticRegression(Estimator):
    """Multinomial logistic regression with penalty (1/2)|w|^2 on the summed loss, C = 1."""

    def __init__(self, C: float = 1.0, maxIter: int = 100, tol: float = 1e-6):
        super().__init__()
        self.C = C
        self.maxIter = maxIter
        self.tol = tol

    def _fit(self, df: DataFrame):
        n = df.count()
        lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                                regParam=1.0 / (self.C * max(n, 1)), elasticNetParam=0.0,
                                standardization=False, maxIter=self.maxIter, tol=self.tol)
        return lr.fit(df)


def random_forest(num_trees: int = 500, seed: int = 42) -> BoundedForest:
    return BoundedForest(num_trees, seed)


def _fourier_map(weights: np.ndarray, offsets: np.ndarray):
    """A vectorised UDF: x -> sqrt(2/D) cos(x W + b), over Arrow batches."""
    scale = math.sqrt(2.0 / weights.shape[1])

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def fourier(x: pd.Series) -> pd.Series:
        mat = np.stack(x.to_numpy()) if len(x) else np.zeros((0, weights.shape[0]))
        z = scale * np.cos(mat @ weights + offsets)
        return pd.Series(list(z))

    return fourier


class KernelApproxSVC(Estimator):
    """Gaussian-kernel SVM, approximated; see the module docstring.

    gamma defaults to 1 / (d * variance of all train matrix entries). The train
    rows need at least two classes; one that they lack gets no probability.
    """

    def __init__(self, C: float = 1.0, n_components: int = 400, gamma: float | None = None,
                 holdout_share: float = 0.2, maxIter: int = 100, seed: int = 42, classes=CLASSES):
        super().__init__()
        self.C, self.n_components, self.gamma = C, n_components, gamma
        self.holdout_share, self.maxIter, self.seed = holdout_share, maxIter, seed
        self.classes = list(classes)

    def _fit(self, df: DataFrame) -> "KernelApproxSVCModel":
        arr = vector_to_array(F.col("features"))
        stats = df.select(F.size(arr).alias("d"),
                          F.aggregate(arr, F.lit(0.0), lambda a, x: a + x).alias("s"),
                          F.aggregate(arr, F.lit(0.0), lambda a, x: a + x * x).alias("ss")).agg(
            F.max("d").alias("d"), F.sum("s").alias("s"), F.sum("ss").alias("ss"),
            F.sum("d").alias("cells")).collect()[0]
        d = int(stats["d"])
        mean = stats["s"] / stats["cells"]
        var = stats["ss"] / stats["cells"] - mean * mean
        gamma = self.gamma if self.gamma is not None else (1.0 / (d * var) if var > 0 else 1.0)
        rng = np.random.default_rng(self.seed)
        weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(d, self.n_components))
        offsets = rng.uniform(0.0, 2.0 * math.pi, size=self.n_components)
        fourier = _fourier_map(weights, offsets)
        mapped = df.select("label", array_to_vector(fourier(arr)).alias("features"),
                           (F.pmod(F.xxhash64(F.lit(self.seed), arr), F.lit(1000))
                            < int(self.holdout_share * 1000)).alias("_held"))
        mapped = mapped.persist()

        def fit_pair(args):
            (a, b), rows = args
            part = rows.where(F.col("label").isin(a, b)).withColumn(
                "_y", (F.col("label") == b).cast("double"))
            n = part.count()
            svc = LinearSVC(featuresCol="features", labelCol="_y", regParam=1.0 / (self.C * max(n, 1)),
                            standardization=False, maxIter=self.maxIter)
            return svc.fit(part)

        # A class with no row on one side of the split lends all its rows to that side.
        sides = {(r["label"], r["_held"]) for r in mapped.select("label", "_held").distinct().collect()}
        labels = {label for label, _ in sides}
        never_held = [c for c in labels if (c, True) not in sides]
        always_held = [c for c in labels if (c, False) not in sides]
        held_rows = mapped.where(F.col("_held") | F.col("label").isin(never_held))
        fit_rows = mapped.where(~F.col("_held") | F.col("label").isin(always_held))
        present = [c for c in self.classes if c in labels]
        pairs = [(a, b) for i, a in enumerate(present) for b in present[i + 1:]]
        jobs = [(p, fit_rows) for p in pairs] + [(p, mapped) for p in pairs]
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            fitted = list(pool.map(fit_pair, jobs))
        calib_svms, final_svms = fitted[:len(pairs)], fitted[len(pairs):]
        margins = _margins(held_rows, calib_svms)
        calibrator = LogisticRegression(featuresCol="_margins", labelCol="label", family="multinomial",
                                        regParam=1e-4, maxIter=100).fit(margins)
        mapped.unpersist()
        return KernelApproxSVCModel(weights, offsets, final_svms, calibrator)


def _margins(df: DataFrame, svms) -> DataFrame:
    out = df
    for i, m in enumerate(svms):
        m = m.copy()
        m.setFeaturesCol("features").setRawPredictionCol(f"_raw{i}").setPredictionCol(f"_pred{i}")
        out = m.transform(out).withColumn(f"_m{i}", vector_to_array(F.col(f"_raw{i}"))[1])
    return out.withColumn("_margins", array_to_vector(F.array(*[F.col(f"_m{i}") for i in range(len(svms))])))


class KernelApproxSVCModel(Model):
    def __init__(self, weights, offsets, svms, calibrator):
        super().__init__()
        self.weights, self.offsets, self.svms, self.calibrator = weights, offsets, svms, calibrator

    def _transform(self, df: DataFrame) -> DataFrame:
        keep = list(df.columns)
        fourier = _fourier_map(self.weights, self.offsets)
        mapped = df.withColumn("_rff", array_to_vector(fourier(vector_to_array(F.col("features")))))
        out = mapped
        for i, m in enumerate(self.svms):
            m = m.copy()
            m.setFeaturesCol("_rff").setRawPredictionCol(f"_raw{i}").setPredictionCol(f"_pred{i}")
            out = m.transform(out).withColumn(f"_m{i}", vector_to_array(F.col(f"_raw{i}"))[1])
        out = out.withColumn("_margins", array_to_vector(F.array(*[F.col(f"_m{i}") for i in range(len(self.svms))])))
        cal = self.calibrator.copy()
        cal.setFeaturesCol("_margins").setProbabilityCol("_prob").setRawPredictionCol(
            "_calraw").setPredictionCol("_calpred")
        out = cal.transform(out).withColumn("_pa", vector_to_array(F.col("_prob")))
        probs = [F.col("_pa")[i] for i in range(self.calibrator.numClasses)]
        return _with_probabilities(out, probs, keep)


MODEL_NAMES = ["random_forest", "boosted_trees", "svm", "logistic_regression"]


def make_model(name: str, **params) -> Estimator:
    """A fresh, unfitted classifier by name."""
    if name == "random_forest":
        return BoundedForest(**params)
    if name == "boosted_trees":
        return BoostedTrees(**params)
    if name == "svm":
        return KernelApproxSVC(**params)
    if name == "logistic_regression":
        return PenalizedLogisticRegression(**params)
    raise ValueError(name)
