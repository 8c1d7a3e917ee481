"""Model evaluation jobs: holdout scoring, cross-validation, cutoff sweeps and scoring.

The labelled feature dataset is materialised once per job with `checkpoint()`
into the shared checkpoint folder, which cuts the long feature lineage and lets
each model fit re-read it cheaply and survive lost executors. Preprocessing is
fitted on train rows only: once per split for the holdout (shared by the four
models), and once per fold inside cross-validation. Predictions stay
distributed; only fitted statistics and metric rows reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.columns import CLASSES, ENROLMENT, encode_label
from coursepulse.operators import metrics
from coursepulse.operators.clicks import activity_type_list
from coursepulse.operators.models import MODEL_NAMES, make_model
from coursepulse.operators.preprocess import DesignMatrix, DesignMatrixModel
from coursepulse.operators.splits import stratified_folds, stratified_split
from coursepulse.plans.features import feature_dataset
from coursepulse.sources.tables import CourseTables

# Display names of the classifiers in the holdout tables and in the
# cross-validation and AUC reports.
HOLDOUT_NAMES = {
    "random_forest": "RandomForestClassifier",
    "boosted_trees": "GradientBoostingClassifier",
    "svm": "SVC",
    "logistic_regression": "LogisticRegression",
}
REPORT_NAMES = {
    "random_forest": "Random Forrest Classifier",
    "boosted_trees": "Gradient Boosting Classifier",
    "svm": "SVC",
    "logistic_regression": "Logistic Regression",
}

SCORE_COLUMNS = [*ENROLMENT, "label", "prediction", "prob_class_0", "prob_class_1", "prob_class_2"]


def labelled_dataset(tables: CourseTables, t: int) -> DataFrame:
    """The feature dataset at t with its numeric label, rows without a label removed."""
    df = feature_dataset(tables, t)
    return df.select("*", encode_label().alias("label")).where(F.col("label").isNotNull())


def materialise(df: DataFrame) -> DataFrame:
    """Write to the shared checkpoint folder and continue from there (cuts lineage)."""
    return df.checkpoint(eager=True)


def score(fitted_pipeline, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply a fitted (preprocessing, model) pair; flat probability columns, 0 for classes the model never saw.

    Columns named in `keep` stay.
    """
    prep, model = fitted_pipeline
    out = model.transform(prep.transform(df).select(*keep, *ENROLMENT, "label", "features"))
    probs = vector_to_array(F.col("probability"))
    return out.select(*keep, *ENROLMENT, "label", F.col("prediction").cast("double"),
                      *[F.coalesce(F.get(probs, F.lit(c)), F.lit(0.0)).alias(f"prob_class_{c}") for c in CLASSES])


def fit_models(trains: Sequence[DataFrame], names: Sequence[str], model_params=None) -> list[tuple]:
    """Per train set: fitted preprocessing, and each named model with the seconds that its fit took.

    The transformed train matrices are persisted while the models fit. The fits
    run concurrently, each one distributed; a model that can be fitted to all train sets
    in the same jobs is, and its seconds are then those of the joint fit.
    """
    model_params = model_params or {}
    estimators = {n: make_model(n, **model_params.get(n, {})) for n in names}
    with ThreadPoolExecutor(max_workers=len(trains) * max(1, len(names))) as pool:
        preps = list(pool.map(lambda train: DesignMatrix().fit(train), trains))
        matrices = [p.transform(t).select("label", "features").persist() for p, t in zip(preps, trains)]

        def fit(name, some):
            start, estimator = time.perf_counter(), estimators[name]
            models = estimator.fit_together(some) if hasattr(estimator, "fit_together") else [estimator.fit(m) for m in some]
            return [(m, time.perf_counter() - start) for m in models]

        try:
            jobs = {n: [pool.submit(fit, n, some) for some in
                        ([matrices] if hasattr(e, "fit_together") else [[m] for m in matrices])] for n, e in estimators.items()}
            fitted = {n: [f for job in found for f in job.result()] for n, found in jobs.items()}
        finally:
            for m in matrices:
                m.unpersist()
    return [(prep, {n: fitted[n][i] for n in names}) for i, prep in enumerate(preps)]


def split_dataset(tables: CourseTables, t: int, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return materialise(stratified_split(labelled_dataset(tables, t), test_share, seed))


def holdout_scores(tables: CourseTables, t: int = 15, names: Sequence[str] = MODEL_NAMES,
                   test_share: float = 0.2, seed: int = 42, model_params=None) -> DataFrame:
    """Test rows scored by each named model fitted on the train rows, tagged with `model` (our name)."""
    return holdout_scores_on(split_dataset(tables, t, test_share, seed), names, model_params)


def holdout_scores_on(data: DataFrame, names: Sequence[str] = MODEL_NAMES, model_params=None) -> DataFrame:
    """As `holdout_scores`, for a labelled dataset that already carries `is_test`."""
    train, test = data.where(~F.col("is_test")), data.where(F.col("is_test"))
    [(prep, fitted)] = fit_models([train], names, model_params)
    parts = [score((prep, fitted[n][0]), test).withColumn("model", F.lit(n)) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", *SCORE_COLUMNS)


def rename_models(df: DataFrame, names: dict, column: str = "model") -> DataFrame:
    expr = None
    for k, v in names.items():
        expr = F.when(F.col(column) == k, v) if expr is None else expr.when(F.col(column) == k, v)
    return df.withColumn(column, expr.otherwise(F.col(column)))


def holdout_report(scored: DataFrame) -> DataFrame:
    """Per model: Withdrawn precision and recall, and accuracy, on the test rows."""
    m = metrics.classification_metrics(scored, ["model"])
    return rename_models(m, HOLDOUT_NAMES).select(F.col("model").alias("model_name"),
                                                  "precision", "recall", "accuracy")


def holdout_auc_report(scored: DataFrame) -> DataFrame:
    return rename_models(metrics.pairwise_auc(scored, ["model"]), REPORT_NAMES)


def cross_validation(tables: CourseTables, t: int = 15, names: Sequence[str] = ("logistic_regression",),
                     k: int = 4, model_params=None) -> DataFrame:
    """Per model and fold: fit and score times, train and test Withdrawn precision and recall.

    Preprocessing is refitted inside every fold on that fold's train rows;
    models of one fold share it.
    """
    data = materialise(stratified_folds(labelled_dataset(tables, t), k))
    spark = data.sparkSession

    trains = [data.where(F.col("fold") != fold) for fold in range(k)]
    fitted_folds = fit_models(trains, names, model_params)

    def evaluate(fold):
        prep, fitted = fitted_folds[fold]
        out = []
        for name in names:
            model, fit_time = fitted[name]
            start = time.perf_counter()
            both = (score((prep, model), trains[fold]).withColumn("part", F.lit("train")).unionByName(
                score((prep, model), data.where(F.col("fold") == fold)).withColumn("part", F.lit("test"))))
            pr = {r["part"]: r for r in metrics.class_precision_recall(both, ["part"]).collect()}
            score_time = time.perf_counter() - start
            out.append((name, fold, fit_time, score_time,
                        pr["test"]["precision_class_1"], pr["train"]["precision_class_1"],
                        pr["test"]["recall_class_1"], pr["train"]["recall_class_1"]))
        return out

    # Folds are independent; evaluating them concurrently keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=k) as pool:
        rows = [r for fold_rows in pool.map(evaluate, range(k)) for r in fold_rows]
    schema = ("model string, fold int, fit_time double, score_time double, "
              "test_precision_class_1 double, train_precision_class_1 double, "
              "test_recall_class_1 double, train_recall_class_1 double")
    return spark.createDataFrame(rows, schema)


def sweep_report(scored: DataFrame) -> DataFrame:
    """Per cutoff and model: Withdrawn precision and recall, accuracy and mean pairwise AUC."""
    keys = ["cutoff", "model"]
    m = metrics.classification_metrics(scored, keys)
    auc = metrics.mean_pairwise_auc(metrics.pairwise_auc(scored, keys), keys)
    report = m.join(auc, keys).select(
        "cutoff", "model", F.col("precision").alias("precision_class_1"),
        F.col("recall").alias("recall_class_1"), "accuracy", "mean_auc")
    return rename_models(report, HOLDOUT_NAMES)


@dataclass(frozen=True)
class WithdrawalModel:
    """Fitted preprocessing and logistic regression for enrolments at day `t`, with the activity types of their features."""

    t: int
    types: list[str]
    prep: DesignMatrixModel
    model: LogisticRegressionModel

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a folder, where `load` finds it after a restart; an earlier one there is replaced."""
        self.prep.save(f"{path}/preprocessing")
        self.model.write().overwrite().save(f"{path}/model")
        spark.createDataFrame([(self.t, self.types)], "t int, types array<string>").write.mode("overwrite").parquet(f"{path}/features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WithdrawalModel:
        features = spark.read.parquet(f"{path}/features").first()
        return cls(features["t"], list(features["types"]), DesignMatrixModel.load(spark, f"{path}/preprocessing"),
                   LogisticRegressionModel.load(f"{path}/model"))

    def score(self, features: DataFrame) -> DataFrame:
        """prob_withdrawn and prediction per row of the feature dataset; outcomes are not looked at."""
        scored = score((self.prep, self.model), features.select("*", F.lit(None).cast("double").alias("label")))
        return scored.select(*ENROLMENT, F.col("prob_class_1").alias("prob_withdrawn"), F.col("prediction").cast("int").alias("prediction"))


def fit_rows(data: DataFrame, presentation: str) -> DataFrame:
    """The labelled rows of all other presentations, from which the model of one presentation is fitted."""
    labelled = data.select("*", encode_label().alias("label"))
    return labelled.where(~F.col("code_presentation").eqNullSafe(presentation) & F.col("label").isNotNull())


def fit_withdrawal_model(data: DataFrame, t: int, types: Sequence[str], presentation: str) -> WithdrawalModel:
    """The model that scores `presentation`, fitted on the rows of `data`, the feature dataset at t, of all others."""
    [(prep, fitted)] = fit_models([fit_rows(data, presentation)], ["logistic_regression"])
    return WithdrawalModel(t, list(types), prep, fitted["logistic_regression"][0])


def dataset_with_types(tables: CourseTables, t: int) -> tuple[DataFrame, list[str]]:
    """The feature dataset at t, materialised, and the activity types that it has columns for."""
    types = activity_type_list(tables.student_vle, tables.dimension("vle"), t)
    return materialise(feature_dataset(tables, t, types)), types


def score_enrolments(tables: CourseTables, t: int = 15, presentation: str = "2021B") -> DataFrame:
    """Withdrawal probability for enrolments of one presentation, from a model of the others."""
    data, types = dataset_with_types(tables, t)
    model = fit_withdrawal_model(data, t, types, presentation)
    return model.score(data.where(F.col("code_presentation") == presentation))
