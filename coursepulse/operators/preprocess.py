"""Model inputs: column selection, imputation, scaling and one-hot encoding.

`DesignMatrix` is a Spark ML estimator, so it can lead a `Pipeline` and be
refitted inside every cross-validation fold. Fitting takes means and population
deviations of the numeric inputs, which reach the driver, and counts the values of
the categorical inputs, which do not: they become a lookup table with one row per
category, its share of the fit rows and its place in the matrix. Applying the fitted
stage looks each categorical input up in that table and writes a sparse vector, so
neither the plan nor a row grows with the number of categories.

Semantics: numeric NULLs become 0, then (x - mean) / deviation, the population
deviation over the fit rows, or x - mean for a constant input. Categorical NULLs
become the most frequent fit value (the smallest in code-point order on ties);
each category seen in the fit rows gets an indicator, scaled by
1 / sqrt(p (1 - p)) for its fit share p and left unscaled when p is 0 or 1;
unseen values encode as all zeros.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.columns import ENROLMENT
from coursepulse.operators.ranking import numbered
from coursepulse.sources.tables import broadcast_checked

# Activity types that have feature columns in the models, in the order the
# model input lists them.
MODEL_ACTIVITY_TYPES = [
    "dataplus", "dualpane", "externalquiz", "folder", "forumng", "glossary", "homepage",
    "htmlactivity", "oucollaborate", "oucontent", "ouelluminate", "ouwiki", "page",
    "questionnaire", "quiz", "repeatactivity", "resource", "sharedsubpage", "subpage", "url",
]

# Numeric model inputs: counts of every type, then clicks, then shares.
NUMERIC_FEATURES = [
    "num_of_prev_attempts", "studied_credits", "unique_sites", "nan_vle_activity_indicator",
    "sum_click", "avg_clicks",
    *[f"{t}_count" for t in MODEL_ACTIVITY_TYPES],
    *[f"{t}_sum_clicks" for t in MODEL_ACTIVITY_TYPES],
    *[f"{t}_perc_clicks" for t in MODEL_ACTIVITY_TYPES],
    "days_until_submission", "submited_assessments_count", "sum_passed_assessments",
    "sum_failed_assessments", "nan_assessments_indicator", "current_mean_score",
    "transferred_assessments_count", "date_registration",
]

# Categorical model inputs.
CATEGORICAL_FEATURES = ["gender", "region", "highest_education", "imd_band", "age_band", "disability"]


def model_columns(columns: Sequence[str]) -> list[tuple[str, str, int]]:
    """(name, kind, position) of the dataset columns that enter the models.

    Names must match a listed input exactly; numeric inputs come first, then
    categorical, each in dataset order.
    """
    numeric = set(NUMERIC_FEATURES)
    categorical = set(CATEGORICAL_FEATURES)
    nums = [c for c in columns if c in numeric]
    cats = [c for c in columns if c in categorical]
    return ([(c, "numeric", i + 1) for i, c in enumerate(nums)]
            + [(c, "categorical", len(nums) + i + 1) for i, c in enumerate(cats)])


def _positional(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns by position, as names may collide under case-insensitive resolution."""
    names = [f"_c{i}" for i in range(len(df.columns))]
    return df.toDF(*names), dict(zip(df.columns, names))


class DesignMatrix(Estimator):
    """Fits imputation, scaling and one-hot statistics; see the module docstring."""

    def __init__(self, numeric: Sequence[str] | None = None, categorical: Sequence[str] | None = None,
                 outputCol: str = "features"):
        super().__init__()
        self.numeric = list(numeric) if numeric is not None else None
        self.categorical = list(categorical) if categorical is not None else None
        self.outputCol = outputCol

    def _inputs(self, columns):
        cols = model_columns(columns)
        numeric = self.numeric if self.numeric is not None else [c for c, k, _ in cols if k == "numeric"]
        categorical = (self.categorical if self.categorical is not None
                       else [c for c, k, _ in cols if k == "categorical"])
        return numeric, categorical

    def _fit(self, df: DataFrame) -> "DesignMatrixModel":
        numeric, categorical = self._inputs(df.columns)
        pdf, pos = _positional(df)
        stats = {c: (0.0, 0.0) for c in numeric}
        if numeric:
            # Long form (input, value): one narrow aggregation in generated code whose
            # partial results per task are one row per input.
            values = F.array(*[F.struct(F.lit(i).alias("i"),
                                        F.coalesce(F.col(pos[c]).cast("double"), F.lit(0.0)).alias("x"))
                               for i, c in enumerate(numeric)])
            for r in (pdf.select(F.inline(values)).groupBy("i")
                      .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd")).collect()):
                stats[numeric[r["i"]]] = (r["mean"] or 0.0, r["sd"] or 0.0)
        values = [F.struct(F.lit(i).alias("input"), F.col(pos[c]).alias("category")) for i, c in enumerate(categorical)]
        pairs = F.array(*values) if values else F.array().cast("array<struct<input: int, category: string>>")
        counts = pdf.select(F.inline(pairs)).groupBy("input", "category").agg(F.count(F.lit(1)).alias("n")).checkpoint()
        # One row per input: its rows, its NULLs and its most frequent value.
        known = F.col("category").isNotNull()
        per_input = {r["input"]: r for r in counts.groupBy("input").agg(
            F.sum("n").alias("rows"), F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("nulls"),
            F.min(F.when(known, F.struct(-F.col("n"), "category")))["category"].alias("mode")).collect()}
        modes = {c: per_input[i]["mode"] if i in per_input else None for i, c in enumerate(categorical)}
        filled = F.col("n")
        for i, r in per_input.items():
            if r["mode"] is not None:
                filled = filled + F.when((F.col("input") == i) & (F.col("category") == r["mode"]), r["nulls"]).otherwise(0)
        rows = max((r["rows"] for r in per_input.values()), default=1)
        categories = numbered(counts.where(known).select("input", "category", (filled / F.lit(rows)).alias("share")),
                              ["input", "category"], "place", len(numeric)).checkpoint()
        return DesignMatrixModel(numeric, categorical, stats, modes, categories, self.outputCol)


def category_scale(share: str = "share") -> Column:
    """What an indicator is multiplied by: one over its deviation on the fit rows, if that is not 0."""
    spread = F.col(share) * (1 - F.col(share))
    return F.when(spread > 0, 1 / F.sqrt(spread)).otherwise(F.lit(1.0))


#: Categories, which may be long texts, up to which their table is sent to every task.
BROADCAST_CATEGORIES = 100_000


def _sparse_vectors(width: int):
    """A function of dense values, then places and values of single entries (place -1: none), to vectors."""
    @F.arrow_udf(VectorUDT())
    def vectors(dense: pa.Array, places: pa.Array, values: pa.Array) -> pa.Array:
        n = len(dense)
        x, at, y = (a.flatten().to_numpy(zero_copy_only=False).reshape(n, len(a.flatten()) // max(n, 1))
                    for a in (dense, places, values))
        at = np.hstack([np.tile(np.arange(x.shape[1], dtype="int32"), (n, 1)), at.astype("int32")])
        used = at >= 0
        ends = pa.array(np.cumsum([0, *used.sum(axis=1)]).astype("int32"))
        return pa.StructArray.from_arrays(
            [pa.array(np.zeros(n, "int8")), pa.array(np.full(n, width, "int32")),
             pa.ListArray.from_arrays(ends, pa.array(at[used])),
             pa.ListArray.from_arrays(ends, pa.array(np.hstack([x, y])[used].astype("float64")))],
            names=["type", "size", "indices", "values"])

    return vectors


class DesignMatrixModel(Model):
    """Applies fitted preprocessing statistics.

    `categories` has a row per categorical input (its number in `categorical`) and category
    seen in the fit rows, with its share of them and its place in the matrix, from 0.
    """

    def __init__(self, numeric, categorical, stats, modes, categories: DataFrame, outputCol="features"):
        super().__init__()
        self.numeric = numeric
        self.categorical = categorical
        self.stats = stats
        self.modes = modes
        self.categories = categories
        self.outputCol = outputCol
        self.width = len(numeric) + categories.count()

    def save(self, path: str) -> None:
        """Write the fitted statistics to a folder; an earlier one there is replaced."""
        spark = self.categories.sparkSession
        facts = json.dumps([self.numeric, self.categorical, self.stats, self.modes, self.outputCol])
        self.categories.write.mode("overwrite").parquet(f"{path}/categories")
        spark.createDataFrame([(facts,)], "facts string").write.mode("overwrite").parquet(f"{path}/facts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DesignMatrixModel":
        numeric, categorical, stats, modes, output = json.loads(spark.read.parquet(f"{path}/facts").first()["facts"])
        return cls(numeric, categorical, stats, modes, spark.read.parquet(f"{path}/categories"), output)

    # Expressions over positionally renamed columns -------------------------
    def standardized(self, pos) -> list[tuple[str, Column]]:
        out = []
        for c in self.numeric:
            mu, sigma = self.stats[c]
            x = F.coalesce(F.col(pos[c]).cast("double"), F.lit(0.0)) - F.lit(mu)
            out.append((c, x / F.lit(sigma) if sigma != 0 else x))
        return out

    def imputed(self, pos) -> list[tuple[str, Column]]:
        return [(c, F.coalesce(F.col(pos[c]), F.lit(self.modes[c]).cast("string")))
                for c in self.categorical]

    def looked_up(self, pdf: DataFrame, pos, table: DataFrame | None = None) -> DataFrame:
        """`pdf` with the row of the category table for each categorical input, as `_found<number>`; NULL if unseen."""
        table = broadcast_checked(self.categories.withColumn("scale", category_scale()) if table is None else table, BROADCAST_CATEGORIES)
        facts = [c for c in table.columns if c not in ("input", "category")]
        for i, (_, value) in enumerate(self.imputed(pos)):
            rows = table.where(F.col("input") == i).select(F.col("category").alias(f"_value{i}"),
                                                           F.struct(*facts).alias(f"_found{i}"))
            pdf = pdf.join(rows, value == F.col(f"_value{i}"), "left").drop(f"_value{i}")
        return pdf

    def _transform(self, df: DataFrame) -> DataFrame:
        pdf, pos = _positional(df)
        found = [F.col(f"_found{i}") for i in range(len(self.categorical))]
        dense = F.array(*[e for _, e in self.standardized(pos)]).cast("array<double>")
        places = F.array(*[F.coalesce(f["place"], F.lit(-1)) for f in found]).cast("array<int>")
        values = F.array(*[F.coalesce(f["scale"], F.lit(0.0)) for f in found]).cast("array<double>")
        keep = [F.col(pos[c]).alias(c) for c in df.columns]
        return self.looked_up(pdf, pos).select(*keep, _sparse_vectors(self.width)(dense, places, values).alias(self.outputCol))

    # Long forms, one row per dataset row and input ---------------------------
    def long(self, df: DataFrame, stage: str) -> DataFrame:
        """K plus feature and value for one stage of the preprocessing."""
        pdf, pos = _positional(df)
        keys = [F.col(pos[k]).alias(k) for k in ENROLMENT]
        if stage == "impute_zero":
            items = [(c, F.coalesce(F.col(pos[c]).cast("double"), F.lit(0.0))) for c in self.numeric]
            return _inline(pdf, keys, items, "double")
        if stage == "standardize":
            return _inline(pdf, keys, self.standardized(pos), "double")
        if stage == "impute_mode":
            return _inline(pdf, keys, self.imputed(pos), "string")
        if stage not in ("one_hot", "scale_one_hot", "design_matrix"):
            raise ValueError(stage)
        # A row meets every category of each of its inputs, as the result has a row for each.
        inputs = F.array(*[F.struct(F.lit(i).alias("input"), F.lit(c).alias("feature"), v.alias("stored"))
                           for i, (c, v) in enumerate(self.imputed(pos))])
        met = (pdf.select(*keys, F.inline(inputs)).join(broadcast_checked(self.categories, BROADCAST_CATEGORIES), "input")
               .withColumn("indicator", (F.col("stored") == F.col("category")).cast("int")))
        value = (F.col("indicator") * category_scale()).alias("value")
        if stage == "one_hot":
            return met.select(*ENROLMENT, "feature", "category", "indicator")
        if stage == "scale_one_hot":
            return met.select(*ENROLMENT, "feature", "category", value)
        items = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), v.alias("value"))
                 for i, (c, v) in enumerate(self.standardized(pos))]
        name = F.concat("feature", F.lit("="), "category").alias("feature")
        return pdf.select(*keys, F.inline(F.array(*items))).unionByName(
            met.select(*ENROLMENT, (F.col("place") + 1).alias("position"), name, value))


def _inline(pdf: DataFrame, keys, items, dtype: str) -> DataFrame:
    structs = [F.struct(F.lit(name).alias("feature"), e.cast(dtype).alias("value")) for name, e in items]
    return pdf.select(*keys, F.inline(F.array(*structs)))
