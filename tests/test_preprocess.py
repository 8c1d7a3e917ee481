"""Preprocessing statistics on a hand-worked table, and the model-column selection."""

import math

import pytest
from pyspark.ml.functions import vector_to_array

from coursepulse.operators.preprocess import DesignMatrix, model_columns

ROWS = [  # set, key, x, c
    ("train", 1, None, "a"),
    ("train", 2, 2.0, "b"),
    ("train", 3, 4.0, None),
    ("train", 4, 6.0, "c"),
    ("test", 5, 8.0, "z"),
]
SCHEMA = "part string, id_student long, x double, c string"


@pytest.fixture(scope="module")
def fitted(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).selectExpr(
        "'M' as code_module", "'P' as code_presentation", "*")
    model = DesignMatrix(numeric=["x"], categorical=["c"]).fit(df.where("part = 'train'"))
    return df, model


def test_statistics(fitted):
    _, m = fitted
    assert m.stats["x"] == pytest.approx((3.0, math.sqrt(5)))
    assert m.modes["c"] == "a"
    found = m.categories.orderBy("place").collect()
    assert [(r["category"], r["share"], r["place"]) for r in found] == [("a", 0.5, 1), ("b", 0.25, 2), ("c", 0.25, 3)]


def test_matrix_values(fitted):
    df, m = fitted
    rows = {r["id_student"]: r["v"] for r in
            m.transform(df).select("id_student", vector_to_array("features").alias("v")).collect()}
    s = 2.309401
    want = {1: [-1.341641, 2, 0, 0], 2: [-0.447214, 0, s, 0], 3: [0.447214, 2, 0, 0],
            4: [1.341641, 0, 0, s], 5: [2.236068, 0, 0, 0]}
    for k, v in want.items():
        assert rows[k] == pytest.approx(v, abs=1e-6)


def test_long_forms(fitted):
    df, m = fitted
    imputed = {r["id_student"]: r["value"] for r in m.long(df, "impute_mode").collect()}
    assert imputed == {1: "a", 2: "b", 3: "a", 4: "c", 5: "z"}
    onehot = m.long(df, "one_hot").where("id_student = 5").collect()
    assert sum(r["indicator"] for r in onehot) == 0
    dm = m.long(df, "design_matrix").where("id_student = 1").orderBy("position").collect()
    assert [r["feature"] for r in dm] == ["x", "c=a", "c=b", "c=c"]


def test_constant_columns(spark):
    df = spark.createDataFrame([(1, 5.0, "q"), (2, 5.0, "q")], "id_student long, x double, c string")
    df = df.selectExpr("'M' as code_module", "'P' as code_presentation", "*")
    m = DesignMatrix(numeric=["x"], categorical=["c"]).fit(df)
    v = m.transform(df).select(vector_to_array("features").alias("v")).collect()[0]["v"]
    assert v == [0.0, 1.0]


def test_model_columns_keep_exact_names_in_dataset_order():
    cols = ["code_module", "gender", "quiz _count", "studied_credits", "quiz_count",
            "num_of_prev_attempts", "final_result", "region"]
    assert model_columns(cols) == [("studied_credits", "numeric", 1), ("quiz_count", "numeric", 2),
                                   ("num_of_prev_attempts", "numeric", 3),
                                   ("gender", "categorical", 4), ("region", "categorical", 5)]


def test_plan_and_vectors_do_not_grow_with_the_categories(spark):
    def fitted(n):
        df = spark.range(n).selectExpr("'M' as code_module", "'P' as code_presentation", "id as id_student", "double(id) as x",
                                       "concat('c', id) as c")
        m = DesignMatrix(numeric=["x"], categorical=["c"]).fit(df)
        return m, m.transform(df)

    (few, small), (many, large) = fitted(10), fitted(10_000)
    assert (few.width, many.width) == (11, 10_001)
    lines = [len(df._jdf.queryExecution().optimizedPlan().toString().splitlines()) for df in (small, large)]
    assert lines[0] == lines[1]
    vectors = {r["id_student"]: r["features"] for r in large.where("id_student % 3000 = 7").collect()}
    places = {r["category"]: r["place"] for r in many.categories.collect()}
    assert sorted(places) == [c for c, _ in sorted(places.items(), key=lambda p: p[1])]
    for k, v in vectors.items():
        assert v.size == 10_001 and list(v.indices) == [0, places[f"c{k}"]]


def test_stored_model_encodes_alike(fitted, spark, tmp_path):
    df, m = fitted
    m.save(str(tmp_path))
    again = type(m).load(spark, str(tmp_path))
    rows = [sorted((r["id_student"], r["features"].toArray().tolist()) for r in x.transform(df).collect()) for x in (m, again)]
    assert rows[0] == rows[1]


def test_inputs_without_rows_or_values(spark):
    schema = "code_module string, code_presentation string, id_student long, x double, c string"
    df = spark.createDataFrame([("M", "P", 1, None, None)], schema)
    for rows in (df, df.limit(0)):
        m = DesignMatrix(numeric=["x"], categorical=["c"]).fit(rows)
        assert m.width == 1 and m.modes == {"c": None}
        assert m.transform(df).first()["features"].toArray().tolist() == [0.0]
