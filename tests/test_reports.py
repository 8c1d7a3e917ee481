"""Reports on classifiers against plain versions of their definitions."""

import math
import random

import pytest
from pyspark.sql import functions as F

from coursepulse.operators.preprocess import model_columns
from coursepulse.operators.ranking import numbered, running_sums

KEYS = "code_module string, code_presentation string, id_student long"


def test_numbering_and_running_sums(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice("ab"), v, rnd.randrange(5)) for v in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "g string, v int, n int").repartition(7)
    got = numbered(df, ["g", "v"], "at", 10).collect()
    assert [(r["g"], r["v"]) for r in sorted(got, key=lambda r: r["at"])] == sorted((g, v) for g, v, _ in rows)
    assert sorted(r["at"] for r in got) == list(range(10, 310))
    for down in (False, True):
        for r in running_sums(df, ["g"], "v", ["n"], descending=down).collect():
            assert r["up_to_n"] == sum(n for g, v, n in rows if g == r["g"] and (v >= r["v"] if down else v <= r["v"]))


def _inputs(spark, seed, n=60, shift=0.0):
    """Made-up feature rows with NULLs, a constant column and few categories."""
    rnd = random.Random(seed)
    rows = [("M", "P", i, rnd.choice([None, 0, 1, 2]), round(rnd.gauss(shift, 1), 1), 7, rnd.choice(["f", "F", "f ", None]), "x") for i in range(n)]
    return spark.createDataFrame(rows, f"{KEYS}, studied_credits int, avg_clicks double, sum_click long, gender string, region string")
