"""Evaluation jobs with the logistic model: laws of scoring and cross-validation."""

import pytest
from pyspark.sql import functions as F

from coursepulse.plans import training as tr
from coursepulse.sources.tables import CourseTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return CourseTables.read(spark, str(data_dir / "sf0.01"))


def test_scores_ignore_outcomes_of_scored_rows(spark, tables):
    first = {tuple(r[:3]): r[3:] for r in tr.score_enrolments(tables, 15, "2021B").collect()}
    # Outcomes of the scored rows are overwritten with invented values; failed
    # enrolments are left alone, since the cohort itself excludes them.
    changed = CourseTables(**{**tables.__dict__, "_small": {}})
    scored_row = (F.col("code_presentation") == "2021B") & ~F.col("final_result").eqNullSafe("Fail")
    changed.student_info = tables.student_info.withColumn(
        "final_result", F.when(scored_row, F.lit("Withdrawn")).otherwise(F.col("final_result")))
    second = {tuple(r[:3]): r[3:] for r in tr.score_enrolments(changed, 15, "2021B").collect()}
    assert first.keys() == second.keys() and first
    for k, (p, pred) in first.items():
        assert 0.0 <= p <= 1.0 and pred in (0, 1, 2)
        assert second[k][0] == pytest.approx(p) and second[k][1] == pred
