"""Weekly alarms: which learners are likely to leave a running course within the next seven days."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.columns import COURSE, ENROLMENT
from coursepulse.operators.preprocess import CATEGORICAL_FEATURES, DesignMatrix
from coursepulse.operators.ranking import numbered
from coursepulse.operators.weekly import ACTIVITY
from coursepulse.plans.training import materialise

NUMERIC_INPUTS = ["week", *ACTIVITY, "num_of_prev_attempts", "studied_credits"]


def leaving_probabilities(fit: DataFrame, scored: DataFrame) -> DataFrame:
    """K, week and prob_leaves of the `scored` rows, from a logistic regression of `leaves` on the rows of `fit`.

    It minimises the summed log loss plus half the squared weights. Preprocessing uses
    statistics of `fit` alone, and `leaves` of the scored rows is not looked at. Where all fit rows
    agree, their value is the probability.
    """
    prep = DesignMatrix(NUMERIC_INPUTS, CATEGORICAL_FEATURES).fit(fit)
    matrix = prep.transform(fit).select(F.col("leaves").cast("double").alias("label"), "features").persist()
    try:
        known = matrix.agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high")).first()
        if not known["n"]:
            raise ValueError("no rows with a known outcome to fit on")
        if known["low"] == known["high"]:
            return scored.select(*ENROLMENT, "week", F.lit(known["low"]).alias("prob_leaves"))
        # MLlib averages the loss, so the penalty is divided by the number of rows too.
        model = LogisticRegression(family="binomial", regParam=1.0 / known["n"], elasticNetParam=0.0, standardization=False,
                                   maxIter=200, tol=1e-8).fit(matrix)
    finally:
        matrix.unpersist()
    out = model.transform(prep.transform(scored).select(*ENROLMENT, "week", "features"))
    return out.select(*ENROLMENT, "week", vector_to_array("probability")[1].alias("prob_leaves"))


def ranked_alarms(scores: DataFrame) -> DataFrame:
    """Add `alarm_rank`, from 1 for the likeliest leaver of each course and week; ties go to the smaller student id.

    Rows are numbered over all courses in ranges and each list is shifted to begin at 1, as a course may be large.
    """
    group = [*COURSE, "week"]
    placed = materialise(numbered(scores.withColumn("_falling", -F.col("prob_leaves")), [*group, "_falling", "id_student"], "_row"))
    # One row per course and week.
    starts = placed.groupBy(*group).agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(starts), group).select(
        *ENROLMENT, "week", "prob_leaves", (F.col("_row") - F.col("_first") + 1).cast("int").alias("alarm_rank"))


def next_week_leavers(weeks: DataFrame, student_info: DataFrame, presentation: str) -> DataFrame:
    """Alarm list of `presentation` from the weekly rows of all enrolments; the others' rows teach the model."""
    inputs = student_info.select(*ENROLMENT, "num_of_prev_attempts", "studied_credits", *CATEGORICAL_FEATURES)
    data = materialise(weeks.join(inputs, ENROLMENT))
    own = F.col("code_presentation") == presentation
    return ranked_alarms(leaving_probabilities(data.where(~own & F.col("leaves").isNotNull()), data.where(own)))
