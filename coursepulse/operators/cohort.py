"""The cohort of enrolments that enter the dataset, and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import COURSE, ENROLMENT, encode_label

EXCLUDED_OUTCOME = "Fail"


def cohort(student_info: DataFrame, student_registration: DataFrame, courses: DataFrame,
           t: int, exclude_early_leavers: bool = False) -> DataFrame:
    """Enrolments that are not failed, in a known course and registered before day t.

    Returns every student_info column plus date_registration and
    date_unregistration. A NULL outcome stays; a NULL registration day does not.
    Learners who already left stay unless `exclude_early_leavers` is set.
    """
    reg = student_registration.select(*ENROLMENT, "date_registration", "date_unregistration")
    df = (student_info.where(~F.col("final_result").eqNullSafe(EXCLUDED_OUTCOME))
          .join(courses.select(*COURSE), COURSE, "left_semi")
          .join(reg, ENROLMENT, "inner")
          .where(F.col("date_registration") < t))
    if exclude_early_leavers:
        df = df.where(~F.coalesce(F.col("date_unregistration") < t, F.lit(False)))
    return df


def early_leavers(cohort_rows: DataFrame, t: int) -> DataFrame:
    """Cohort members whose recorded unregistration day falls before t."""
    return cohort_rows.where(F.col("date_unregistration") < t).select(
        *ENROLMENT, "final_result", "date_registration", "date_unregistration")


def encoded_labels(rows: DataFrame) -> DataFrame:
    """K and the numeric label of each row."""
    return rows.select(*ENROLMENT, encode_label().alias("label"))


def label_distribution(labels: DataFrame) -> DataFrame:
    """Count and share of each label value, NULL included as a value of its own."""
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per class plus NULL, so a global window is cheap here.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).alias("share"))
