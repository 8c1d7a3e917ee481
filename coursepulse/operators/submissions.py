"""Point-in-time features from assessment submissions.

Submissions carry no course; it comes from the assessment catalogue, which is a
small fixed table joined by broadcast. Per-enrolment features are then one
aggregate keyed by enrolment; the mean score and transfer count are keyed by
student alone, across all of the student's courses, and are aggregated per
student before the join so a student with several enrolments is not fanned out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.columns import COURSE, ENROLMENT, effective_deadline, failed_flag


def assessment_deadlines(assessments: DataFrame, courses: DataFrame) -> DataFrame:
    """Assessments of known courses with their effective deadline."""
    return assessments.join(courses.select(*COURSE, "module_presentation_length"), COURSE, "inner").select(
        "id_assessment", *COURSE, "assessment_type", effective_deadline().alias("deadline"))


def course_submissions(student_assessment: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Submissions of known assessments with their course, type and deadline; repeats kept."""
    return student_assessment.join(deadlines, "id_assessment", "inner").select(
        "id_assessment", "id_student", "date_submitted", "is_banked", "score",
        *COURSE, "assessment_type", "deadline")


def submission_summary(submissions: DataFrame, t: int) -> DataFrame:
    """One row per enrolment with a submission by day t (course from the assessment).

    Columns: n_submitted, days_until_submission (mean of deadline minus day,
    NULL deadlines skipped), n_failed (score below the pass mark), n_passed (all
    others, NULL scores included), mean_score and banked_count of the enrolment's
    own course.
    """
    failed = failed_flag()
    return (submissions.where(F.col("date_submitted") <= t)
            .groupBy(*ENROLMENT).agg(
                F.count(F.lit(1)).alias("n_submitted"),
                F.avg(F.col("deadline") - F.col("date_submitted")).alias("days_until_submission"),
                F.count_if(~failed).alias("n_passed"),
                F.count_if(failed).alias("n_failed"),
                F.avg("score").alias("mean_score"),
                F.count_if(F.col("is_banked") == 1).alias("banked_count")))


def with_submission_features(spine: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join the submission summary to the spine and name the feature columns."""
    found = F.col("n_submitted").isNotNull()
    return spine.join(summary, ENROLMENT, "left").select(
        *spine.columns,
        F.col("days_until_submission"),
        F.coalesce(F.col("n_submitted"), F.lit(0)).cast("long").alias("submited_assessments_count"),
        F.when(found, F.col("n_passed")).cast("long").alias("sum_passed_assessments"),
        F.when(found, F.col("n_failed")).cast("long").alias("sum_failed_assessments"),
        (~found).cast("int").alias("nan_assessments_indicator"),
        F.col("mean_score"),
        F.coalesce(F.col("banked_count"), F.lit(0)).cast("long").alias("banked_count"),
    )


def student_score_summary(student_assessment: DataFrame, t: int) -> DataFrame:
    """Per student, over every submission by day t in any course (unknown assessments included)."""
    return (student_assessment.where(F.col("date_submitted") <= t)
            .groupBy("id_student").agg(
                F.avg("score").alias("current_mean_score"),
                F.count("is_banked").alias("_transfers")))


def with_score_and_transfers(spine: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach the per-student mean score and transfer count to every enrolment of the student."""
    return spine.join(summary, "id_student", "left").select(
        *spine.columns,
        F.col("current_mean_score"),
        F.coalesce(F.col("_transfers"), F.lit(0)).cast("long").alias("transferred_assessments_count"))


def submission_features(spine: DataFrame, student_assessment: DataFrame, assessments: DataFrame,
                        courses: DataFrame, t: int) -> DataFrame:
    """All per-enrolment submission features for the spine enrolments."""
    subs = course_submissions(student_assessment, assessment_deadlines(assessments, courses))
    return with_submission_features(spine.select(*ENROLMENT), submission_summary(subs, t))


def submission_lead_days(spine, student_assessment, assessments, courses, t) -> DataFrame:
    return submission_features(spine, student_assessment, assessments, courses, t).select(
        *ENROLMENT, "days_until_submission")


def submission_count(spine, student_assessment, assessments, courses, t) -> DataFrame:
    return submission_features(spine, student_assessment, assessments, courses, t).select(
        *ENROLMENT, "submited_assessments_count")


def pass_fail_counts(spine, student_assessment, assessments, courses, t) -> DataFrame:
    return submission_features(spine, student_assessment, assessments, courses, t).select(
        *ENROLMENT, "sum_passed_assessments", "sum_failed_assessments", "nan_assessments_indicator")


def score_and_transfers_by_enrolment(spine, student_assessment, assessments, courses, t) -> DataFrame:
    """Mean score and banked count counting only submissions to the enrolment's own course."""
    return submission_features(spine, student_assessment, assessments, courses, t).select(
        *ENROLMENT, "mean_score", "banked_count")


def score_and_transfers(spine: DataFrame, student_assessment: DataFrame, t: int) -> DataFrame:
    """The student's mean score and transfer-flag count by day t, across all of the student's courses."""
    return with_score_and_transfers(spine.select(*ENROLMENT),
                                    student_score_summary(student_assessment, t))
