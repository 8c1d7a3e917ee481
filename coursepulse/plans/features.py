"""The point-in-time feature dataset: one row per cohort enrolment as of cutoff day t.

Plan, per cutoff:
  1. activity types: a pruned scan of the click log joined to the catalogue and
     aggregated to at most a few dozen rows (skipped when types are given);
  2. clicks: one scan of the log up to day t, aggregated per enrolment and
     material, then per enrolment into totals and per-type columns;
  3. submissions: joined to the assessment catalogue by broadcast and aggregated
     per enrolment, and separately per student for the cross-course score;
  4. the cohort spine, filtered first, left-joined to the three aggregates.
The aggregates are all hash-partitioned by enrolment, so the spine is shuffled
once for them and once more for the per-student join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coursepulse.operators import clicks as ck
from coursepulse.operators import submissions as sb
from coursepulse.operators.cohort import cohort
from coursepulse.operators.preprocess import MODEL_ACTIVITY_TYPES
from coursepulse.sources.tables import CourseTables

INFO_COLUMNS = ["code_module", "code_presentation", "id_student", "gender", "region",
                "highest_education", "imd_band", "age_band", "num_of_prev_attempts",
                "studied_credits", "disability", "final_result"]

SUBMISSION_COLUMNS = ["days_until_submission", "submited_assessments_count",
                      "sum_passed_assessments", "sum_failed_assessments",
                      "nan_assessments_indicator", "current_mean_score",
                      "transferred_assessments_count"]


def column_types(types: Sequence[str]) -> list[str]:
    """The names under which activity types appear in column names, unique whatever the case.

    The types that models use keep their names. Another spelling of a name already
    taken gets the suffix ~2, ~3 and so on, in the order of `types`.
    """
    taken = {t.lower() for t in MODEL_ACTIVITY_TYPES}
    out = []
    for ty in types:
        name, n = ty, 2
        while ty not in MODEL_ACTIVITY_TYPES and name.lower() in taken:
            name, n = f"{ty}~{n}", n + 1
        taken.add(name.lower())
        out.append(name)
    return out


def feature_columns(types: Sequence[str]) -> list[str]:
    """Column order of the feature dataset for the given activity types."""
    types = column_types(types)
    return [*INFO_COLUMNS, "unique_sites", "nan_vle_activity_indicator", "sum_click", "avg_clicks",
            *[ck.count_column(t) for t in types], *[ck.sum_column(t) for t in types],
            *[ck.share_column(t) for t in types], *SUBMISSION_COLUMNS, "date_registration"]


def feature_dataset(tables: CourseTables, t: int, types: Sequence[str] | None = None,
                    exclude_early_leavers: bool = False) -> DataFrame:
    """Student information, click and submission features and registration day per cohort enrolment."""
    courses = tables.dimension("courses")
    vle = tables.dimension("vle")
    if types is None:
        types = ck.activity_type_list(tables.student_vle, vle, t)
    spine = cohort(tables.student_info, tables.student_registration, courses, t,
                   exclude_early_leavers).select(*INFO_COLUMNS, "date_registration")

    rollup = ck.click_site_rollup(tables.student_vle, t, vle)
    deadlines = sb.assessment_deadlines(tables.dimension("assessments"), courses)
    return assemble_features(spine, rollup, tables.student_assessment, deadlines, courses, t, types)


def assemble_features(spine: DataFrame, rollup: DataFrame, student_assessment: DataFrame, deadlines: DataFrame,
                      courses: DataFrame, t: int, types: Sequence[str]) -> DataFrame:
    """The dataset's columns for the enrolments of `spine`, from their clicks by material and their students' submissions."""
    df = ck.with_click_features(spine, ck.enrolment_click_summary(rollup, types), courses, t, types)
    subs = sb.submission_summary(sb.course_submissions(student_assessment, deadlines), t)
    df = sb.with_submission_features(df, subs)
    df = sb.with_score_and_transfers(df, sb.student_score_summary(student_assessment, t))
    n = len(types)
    internal = [*INFO_COLUMNS, "unique_sites", "nan_vle_activity_indicator", "sum_click", "avg_clicks",
                *[ck.type_count(i) for i in range(n)], *[ck.type_sum(i) for i in range(n)],
                *[ck.type_share(i) for i in range(n)], *SUBMISSION_COLUMNS, "date_registration"]
    return df.select(*internal).toDF(*feature_columns(types))
