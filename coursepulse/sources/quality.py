"""Counts of known data defects in the course tables, to watch the feature inputs.

Checks that compare a large table with another large one (clicks of unknown
enrolments, enrolments without registration) first aggregate the large side
by the join key, which shrinks it before the shuffle; checks against the
small catalogues use broadcast joins. All checks are unioned into one result
of a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.columns import COURSE, ENROLMENT
from coursepulse.sources.tables import CourseTables
from coursepulse.streaming.features import lateness_days

SITE = [*COURSE, "id_site"]


def _row(table: str, check: str, n) -> DataFrame:
    return n.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows"))


def _count_if(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.count_if(cond).alias("n"))


def _repeats(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows."""
    return df.groupBy(*df.columns).count().agg(F.sum(F.col("count") - 1).alias("n"))


def _unmatched(df: DataFrame, other: DataFrame, keys) -> DataFrame:
    """Rows of `df` whose key is absent from `other`, counted per key before the anti join."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    return per_key.join(other.select(*keys).distinct(), keys, "left_anti").agg(F.sum("c").alias("n"))


def click_checks(clicks: DataFrame, vle: DataFrame, courses: DataFrame,
                 student_info: DataFrame) -> DataFrame:
    """Unknown sites, late arrivals and unknown enrolments of the click log in one scan.

    Row flags come from broadcast lookups; rows are then counted per enrolment
    (combined before the shuffle) and only those counts meet the enrolment table.
    """
    sites = vle.select(*SITE, F.lit(True).alias("_known_site"))
    starts = courses.select(*COURSE, "start_date")
    flagged = (clicks.select(*ENROLMENT, "id_site", "date", "logged_at")
               .join(sites, SITE, "left").join(starts, COURSE, "left"))
    per_enrolment = flagged.groupBy(*ENROLMENT).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_known_site").isNull()).alias("unknown_site"),
        F.count_if(F.col("start_date").isNotNull() & (lateness_days() >= 1)).alias("late_arrival"))
    known = student_info.select(*ENROLMENT).distinct().withColumn("_known", F.lit(True))
    totals = per_enrolment.join(known, ENROLMENT, "left").agg(
        F.sum("unknown_site").alias("unknown_site"),
        F.sum(F.when(F.col("_known").isNull(), F.col("n"))).alias("unknown_enrolment"),
        F.sum("late_arrival").alias("late_arrival"))
    checks = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("n"))
                       for c in ("unknown_site", "unknown_enrolment", "late_arrival")])
    return totals.select(F.inline(checks)).select(
        F.lit("student_vle").alias("table_name"), "check_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows"))


def input_quality_report(tb: CourseTables) -> DataFrame:
    courses = tb.dimension("courses")
    vle = tb.dimension("vle")
    clicks = tb.student_vle
    subs = tb.student_assessment
    reg = tb.student_registration
    parts = [
        _row("student_vle", "repeated_row", _repeats(clicks)),
        click_checks(clicks, vle, courses, tb.student_info),
        _row("student_assessment", "repeated_row", _repeats(subs)),
        _row("student_assessment", "unknown_assessment",
             _unmatched(subs, tb.dimension("assessments"), ["id_assessment"])),
        _row("student_assessment", "null_score", _count_if(subs, F.col("score").isNull())),
        _row("student_assessment", "score_out_of_range",
             _count_if(subs, (F.col("score") < 0) | (F.col("score") > 100))),
        _row("student_info", "unknown_course", _unmatched(tb.student_info, courses, COURSE)),
        _row("student_info", "null_final_result", _count_if(tb.student_info, F.col("final_result").isNull())),
        _row("student_info", "no_registration", _unmatched(tb.student_info, reg, ENROLMENT)),
        _row("student_registration", "unknown_enrolment", _unmatched(reg, tb.student_info, ENROLMENT)),
        _row("student_registration", "null_registration_day",
             _count_if(reg, F.col("date_registration").isNull())),
        _row("student_registration", "leave_before_registration",
             _count_if(reg, F.col("date_unregistration") < F.col("date_registration"))),
        _row("vle", "null_activity_type", _count_if(tb.vle, F.col("activity_type").isNull())),
        _row("assessments", "null_deadline", _count_if(tb.assessments, F.col("date").isNull())),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
