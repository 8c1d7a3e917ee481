"""Activity of each enrolment week by week, for models that raise alarms while a course runs.

Clicks and submissions are first reduced to one row per enrolment and week in which
they count for the first time, so an enrolment with a large share of the click log is
summed up by many tasks. What is left, a row per week at most, is added up along the weeks and
held as one short array per enrolment, from which every week of the enrolment reads its state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import COURSE, ENROLMENT

ACTIVITY = ["clicks_total", "clicks_week", "days_since_click", "nan_vle_activity_indicator", "missed_deadlines"]


def _known_from(day: Column) -> Column:
    """The first week that begins after `day`; it may lie before the course."""
    return (F.floor(day / 7) + 1).cast("int")


def weekly_activity(student_vle: DataFrame, student_assessment: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Per enrolment, `steps`: its state from each week on in which something new is known, in order of the weeks.

    A state has the clicks so far and in the seven days before the week, the last day with clicks, and how
    many assessments whose deadline has passed were handed in.
    """
    week = F.greatest(_known_from(F.col("date")), F.lit(0)).alias("week")
    clicks = student_vle.groupBy(*ENROLMENT, week).agg(
        F.sum("sum_click").alias("clicks"), F.sum(F.when(F.col("date") >= -7, F.col("sum_click"))).alias("recent"),
        F.max("date").alias("last"), F.lit(0).cast("long").alias("done"))
    first = student_assessment.groupBy("id_assessment", "id_student").agg(F.min("date_submitted").alias("day"))
    settled = first.join(deadlines, "id_assessment").where(F.col("day").isNotNull() & F.col("deadline").isNotNull())
    week = F.greatest(_known_from(F.greatest("day", "deadline")), F.lit(0)).alias("week")
    nothing = F.lit(None)
    done = settled.groupBy(*ENROLMENT, week).agg(
        nothing.cast("long").alias("clicks"), nothing.cast("long").alias("recent"), nothing.cast("int").alias("last"),
        F.count(F.lit(1)).alias("done"))
    news = clicks.unionByName(done).groupBy(*ENROLMENT, "week").agg(
        F.sum("clicks").alias("clicks"), F.sum("recent").alias("recent"), F.max("last").alias("last"), F.sum("done").alias("done"))
    so_far = Window.partitionBy(*ENROLMENT).orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    state = F.struct("week", F.sum("clicks").over(so_far).alias("clicks"), "recent",
                     F.max("last").over(so_far).alias("last"), F.sum("done").over(so_far).alias("done"))
    return news.select(*ENROLMENT, state.alias("state")).groupBy(*ENROLMENT).agg(
        F.sort_array(F.collect_list("state")).alias("steps"))


def weekly_risk_dataset(student_info: DataFrame, student_registration: DataFrame, courses: DataFrame, student_vle: DataFrame,
                        student_assessment: DataFrame, deadlines: DataFrame) -> DataFrame:
    """Per enrolment and course week it is registered in: activity before the week, and whether it leaves within seven days.

    `courses` and `deadlines` are the small catalogue tables. `leaves` is NULL for
    withdrawn learners whose last day is unknown.
    """
    due = deadlines.groupBy(*COURSE).agg(F.collect_list("deadline").alias("due"))
    lengths = courses.select(*COURSE, "module_presentation_length").join(due, COURSE, "left")
    registered = (student_registration.where(F.col("date_registration").isNotNull())
                  .select(*ENROLMENT, "date_registration", "date_unregistration"))
    spine = (student_info.select(*ENROLMENT, "final_result").join(F.broadcast(lengths), COURSE).join(registered, ENROLMENT)
             .join(weekly_activity(student_vle, student_assessment, deadlines), ENROLMENT, "left"))
    left = F.col("date_unregistration")
    end = F.least(F.ceil(F.col("module_presentation_length") / 7) - 1, F.floor(left / 7)).cast("int")
    start = F.greatest(_known_from(F.col("date_registration")), F.lit(0))
    weeks = (spine.withColumns({"start": start, "end": end}).where(F.col("start") <= F.col("end"))
             .select("*", F.explode(F.sequence("start", "end")).alias("week")))
    weeks = weeks.withColumn("now", F.try_element_at(F.filter("steps", lambda s: s["week"] <= F.col("week")), F.lit(-1)))
    day, last = F.col("week") * 7, F.col("now.last")
    passed = F.when(F.col("due").isNotNull(), F.size(F.filter("due", lambda x: x < day))).otherwise(0)
    return weeks.select(
        *ENROLMENT, "week", F.coalesce("now.clicks", F.lit(0)).cast("long").alias("clicks_total"),
        F.coalesce(F.when(F.col("now.week") == F.col("week"), F.col("now.recent")), F.lit(0)).cast("long").alias("clicks_week"),
        (day - last).cast("int").alias("days_since_click"), last.isNull().cast("int").alias("nan_vle_activity_indicator"),
        (passed - F.coalesce("now.done", F.lit(0))).cast("long").alias("missed_deadlines"),
        F.when(left.isNull() & F.col("final_result").eqNullSafe("Withdrawn"), None)
        .otherwise(F.coalesce(left < day + 7, F.lit(False)).cast("int")).alias("leaves"))
