"""Withdrawal probabilities of a running presentation, kept current while clicks and submissions arrive.

A stored model (`plans.training.WithdrawalModel`) is loaded, never refitted. The click log
and the submissions are read as streams. Each keeps a table of what its rows add
up to, clicks by enrolment and material, submissions by student, and after every micro-batch
the enrolments that it changed are scored anew from both tables, with the feature code of
the batch jobs. Progress and running sums lie in Spark's checkpoint, and all tables
note the batches they have taken in (see `store`), so a restart neither loses nor repeats rows.
Sums do not depend on the order of rows, so late rows count like others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.columns import ENROLMENT
from coursepulse.operators import clicks as ck
from coursepulse.operators import submissions as sb
from coursepulse.operators.cohort import cohort
from coursepulse.plans.features import INFO_COLUMNS, assemble_features
from coursepulse.plans.training import WithdrawalModel, dataset_with_types, fit_withdrawal_model
from coursepulse.sources.schemas import SCHEMAS
from coursepulse.sources.tables import CourseTables
from coursepulse.streaming.features import read_stream, run_batches
from coursepulse.streaming.store import KeyedTable

SUBMISSION = ["id_student", "id_assessment", "date_submitted", "is_banked", "score"]


def store_withdrawal_model(spark: SparkSession, tables: CourseTables, path: str, t: int = 15, presentation: str = "2021B") -> None:
    """Fit the model that scores `presentation` at day t on all other presentations, and write it to `path`."""
    data, types = dataset_with_types(tables, t)
    fit_withdrawal_model(data, t, types, presentation).save(spark, path)


def submission_copies(submissions: DataFrame, t: int) -> DataFrame:
    """Submissions by day t with the number of equal rows; `row` tells the rows of a student apart, NULLs included."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in SUBMISSION[1:]]
    return (submissions.where(F.col("date_submitted") <= t).groupBy(*SUBMISSION, F.concat_ws("|", *parts).alias("row"))
            .agg(F.count(F.lit(1)).alias("copies")))


def live_withdrawal_scores(spark: SparkSession, clicks_folder: str, submissions_folder: str, tables: CourseTables,
                           model_path: str, root: str, presentation: str = "2021B", max_files_per_trigger: int | None = None,
                           buckets: int = 32) -> DataFrame:
    """Take in all rows that have arrived and return the score table: one row per enrolment of `presentation`.

    The logs come from the two folders alone; of `tables` only the others are read.
    State and scores stay under `root`, so the next call goes on where this one ended.
    Enrolments without any click or submission are scored as well.
    """
    model = WithdrawalModel.load(spark, model_path)
    t, courses, vle = model.t, tables.dimension("courses"), tables.dimension("vle")
    deadlines = sb.assessment_deadlines(tables.dimension("assessments"), courses)
    spine = (cohort(tables.student_info, tables.student_registration, courses, t)
             .where(F.col("code_presentation") == presentation).select(*INFO_COLUMNS, "date_registration"))
    clicks = KeyedTable(spark, os.path.join(root, "clicks"), [*ENROLMENT, "id_site"], ENROLMENT, buckets)
    submissions = KeyedTable(spark, os.path.join(root, "submissions"), ["id_student", "row"], ["id_student"], buckets)
    scores = KeyedTable(spark, os.path.join(root, "scores"), ENROLMENT, buckets=buckets)

    def rescore(changed: DataFrame, stream: str, batch: int) -> None:
        if scores.merged(stream, batch):
            return
        some = spine.join(changed, ENROLMENT, "left_semi").persist()
        no_clicks = spark.createDataFrame([], SCHEMAS["student_vle"])
        rollup = clicks.holding(some)
        copies = submissions.holding(some)
        log = (spark.createDataFrame([], SCHEMAS["student_assessment"]) if copies is None else
               copies.select(*SUBMISSION, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("col"))
        features = assemble_features(some, ck.click_site_rollup(no_clicks, t, vle) if rollup is None else rollup, log, deadlines,
                                     courses, t, model.types)
        scores.upsert(model.score(features), batch, stream)
        some.unpersist()

    def take_clicks(batch: DataFrame, number: int) -> None:
        clicks.upsert(batch, number)
        rescore(batch.select(*ENROLMENT).distinct(), "clicks", number)

    def take_submissions(batch: DataFrame, number: int) -> None:
        submissions.upsert(batch, number)
        students = batch.select("id_student").distinct()
        rescore(spine.join(students, "id_student", "left_semi").select(*ENROLMENT), "submissions", number)

    rescore(spine.select(*ENROLMENT), "start", 0)
    arriving = read_stream(spark, clicks_folder, "student_vle", max_files_per_trigger)
    run_batches(ck.click_site_rollup(arriving.where(F.col("code_presentation") == presentation), t, vle), take_clicks,
                os.path.join(root, "checkpoint-clicks"))
    arriving = read_stream(spark, submissions_folder, "student_assessment", max_files_per_trigger)
    run_batches(submission_copies(arriving, t), take_submissions, os.path.join(root, "checkpoint-submissions"))
    return scores.read()
