"""Features maintained incrementally from logs read as streams.

Each job reads a folder of Parquet files with Structured Streaming, keeps
running aggregates in Spark's checkpointed state store, and, per micro-batch,
upserts the changed keys into a bucketed output table (see `store`). A
restart resumes from the checkpoint; a replayed micro-batch is taken in once. Sums, counts and sets are order-independent, so the final table does
not depend on arrival order or on how the stream is cut into batches, and late
rows count whenever they arrive: no watermark drops them. State holds one row
per key (per enrolment, or enrolment and activity type), and the set of sites
per enrolment is bounded by the course catalogue.

The final results join the output table to the static enrolment spine, so
enrolments without events get the same NULLs and zeros as the batch features. Both have a row
per enrolment, so they are merged, never broadcast, whatever their compressed files seem to hold.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.columns import COURSE, ENROLMENT, failed_flag
from coursepulse.operators import clicks as ck
from coursepulse.operators import submissions as sb
from coursepulse.sources.schemas import SCHEMAS
from coursepulse.sources.tables import broadcast_checked
from coursepulse.streaming.store import KeyedTable

SITE = [*COURSE, "id_site"]


def read_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files of one table as a stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_batches(aggregated: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a streaming aggregate until the available input is consumed, handing over the changed rows of each batch."""
    def held(batch: DataFrame, number: int) -> None:
        batch.persist()
        take(batch, number)
        batch.unpersist()

    query = (aggregated.writeStream.outputMode("update").foreachBatch(held)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_upserts(aggregated: DataFrame, out: KeyedTable, checkpoint: str,
                finish: Callable[[DataFrame], DataFrame] = lambda df: df) -> None:
    """Upsert the changed rows of a streaming aggregate into `out`, batch by batch."""
    run_batches(aggregated, lambda batch, number: out.upsert(finish(batch), number), checkpoint)


def click_features_stream(clicks: DataFrame, t: int) -> DataFrame:
    """Running clicks and set of sites before day t per enrolment."""
    return (clicks.where(F.col("date") < t).groupBy(*ENROLMENT)
            .agg(F.sum("sum_click").alias("sum_click"), F.collect_set("id_site").alias("sites")))


def streaming_click_features(spark: SparkSession, clicks_folder: str, student_info: DataFrame,
                             output: str, checkpoint: str, t: int = 15,
                             max_files_per_trigger: int | None = None, buckets: int = 32) -> DataFrame:
    """Distinct sites and clicks before day t per enrolment, maintained from the click stream."""
    out = KeyedTable(spark, output, ENROLMENT, buckets=buckets)
    agg = click_features_stream(read_stream(spark, clicks_folder, "student_vle", max_files_per_trigger), t)
    run_upserts(agg, out, checkpoint, lambda b: b.select(
        *ENROLMENT, F.size("sites").cast("long").alias("unique_sites"),
        F.col("sum_click").cast("long").alias("sum_click")))
    table = out.read()
    spine = student_info.select(*ENROLMENT)
    if table is None:
        table = spine.select(*ENROLMENT, F.lit(None).cast("long").alias("unique_sites"),
                             F.lit(None).cast("long").alias("sum_click")).where(F.lit(False))
    return spine.join(table.hint("merge"), ENROLMENT, "left").select(
        *ENROLMENT, "unique_sites",
        F.col("unique_sites").isNull().cast("int").alias("nan_vle_activity_indicator"), "sum_click")


def streaming_activity_counts(spark: SparkSession, clicks_folder: str, vle: DataFrame,
                              student_info: DataFrame, output: str, checkpoint: str, t: int = 15,
                              max_files_per_trigger: int | None = None, buckets: int = 32) -> DataFrame:
    """Typed click records and clicks up to day t per enrolment and type, from the click stream."""
    out = KeyedTable(spark, output, [*ENROLMENT, "activity_type"], buckets=buckets)
    catalogue = vle.select(*SITE, "activity_type").where(F.col("activity_type").isNotNull())
    clicks = read_stream(spark, clicks_folder, "student_vle", max_files_per_trigger)
    agg = (clicks.where(F.col("date") <= t).join(broadcast_checked(catalogue), SITE, "inner")
           .groupBy(*ENROLMENT, "activity_type")
           .agg(F.count(F.lit(1)).alias("type_count"), F.sum("sum_click").alias("type_sum_clicks")))
    run_upserts(agg, out, checkpoint, lambda b: b.select(
        *ENROLMENT, "activity_type", F.col("type_count").cast("long"),
        F.col("type_sum_clicks").cast("long")))
    table = out.read()
    if table is None:
        return student_info.select(*ENROLMENT, F.lit(None).cast("string").alias("activity_type"),
                                   F.lit(None).cast("long").alias("type_count"),
                                   F.lit(None).cast("long").alias("type_sum_clicks")).where(F.lit(False))
    # Types are few: at most one per catalogue spelling.
    types = sorted(r[0] for r in table.select("activity_type").distinct().collect())
    per_type = table.select(*ENROLMENT, "activity_type",
                            F.col("type_count").alias("n_typed"), F.col("type_sum_clicks").alias("clicks_typed"),
                            F.lit(0).alias("n_before"), F.lit(None).cast("long").alias("clicks_before"))
    wide = ck.with_click_features(student_info.select(*ENROLMENT),
                                  ck.enrolment_click_summary(per_type, types).hint("merge"), None, t, types)
    return ck.long_by_type(wide, types, {"type_count": (ck.type_count, "long"),
                                         "type_sum_clicks": (ck.type_sum, "long")})


def streaming_submission_features(spark: SparkSession, submissions_folder: str, assessments: DataFrame,
                                  courses: DataFrame, student_info: DataFrame, output: str,
                                  checkpoint: str, t: int = 15,
                                  max_files_per_trigger: int | None = None, buckets: int = 32) -> DataFrame:
    """Submission count and passed and failed counts by day t per enrolment, from the submission stream."""
    out = KeyedTable(spark, output, ENROLMENT, buckets=buckets)
    deadlines = broadcast_checked(sb.assessment_deadlines(assessments, courses))
    subs = read_stream(spark, submissions_folder, "student_assessment", max_files_per_trigger)
    failed = failed_flag()
    agg = (subs.where(F.col("date_submitted") <= t).join(deadlines, "id_assessment", "inner")
           .groupBy(*ENROLMENT).agg(F.count(F.lit(1)).alias("n_submitted"),
                                    F.count_if(~failed).alias("n_passed"),
                                    F.count_if(failed).alias("n_failed")))
    run_upserts(agg, out, checkpoint, lambda b: b.select(
        *ENROLMENT, F.col("n_submitted").cast("long"), F.col("n_passed").cast("long"),
        F.col("n_failed").cast("long")))
    table = out.read()
    spine = student_info.select(*ENROLMENT)
    if table is None:
        table = spine.select(*ENROLMENT, *[F.lit(None).cast("long").alias(c) for c in
                                           ("n_submitted", "n_passed", "n_failed")]).where(F.lit(False))
    found = F.col("n_submitted").isNotNull()
    return spine.join(table.hint("merge"), ENROLMENT, "left").select(
        *ENROLMENT,
        F.coalesce(F.col("n_submitted"), F.lit(0)).cast("long").alias("submited_assessments_count"),
        F.when(found, F.col("n_passed")).alias("sum_passed_assessments"),
        F.when(found, F.col("n_failed")).alias("sum_failed_assessments"),
        (~found).cast("int").alias("nan_assessments_indicator"))


def lateness_days(start_date="start_date", day="date", logged_at="logged_at") -> F.Column:
    """Whole days from the start of the click's course day (midnight UTC) to its log time, at least 0."""
    day_start_us = (F.unix_date(F.col(start_date)).cast("long") + F.col(day)) * F.lit(86_400_000_000)
    delay = F.floor((F.unix_micros(F.col(logged_at)) - day_start_us) / F.lit(86_400_000_000))
    return F.greatest(delay, F.lit(0)).cast("int")


def late_click_arrivals(spark: SparkSession, clicks_folder: str, courses: DataFrame, output: str,
                        checkpoint: str, max_files_per_trigger: int | None = None, buckets: int = 32) -> DataFrame:
    """Click records and clicks per course and whole day of delay, from the click stream."""
    keys = [*COURSE, "lateness_days"]
    out = KeyedTable(spark, output, keys, buckets=buckets)
    clicks = read_stream(spark, clicks_folder, "student_vle", max_files_per_trigger)
    agg = (clicks.join(broadcast_checked(courses.select(*COURSE, "start_date")), COURSE, "inner")
           .withColumn("lateness_days", lateness_days())
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"), F.sum("sum_click").alias("clicks")))
    run_upserts(agg, out, checkpoint, lambda b: b.select(
        *keys, F.col("n_records").cast("long"), F.col("clicks").cast("long")))
    table = out.read()
    if table is None:
        return courses.select(*COURSE, F.lit(0).alias("lateness_days"), F.lit(0).cast("long").alias("n_records"),
                              F.lit(0).cast("long").alias("clicks")).where(F.lit(False))
    return table


def stream_paths(root: str) -> dict[str, str]:
    """Output and checkpoint folders of one streaming job under `root`."""
    return {"output": os.path.join(root, "output"), "checkpoint": os.path.join(root, "checkpoint")}
