"""Point-in-time features from the click log.

The click log is by far the largest input, and one enrolment (a monitoring
account) may hold a large share of it. Every job here therefore aggregates in
two levels: first per enrolment and material, which spreads a hot enrolment
over many tasks and shrinks the data to at most one row per material visited,
then per enrolment, where partial aggregation before the shuffle keeps the hot
key cheap. Catalogues (materials, courses) are small fixed tables and are
broadcast after a size check, so the log itself is never shuffled for a join.

Cutoffs follow the feature definitions exactly: distinct sites and click totals
use days strictly before t and include materials missing from the catalogue;
per-activity-type counts and clicks use days up to and including t and only
materials found in the catalogue. Shares divide the latter by the former and
may therefore exceed 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import COURSE, ENROLMENT, safe_divide

SITE = [*COURSE, "id_site"]


def typed_clicks(student_vle: DataFrame, vle: DataFrame) -> DataFrame:
    """Click records that match a catalogue material exactly, each with its activity type."""
    catalogue = vle.select(*SITE, "activity_type")
    return student_vle.join(catalogue, SITE, "inner").select(
        *ENROLMENT, "id_site", "date", "sum_click", "logged_at", "activity_type")


def activity_types_seen(student_vle: DataFrame, vle: DataFrame, t: int) -> DataFrame:
    """Activity types among typed clicks up to day t, numbered in code-point order.

    Only three columns of the log are read and the aggregate is combined before
    the shuffle, so the result is as small as the catalogue whatever the log size.
    """
    catalogue = vle.select(*SITE, "activity_type").where(F.col("activity_type").isNotNull())
    counts = (student_vle.where(F.col("date") <= t).select(*SITE)
              .join(catalogue, SITE, "inner")
              .groupBy("activity_type").agg(F.count(F.lit(1)).alias("n_records")))
    # One row per distinct type: numbering them in a single partition is cheap.
    order = Window.orderBy("activity_type")
    return counts.select("activity_type",
                         F.row_number().over(order).cast("int").alias("position"),
                         "n_records")


def activity_type_list(student_vle: DataFrame, vle: DataFrame, t: int) -> list[str]:
    """The feature-column order of activity types; bounded by the catalogue size."""
    rows = activity_types_seen(student_vle, vle, t).orderBy("position").collect()
    return [r["activity_type"] for r in rows]


def click_site_rollup(student_vle: DataFrame, t: int, vle: DataFrame | None = None) -> DataFrame:
    """Clicks per enrolment and material up to day t.

    Columns: K, id_site, activity_type (NULL for materials missing from the
    catalogue, or when no catalogue is given), n_before / clicks_before (days < t)
    and n_typed / clicks_typed (days <= t, catalogue materials with a type).
    This is the first level of every click aggregate.
    """
    clicks = student_vle.where(F.col("date") <= t).select(
        *ENROLMENT, "id_site", "date", "sum_click")
    if vle is not None:
        catalogue = vle.select(*SITE, "activity_type")
        clicks = clicks.join(catalogue, SITE, "left")
    else:
        clicks = clicks.withColumn("activity_type", F.lit(None).cast("string"))
    before = F.col("date") < t
    typed = F.col("activity_type").isNotNull()
    return clicks.groupBy(*ENROLMENT, "id_site", "activity_type").agg(
        F.count_if(before).alias("n_before"),
        F.sum(F.when(before, F.col("sum_click"))).alias("clicks_before"),
        F.count_if(typed).alias("n_typed"),
        F.sum(F.when(typed, F.col("sum_click"))).alias("clicks_typed"),
    )


# Activity types are free text and may differ only in case ('Resource' and
# 'resource'), which Spark's case-insensitive name resolution would confuse.
# Per-type columns are therefore held under positional internal names and get
# their display names only when a result is finished.

def type_count(i: int) -> str:
    return f"_type{i}_count"


def type_sum(i: int) -> str:
    return f"_type{i}_sum"


def type_share(i: int) -> str:
    return f"_type{i}_share"


def count_column(activity_type: str) -> str:
    return f"{activity_type}_count"


def sum_column(activity_type: str) -> str:
    return f"{activity_type}_sum_clicks"


def share_column(activity_type: str) -> str:
    return f"{activity_type}_perc_clicks"


def enrolment_click_summary(rollup: DataFrame, types: Sequence[str] = ()) -> DataFrame:
    """Second level: one row per enrolment with any click up to day t.

    unique_sites and sum_click cover days before t (NULL when there is none);
    for each listed type, its record count and clicks among typed clicks, 0 when
    the enrolment has typed clicks of other types only and NULL when it has none.

    Both come from one chain of narrow aggregations over the rollup: per
    (enrolment, type), then per enrolment, where the per-type values are
    gathered into one small map (at most one entry per type) and spread into
    columns by a projection, rather than one wide aggregate with a conditional
    sum per type and measure. Sites partition across types, so site counts add.
    """
    per_type = rollup.groupBy(*ENROLMENT, "activity_type").agg(
        F.count_if(F.col("n_before") > 0).alias("_sites"),
        F.sum("clicks_before").alias("_before"),
        F.sum("n_typed").alias("n"), F.sum("clicks_typed").alias("c"))
    typed_entry = F.when(F.col("activity_type").isNotNull(),
                         F.struct("activity_type", F.struct("n", "c")))
    summary = per_type.groupBy(*ENROLMENT).agg(
        F.sum("_sites").alias("_sites"), F.sum("_before").alias("sum_click"),
        F.collect_list(typed_entry).alias("_entries"))
    cols = [*ENROLMENT,
            F.when(F.col("_sites") > 0, F.col("_sites")).cast("long").alias("unique_sites"),
            F.col("sum_click").cast("long").alias("sum_click")]
    typed = F.map_from_entries(F.col("_entries"))
    has_typed = F.size("_entries") > 0
    for i, ty in enumerate(types):
        entry = typed.getItem(ty)
        cols.append(F.when(has_typed, F.coalesce(entry.getField("n"), F.lit(0))).cast("long")
                    .alias(type_count(i)))
        cols.append(F.when(has_typed, F.coalesce(entry.getField("c"), F.lit(0))).cast("long")
                    .alias(type_sum(i)))
    return summary.select(*cols)


def with_click_features(spine: DataFrame, summary: DataFrame, courses: DataFrame | None,
                        t: int, types: Sequence[str] = ()) -> DataFrame:
    """Left-join the click summary to the spine and derive indicator, daily average and shares.

    With `courses` given, enrolments of unknown courses are dropped (the daily
    average needs the course length) and avg_clicks is added.
    """
    df = spine.join(summary, ENROLMENT, "left")
    if courses is not None:
        df = df.join(courses.select(*COURSE, "module_presentation_length"), COURSE, "inner")
    out = [F.col(c) for c in spine.columns]
    out += [F.col("unique_sites"),
            F.col("unique_sites").isNull().cast("int").alias("nan_vle_activity_indicator"),
            F.col("sum_click")]
    if courses is not None:
        length = F.col("module_presentation_length")
        divisor = F.when(F.lit(t) < length, F.lit(t)).otherwise(length)
        out.append(safe_divide("sum_click", divisor).alias("avg_clicks"))
    n = len(types)
    out += [F.col(type_count(i)) for i in range(n)]
    out += [F.col(type_sum(i)) for i in range(n)]
    out += [safe_divide(type_sum(i), "sum_click").alias(type_share(i)) for i in range(n)]
    return df.select(*out)


def long_by_type(wide: DataFrame, types: Sequence[str], values: dict[str, tuple],
                 carry: Sequence[str] = ()) -> DataFrame:
    """Unpivot per-type columns into one row per enrolment and type.

    `values` maps an output column to (function from type position to wide
    column name, output type). A generator over the bounded list of types does the unpivot,
    so no join or cross product is needed.
    """
    keys = [*ENROLMENT, *carry]
    if not types:
        empty = [F.lit(None).cast("string").alias("activity_type")]
        empty += [F.lit(None).cast(dtype).alias(name) for name, (_, dtype) in values.items()]
        return wide.select(*keys, *empty).where(F.lit(False))
    structs = [F.struct(F.lit(ty).alias("activity_type"),
                        *[F.col(fn(i)).cast(dtype).alias(name)
                          for name, (fn, dtype) in values.items()])
               for i, ty in enumerate(types)]
    return wide.select(*keys, F.inline(F.array(*structs)))


def unique_sites(spine: DataFrame, student_vle: DataFrame, t: int) -> DataFrame:
    """Distinct materials visited before day t, with a no-activity flag, per spine enrolment."""
    summary = enrolment_click_summary(click_site_rollup(student_vle, t))
    return with_click_features(spine.select(*ENROLMENT), summary, None, t).select(
        *ENROLMENT, "unique_sites", "nan_vle_activity_indicator")


def total_clicks(spine: DataFrame, student_vle: DataFrame, t: int) -> DataFrame:
    """Sum of clicks before day t per spine enrolment; NULL without clicks."""
    summary = (student_vle.where(F.col("date") < t).groupBy(*ENROLMENT)
               .agg(F.sum("sum_click").cast("long").alias("sum_click")))
    return spine.select(*ENROLMENT).join(summary, ENROLMENT, "left")


def avg_daily_clicks(spine: DataFrame, student_vle: DataFrame, courses: DataFrame, t: int) -> DataFrame:
    """Clicks before day t divided by the elapsed days, capped at the course length."""
    clicks = total_clicks(spine, student_vle, t)
    length = F.col("module_presentation_length")
    divisor = F.when(F.lit(t) < length, F.lit(t)).otherwise(length)
    return clicks.join(courses.select(*COURSE, "module_presentation_length"), COURSE, "inner").select(
        *ENROLMENT, safe_divide("sum_click", divisor).alias("avg_clicks"))


def activity_wide(spine: DataFrame, student_vle: DataFrame, vle: DataFrame, t: int,
                  types: Sequence[str]) -> DataFrame:
    """Per spine enrolment: click totals before t and per-type counts, clicks and shares."""
    summary = enrolment_click_summary(click_site_rollup(student_vle, t, vle), types)
    return with_click_features(spine.select(*ENROLMENT), summary, None, t, types)


def activity_counts(spine, student_vle, vle, t, types) -> DataFrame:
    """Long form: click records per enrolment and activity type up to day t."""
    wide = activity_wide(spine, student_vle, vle, t, types)
    return long_by_type(wide, types, {"type_count": (type_count, "long")})


def activity_clicks(spine, student_vle, vle, t, types) -> DataFrame:
    """Long form: clicks per enrolment and activity type up to day t."""
    wide = activity_wide(spine, student_vle, vle, t, types)
    return long_by_type(wide, types, {"type_sum_clicks": (type_sum, "long")})


def activity_click_share(spine, student_vle, vle, t, types) -> DataFrame:
    """Long form: clicks of each type by day t over all clicks before day t."""
    wide = activity_wide(spine, student_vle, vle, t, types)
    return long_by_type(wide, types, {"type_perc_clicks": (type_share, "double")})


def consistent_cutoff_click_features(spine: DataFrame, student_vle: DataFrame, vle: DataFrame,
                                     t: int) -> DataFrame:
    """Click features with one cutoff (days < t) and one material set (typed clicks only).

    Shares then add up to 1 per enrolment. Types are discovered from the same
    typed clicks before t.
    """
    typed = (student_vle.where(F.col("date") < t)
             .select(*ENROLMENT, "id_site", "sum_click")
             .join(vle.select(*SITE, "activity_type").where(F.col("activity_type").isNotNull()),
                   SITE, "inner"))
    types = activity_type_list(student_vle, vle, t - 1)
    rollup = typed.groupBy(*ENROLMENT, "id_site", "activity_type").agg(
        F.sum("sum_click").alias("clicks"))
    aggs = [F.count(F.lit(1)).alias("unique_sites"),
            F.sum("clicks").cast("long").alias("sum_click")]
    aggs += [F.sum(F.when(F.col("activity_type") == F.lit(ty), F.col("clicks")).otherwise(0))
             .cast("long").alias(type_sum(i)) for i, ty in enumerate(types)]
    summary = rollup.groupBy(*ENROLMENT).agg(*aggs)
    wide = spine.select(*ENROLMENT).join(summary, ENROLMENT, "left")
    wide = wide.select(*ENROLMENT, "unique_sites", "sum_click",
                       *[F.col(type_sum(i)) for i in range(len(types))],
                       *[safe_divide(type_sum(i), "sum_click").alias(type_share(i))
                         for i in range(len(types))])
    long = long_by_type(wide, types, {"type_sum_clicks": (type_sum, "long"),
                                      "type_perc_clicks": (type_share, "double")},
                        carry=["unique_sites", "sum_click"])
    return long.select(*ENROLMENT, "activity_type", "unique_sites", "sum_click",
                       "type_sum_clicks", "type_perc_clicks")
