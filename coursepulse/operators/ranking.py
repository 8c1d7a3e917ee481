"""Numbering and running sums over sorted rows, without any task that sees them all.

Rows are sorted in ranges, one per task. Each range is worked on alone and then shifted by
what the ranges below it add up to, a table with one row per range and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, order: Sequence[str], name: str, first: int = 0) -> DataFrame:
    """Add `name`, counting the rows up from `first` in the order of the columns `order`."""
    at = F.monotonically_increasing_id()
    ranged = (df.orderBy(*order).select("*", F.shiftright(at, 33).alias("_range"), at.bitwiseAND((1 << 33) - 1).alias("_at"))
              .checkpoint())
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n") + first).alias("_start"))
    return (ranged.join(F.broadcast(starts), "_range")
            .select(*df.columns, (F.col("_start") + F.col("_at")).cast("int").alias(name)))


def running_sums(df: DataFrame, group: Sequence[str], value: str, sums: Sequence[str], descending: bool = False) -> DataFrame:
    """Add `up_to_<column>` for each of `sums`: its total over the group's rows up to this one in the order of `value`.

    `df` has at most one row per group and value, and no NULL in them.
    """
    order = F.desc(value) if descending else F.asc(value)
    ranged = df.orderBy(*group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    below = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*group, "_range").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
              .select(*group, "_range", *[F.coalesce(F.sum(f"_{c}").over(below), F.lit(0)).alias(f"_{c}") for c in sums]))
    within = Window.partitionBy(*group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.join(starts, [*group, "_range"])
            .select(*df.columns, *[(F.sum(c).over(within) + F.col(f"_{c}")).alias(f"up_to_{c}") for c in sums]))
