"""Stratified train/test splits and cross-validation folds.

Membership depends only on a seed and the enrolment key, never on partitioning
or row order. Rows are ordered within their class by a seeded 64-bit hash of
the key. A window over a whole class would put each class into a single task,
so the ordering is split into hash ranges: every range is ranked on its own,
in parallel, and shifted by the sizes of the lower ranges, which come from a
small table of range counts. Because the hash is uniform the ranges are
balanced, and their number grows with the input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import ENROLMENT

ROWS_PER_RANGE = 200_000
MAX_RANGE_BITS = 20


def class_counts(df: DataFrame, label: str = "label") -> dict[float, int]:
    """Rows per class; one small row per class reaches the driver."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def rank_within_class(df: DataFrame, counts: dict, seed: int, label: str = "label",
                      keys: Sequence[str] = ENROLMENT) -> DataFrame:
    """Add `rank`, 0-based, ordering each class by a seeded hash of `keys` (ties by key)."""
    n = sum(counts.values())
    bits = 0 if n <= ROWS_PER_RANGE else min(MAX_RANGE_BITS, math.ceil(math.log2(n / ROWS_PER_RANGE)))
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    hashed = df.withColumn("_h", h).withColumn(
        "_range", F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("long"))
    # At most (classes x 2^bits) rows: the offsets table is broadcast to the ranking tasks.
    sizes = hashed.groupBy(label, "_range").agg(F.count(F.lit(1)).alias("_size"))
    below = Window.partitionBy(label).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(label, "_range",
                           F.coalesce(F.sum("_size").over(below), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(label, "_range").orderBy("_h", *keys)
    return (hashed.join(F.broadcast(offsets), [label, "_range"])
            .withColumn("rank", F.col("_offset") + F.row_number().over(within) - 1)
            .drop("_h", "_range", "_offset"))


def split_quotas(counts: dict, test_share: float) -> dict:
    """Test rows per class: ceil(share * n) in all, shared by largest remainder, ties to the lower label."""
    n = sum(counts.values())
    n_test = math.ceil(Fraction(str(test_share)) * n)
    base = {c: (k * n_test) // n for c, k in counts.items()}
    left = n_test - sum(base.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * n_test) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def _by_class(label: str, values: dict, otherwise) -> F.Column:
    expr = None
    for c, v in values.items():
        expr = F.when(F.col(label) == c, v) if expr is None else expr.when(F.col(label) == c, v)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def stratified_split(df: DataFrame, test_share: float = 0.2, seed: int = 42,
                     label: str = "label") -> DataFrame:
    """Add boolean `is_test`: exactly ceil(share * n) test rows, each class keeping its share."""
    counts = class_counts(df, label)
    quotas = split_quotas(counts, test_share)
    ranked = rank_within_class(df, counts, seed, label)
    return ranked.withColumn("is_test", F.col("rank") < _by_class(label, quotas, 0)).drop("rank")


def fold_sizes(counts: dict, k: int) -> dict:
    """Rows of each class per fold, as unshuffled stratified folding assigns them.

    Labels are listed in ascending order; fold i takes, of class c, the
    positions p with p mod k = i among the positions class c occupies.
    """
    sizes, start = {}, 0
    for c in sorted(counts):
        n_c = counts[c]
        sizes[c] = [_count_mod(start, start + n_c, k, i) for i in range(k)]
        start += n_c
    return sizes


def _count_mod(lo: int, hi: int, k: int, i: int) -> int:
    """Number of integers p in [lo, hi) with p mod k == i."""
    def upto(x):  # p in [0, x)
        return (x - i + k - 1) // k if x > i else 0
    return upto(hi) - upto(lo)


def stratified_folds(df: DataFrame, k: int = 4, seed: int = 0, label: str = "label") -> DataFrame:
    """Add `fold` (0..k-1): each class is cut into k contiguous blocks of its hash order."""
    counts = class_counts(df, label)
    sizes = fold_sizes(counts, k)
    ranked = rank_within_class(df, counts, seed, label)
    fold = None
    for c, per_fold in sizes.items():
        bounds, acc = [], 0
        for s in per_fold:
            acc += s
            bounds.append(acc)
        expr = None
        for i, b in enumerate(bounds[:-1]):
            expr = F.when(F.col("rank") < b, i) if expr is None else expr.when(F.col("rank") < b, i)
        expr = expr.otherwise(k - 1) if expr is not None else F.lit(0)
        fold = (F.when(F.col(label) == c, expr) if fold is None
                else fold.when(F.col(label) == c, expr))
    return ranked.withColumn("fold", fold.cast("int")).drop("rank")
