"""Classification metrics over tables of labels, predictions and class probabilities.

All metrics are aggregates, grouped by any columns the caller names (a model,
a fold, a cutoff), so they run as one distributed job and only metric rows
reach the driver. Input columns: label, prediction and prob_class_<c>.

Pairwise ROC AUC, for versus class a and target class b, is computed over rows
labelled a or b, with label b positive and prob_class_b as the score (not
renormalised within the pair). It equals the Mann-Whitney statistic: the share
of positive-negative pairs in which the positive scores higher, ties counting
half. The exact form needs, for each distinct score, the number of negatives
below it. Scores are first reduced to one row per distinct value; these are
cut into score ranges at approximate quantiles of the distinct values, so every
range holds about the same number of them whatever the score distribution;
negatives below a range come from a small table of range totals, and negatives
below within a range from a window that only spans that range, so no window
covers a whole class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.columns import CLASSES, WITHDRAWN

SCORE_RANGES = 4096
DISTINCT_PER_RANGE = 100_000
MAX_RANGES = 65_536


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _counts(positive: int):
    is_pred = F.col("prediction") == positive
    is_true = F.col("label") == positive
    tp = F.count_if(is_pred & is_true)
    fp = F.count_if(is_pred & ~is_true)
    fn = F.count_if(~is_pred & is_true)
    return tp, fp, fn


def class_precision_recall(scored: DataFrame, group: Sequence[str] = ("model",),
                           positive: int = WITHDRAWN) -> DataFrame:
    """Precision and recall of one class per group; 0 for an empty denominator."""
    tp, fp, fn = _counts(positive)
    return (scored.groupBy(*group).agg(tp.alias("tp"), fp.alias("fp"), fn.alias("fn"))
            .select(*group,
                    _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias(f"precision_class_{positive}"),
                    _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias(f"recall_class_{positive}")))


def classification_metrics(scored: DataFrame, group: Sequence[str] = ("model",),
                           positive: int = WITHDRAWN) -> DataFrame:
    """Accuracy, and precision, recall and F1 of one class, per group."""
    tp, fp, fn = _counts(positive)
    agg = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("right"),
        tp.alias("tp"), fp.alias("fp"), fn.alias("fn"))
    tp_, fp_, fn_ = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select(*group,
                      _ratio(F.col("right"), F.col("n")).alias("accuracy"),
                      _ratio(tp_, tp_ + fp_).alias("precision"),
                      _ratio(tp_, tp_ + fn_).alias("recall"),
                      _ratio(2 * tp_, 2 * tp_ + fp_ + fn_).alias("f1"))


def confusion_matrix(scored: DataFrame, group: Sequence[str] = ("model",),
                     classes: Sequence[int] = CLASSES) -> DataFrame:
    """Rows per (label, prediction) cell, every cell present, empty ones as 0."""
    cells = [(a, b) for a in classes for b in classes]
    agg = scored.groupBy(*group).agg(*[
        F.count_if((F.col("label") == a) & (F.col("prediction") == b)).alias(f"_n{a}_{b}")
        for a, b in cells])
    structs = [F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"),
                        F.col(f"_n{a}_{b}").alias("n")) for a, b in cells]
    return agg.select(*group, F.inline(F.array(*structs)))


def _pairs(classes: Sequence[int]):
    """Ordered pairs (versus a, target b) of distinct classes, in the standard order."""
    return [(a, b) for a in classes for b in classes if a != b]


def pair_scores(scored: DataFrame, group: Sequence[str], classes: Sequence[int] = CLASSES,
                pairs=None) -> DataFrame:
    """One row per scored row and pair it belongs to: group, versus_class, target_class, score, is_pos."""
    pairs = pairs or _pairs(classes)
    items = [F.when(F.col("label").isin(a, b),
                    F.struct(F.lit(a).alias("versus_class"), F.lit(b).alias("target_class"),
                             F.col(f"prob_class_{b}").cast("double").alias("score"),
                             (F.col("label") == b).alias("is_pos")))
             for a, b in pairs]
    return scored.select(*group, F.inline(F.filter(F.array(*items), lambda x: x.isNotNull())))


def _score_range(ranges: int) -> Column:
    return F.least(F.greatest(F.floor(F.col("score") * ranges), F.lit(0)),
                   F.lit(ranges - 1)).cast("int")


def _all_pairs(scored: DataFrame, group: Sequence[str], pairs) -> DataFrame:
    """Every group and pair, so that pairs without rows still report a NULL AUC."""
    pair_list = F.array(*[F.struct(F.lit(a).alias("versus_class"), F.lit(b).alias("target_class"))
                          for a, b in pairs])
    return scored.select(*group).distinct().select(*group, F.inline(pair_list))


def _with_quantile_ranges(distinct: DataFrame, per_range: int) -> DataFrame:
    """Add `_range`: ranges of `score` cut at approximate quantiles of the distinct scores."""
    n = distinct.count()
    ranges = min(MAX_RANGES, max(1, -(-n // per_range)))
    if ranges == 1:
        return distinct.withColumn("_range", F.lit(0.0))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(distinct.approxQuantile("score", probs, 1.0 / (4 * ranges))))
    splits = [float("-inf"), *[c for c in cuts if c == c], float("inf")]
    return Bucketizer(splits=splits, inputCol="score", outputCol="_range",
                      handleInvalid="keep").transform(distinct)


def pairwise_auc(scored: DataFrame, group: Sequence[str] = ("model",),
                 classes: Sequence[int] = CLASSES, pairs=None,
                 distinct_per_range: int = DISTINCT_PER_RANGE) -> DataFrame:
    """Exact ROC AUC per group and ordered class pair; NULL when a class of the pair is absent."""
    group = list(group)
    pairs = pairs or _pairs(classes)
    keys = [*group, "versus_class", "target_class"]
    distinct = (pair_scores(scored, group, classes, pairs)
                .groupBy(*keys, "score")
                .agg(F.count_if("is_pos").alias("pos"), F.count_if(~F.col("is_pos")).alias("neg")))
    # Materialised once: its size and quantiles are read before the ranking uses it.
    distinct = _with_quantile_ranges(distinct.checkpoint(eager=True), distinct_per_range)
    totals = distinct.groupBy(*keys, "_range").agg(F.sum("neg").alias("_range_neg"))
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range",
                            F.coalesce(F.sum("_range_neg").over(lower), F.lit(0)).alias("_neg_below"))
    within = Window.partitionBy(*keys, "_range").orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = distinct.join(offsets, [*keys, "_range"]).withColumn(
        "_below", F.col("_neg_below") + F.coalesce(F.sum("neg").over(within), F.lit(0)))
    wins = ranked.groupBy(*keys).agg(
        F.sum(F.col("pos").cast("double") * (F.col("_below") + F.col("neg") / 2.0)).alias("_wins"),
        F.sum("pos").cast("double").alias("_p"), F.sum("neg").cast("double").alias("_n"))
    auc = wins.select(*keys, F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                                    F.col("_wins") / (F.col("_p") * F.col("_n"))).alias("AUC"))
    return (_all_pairs(scored, group, pairs).join(auc, keys, "left")
            .select(*group, F.col("target_class").cast("int"), F.col("versus_class").cast("int"), "AUC"))


def approx_pairwise_auc(scored: DataFrame, group: Sequence[str] = ("model",),
                        classes: Sequence[int] = CLASSES, bins: int = SCORE_RANGES,
                        max_error: float = 0.005) -> DataFrame:
    """ROC AUC from binned scores, guaranteed within `max_error` of the exact value.

    Pairs inside one bin are counted as ties, so the error is at most the tie
    mass sum(pos_bin * neg_bin) / (2 P N), which is computed alongside. Groups
    whose bound exceeds `max_error` (scores crowded into a few bins) are
    recomputed exactly; the usual case is a single aggregation with no window
    over the data.
    """
    group = list(group)
    pairs = _pairs(classes)
    keys = [*group, "versus_class", "target_class"]
    binned = (pair_scores(scored, group, classes, pairs).withColumn("_range", _score_range(bins))
              .groupBy(*keys, "_range")
              .agg(F.count_if("is_pos").alias("pos"), F.count_if(~F.col("is_pos")).alias("neg")))
    # At most groups x pairs x bins rows: small, and ordered within each pair.
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    est = (binned.withColumn("_below", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
           .groupBy(*keys).agg(
               F.sum(F.col("pos").cast("double") * (F.col("_below") + F.col("neg") / 2.0)).alias("_wins"),
               F.sum(F.col("pos").cast("double") * F.col("neg")).alias("_ties"),
               F.sum("pos").cast("double").alias("_p"), F.sum("neg").cast("double").alias("_n")))
    valid = (F.col("_p") > 0) & (F.col("_n") > 0)
    est = est.select(*keys,
                     F.when(valid, F.col("_wins") / (F.col("_p") * F.col("_n"))).alias("AUC"),
                     F.when(valid, F.col("_ties") / (2.0 * F.col("_p") * F.col("_n"))).alias("_bound"))
    est = est.checkpoint(eager=True)
    loose = [tuple(r) for r in est.where(F.col("_bound") > max_error).select(*keys).collect()]
    result = _all_pairs(scored, group, pairs).join(est.drop("_bound"), keys, "left")
    if loose:
        loose_groups = sorted({r[:len(group)] for r in loose})
        cond = None
        for g in loose_groups:
            c = None
            for col, v in zip(group, g):
                c = (F.col(col) == v) if c is None else c & (F.col(col) == v)
            cond = c if cond is None else cond | c
        exact = pairwise_auc(scored.where(cond), group, classes, pairs)
        loose_df = scored.sparkSession.createDataFrame(
            loose, [*group, "versus_class", "target_class"]).select(
                *group, F.col("versus_class").cast("int"), F.col("target_class").cast("int"))
        exact = exact.join(loose_df, keys, "left_semi")
        result = result.join(loose_df, keys, "left_anti").unionByName(
            exact.select(*keys, "AUC"))
    return result.select(*group, F.col("target_class").cast("int"),
                         F.col("versus_class").cast("int"), "AUC")


def mean_pairwise_auc(auc: DataFrame, group: Sequence[str] = ("model",)) -> DataFrame:
    """Plain mean of each group's pairwise AUCs; NULL if any of them is NULL."""
    return auc.groupBy(*group).agg(
        F.when(F.count("AUC") == F.count(F.lit(1)), F.avg("AUC")).alias("mean_auc"))
