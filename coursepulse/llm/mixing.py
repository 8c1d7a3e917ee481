"""Mixing sources to target weights by fitting each source's word budget with whole documents.

A source's budget is met by whole passes over its documents and one partial
pass. For the latter, documents are counted by exact length. Every length gives
the same share, and a bounded knapsack over the lengths fits what rounding left of
the budget. Which documents of a length are taken follows a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from coursepulse.llm.common import checkpointed, word_count

#: Words that the knapsack fits exactly; more are first brought down to this where items are small enough.
EXACT_WORDS = 1 << 16
#: Parts by hash into which the documents of one source and length are divided.
PARTS = 1024


def source_targets(sources: DataFrame, weights: Sequence[float], passes: int) -> DataFrame:
    """Add `target` to one row per source (source, source_size).

    Weights go to the sources in code-point order, null last, and repeat. The
    targets share out the total size; none exceeds `passes` times its source's
    size, and what is above goes to the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    every = Window.orderBy("fills_at", F.asc_nulls_last("source"))
    before = every.rowsBetween(Window.unboundedPreceding, -1)
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * passes)
            .withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("level", left / weight_left)
            # sources that fill up come first; the level of the first other one holds for all that follow
            .withColumn("level", F.first(F.when(F.col("level") < F.col("fills_at"), F.col("level")), True).over(whole))
            .withColumn("target", F.coalesce(F.least(F.col("most"), F.col("level") * F.col("weight")), F.col("most"))
                        .cast("double"))
            .drop("weight", "most", "fills_at", "level"))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many of the `counts` items of each size to take for a total nearest to `budget`."""
    total = int(sizes @ counts)
    if budget <= 0 or total == 0:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    taken = np.minimum((counts * (budget / total)).astype("int64"), counts)
    taken[sizes == 0] = counts[sizes == 0]
    order = np.random.default_rng(seed).permutation(np.flatnonzero(sizes > 0))
    left = budget - int(sizes @ taken)
    # fill up with what fits; at first some room stays, so that the knapsack has a choice
    for room in (EXACT_WORDS // 2, 0):
        while left > EXACT_WORDS:
            free = np.where((sizes > 0) & (sizes <= left - room), counts - taken, 0)
            words = int(sizes @ free)
            if words == 0:
                break
            more = np.minimum((free * min(1.0, (left - room) / words)).astype("int64"), free)
            taken += more
            left -= int(sizes @ more)
            for i in order[free[order] > more[order]]:
                if sizes[i] <= left - room:
                    taken[i] += 1
                    left -= int(sizes[i])
    if left > EXACT_WORDS:  # every free item is larger than what is left: one of them may take the place of others
        free = np.flatnonzero(taken < counts)
        one = free[np.argmin(sizes[free])]
        other = taken - fit_budget(sizes, np.where(sizes > 0, taken, 0), int(sizes[one]) - left, seed)
        other[one] += 1
        if abs(budget - int(sizes @ other)) < left:
            return other
        return taken
    # bounded knapsack: `by` holds the first lot that reached each sum
    width = 2 * left + 1
    goal = left
    by = np.full(width, -1, "int32")
    by[0] = 0
    lots = [(0, 0)]
    for i in order:
        free, lot = int(counts[i] - taken[i]), 1
        while free > 0 and sizes[i] * min(lot, free) < width and by[goal] < 0:
            many = min(lot, free)
            step = int(sizes[i]) * many
            lots.append((int(i), many))
            new = np.flatnonzero((by[:-step] >= 0) & (by[step:] < 0)) + step
            by[new] = len(lots) - 1
            free, lot = free - many, lot * 2
        if by[goal] >= 0:
            break
    reached = np.flatnonzero(by >= 0)
    at = int(reached[np.argmin(np.abs(reached - goal))])
    while at:
        i, many = lots[by[at]]
        taken[i] += many
        at -= int(sizes[i]) * many
    return taken


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), passes: int = 3, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        keep: Sequence[str] = ()) -> DataFrame:
    """For every row: doc_id, size in words, source_size, target, copies and taken (words).

    `copies` says how often the mix takes the document, at most `passes` times.
    `keep` names columns of `docs` to carry along in a struct `row`. Null texts have
    size 0, null sources are one source, and texts without words are taken with
    every pass. Equal rows may be told apart at random; so the result as a table is
    the same in every run. No rows give no rows.
    """
    columns = [F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")]
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))

    def keyed(df: DataFrame) -> DataFrame:
        return (df.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
                .withColumn("order", order).withColumn("part", F.pmod("order", F.lit(PARTS)).cast("int")))

    parts = checkpointed(keyed(docs.select(*columns)).groupBy("key", "source", "size", "part").agg(F.count("*").alias("n")))
    lengths = parts.groupBy("key", "source", "size").agg(F.sum("n").alias("n"))
    sources = source_targets(lengths.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, passes)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("size", ignore_index=True)
        size, target = int(pdf["source_size"].iloc[0]), float(pdf["target"].iloc[0])
        whole = min(passes, int(target // size)) if size else 1
        budget = round(target) - whole * size if whole < passes else 0
        extra = fit_budget(pdf["size"].to_numpy(), pdf["n"].to_numpy(), budget, seed)
        return pdf.drop(columns="n").assign(whole=whole, extra=extra)

    # one row per length of a source: a source of n words has at most sqrt(2 n) lengths
    fitted = (lengths.select("key", "size", "n").join(sources.drop("source"), "key").groupBy("key")
              .applyInPandas(fit, "key string, size long, source_size long, target double, whole int, extra long"))
    earlier = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(fitted, ["key", "size"])
              .select("key", "size", "part", "source_size", "target", "whole", (F.col("extra") - F.col("before")).alias("quota")))
    rows = keyed(docs.select(*columns, *([F.struct(*keep).alias("row")] if keep else [])))
    rank = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("order", "doc_id"))
    copies = F.col("whole") + (F.col("rank") <= F.col("quota")).cast("int")
    return (rows.withColumn("rank", rank).join(quotas, ["key", "size", "part"])
            .select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken"), *(["row"] if keep else [])))
