"""A text quality score from a sparse ensemble of rules.

Shallow trees over text statistics are grown on labelled documents. The path to
every tree node is a rule, a conjunction of comparisons. A logistic regression with
an L1 penalty weighs the rules and leaves out most. The rest becomes one Spark
column expression, so scoring runs no model code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from coursepulse.llm.common import checkpointed, word_count

#: Labelled documents that the rules are learnt from, at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
TREES = 24
DEPTH = 3
PENALTY = 0.002


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    n, words = F.length(text), word_count(text)

    def share(kept: str) -> Column:
        return F.coalesce(F.try_divide(F.length(F.regexp_replace(text, f"[^{kept}]+", "")), n), F.lit(0.0))

    lines = F.split(text, "\n")
    return {
        "words": words.cast("double"),
        "letters_per_word": F.coalesce(F.try_divide(n, words), F.lit(0.0)),
        "capitals": share("\\p{Lu}"),
        "digits": share("0-9"),
        "stops": share(".?"),
        "commas": share(",;:"),
        "bars": share("|"),
        "symbols": share("!#$%&*+/<=>@\\\\^_`{}~\\[\\]"),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
    }


#: Names of the statistics.
NAMES = ("words", "letters_per_word", "capitals", "digits", "stops", "commas", "bars", "symbols", "distinct_lines")

#: A rule: comparisons (statistic, above, threshold) that must all hold.
Rule = tuple[tuple[str, bool, float], ...]


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """The distinct rules of all tree nodes in the printed form of a Spark tree ensemble."""
    found: dict[Rule, None] = {}
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent = len(m[1])
            path = [p for p in path if p[0] < indent]
            path.append((indent, (names[int(m[2])], m[3] == ">", float(m[4]))))
            found[tuple(sorted({p[1] for p in path}))] = None
        elif "Tree " in line:
            path = []
    return list(found)


@dataclass(frozen=True)
class QualityRules:
    """Weighted rules and an intercept, on the logit scale."""

    weights: dict[Rule, float]
    intercept: float

    def score(self, statistics: dict[str, Column]) -> Column:
        """Probability of good quality from columns that hold the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(_holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, statistics: dict[str, Column]) -> Column:
    out = F.lit(True)
    for name, above, threshold in rule:
        out = out & (statistics[name] > threshold if above else statistics[name] <= threshold)
    return out


def learn_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_rows: int = TRAINING_ROWS, seed: int = 0) -> QualityRules:
    """Learn from the texts of at most `max_rows` rows of `labels`; null labels and ids are left out.

    Without labelled texts, every text scores 0.5; with a single label, its share of 0 or 1.
    """
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_rows))
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    rows = checkpointed(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
                        .join(F.broadcast(chosen), "doc_id")
                        .select("label", "doc_id", *(c.alias(n) for n, c in statistics.items()))
                        .repartition(4, "doc_id").sortWithinPartitions("doc_id"))
    mean = rows.agg(F.avg("label")).first()[0]
    if mean is None or mean in (0.0, 1.0):
        return QualityRules({}, 0.0 if mean is None else 30.0 * (2 * mean - 1))
    vectors = rows.select("label", array_to_vector(F.array(*names)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="onethird",
                                    subsamplingRate=0.7).fit(vectors)
    rules = tree_rules(forest.toDebugString, names)
    flags = F.array(*(_holds(r, {n: F.col(n) for n in names}).cast("double") for r in rules))
    table = checkpointed(rows.select("label", array_to_vector(flags).alias("features")))
    fit = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=50).fit(table)
    return QualityRules({r: float(w) for r, w in zip(rules, fit.coefficients) if w}, float(fit.intercept))


def quality_scores(docs: DataFrame, rules: QualityRules, text_col: str = "text") -> DataFrame:
    """`docs` with a column `score` from 0 to 1, which replaces one of that name. Null texts score as empty ones."""
    statistics = F.struct(*(c.alias(n) for n, c in text_statistics(F.col(text_col)).items()))
    # the function's argument is computed once, however many rules read it and wherever the optimizer puts the score
    return docs.withColumn("score", F.transform(F.array(statistics), lambda s: rules.score({n: s[n] for n in NAMES}))[0])
