"""Metrics on a small hand-worked scored table, and splits on the labelled cohort."""

import pytest
from pyspark.sql import functions as F

from coursepulse.operators import metrics, splits
from coursepulse.plans import queries as q

# label, prediction, prob_class_0..2 (invented for the test)
SCORED = [
    (0, 0, 0.6, 0.3, 0.1),
    (0, 1, 0.3, 0.4, 0.3),
    (1, 1, 0.2, 0.7, 0.1),
    (1, 0, 0.5, 0.4, 0.1),
    (2, 2, 0.3, 0.2, 0.5),
    (2, 1, 0.1, 0.5, 0.4),
]
EXPECTED_AUC = {  # (target, versus) -> AUC
    (0, 1): 0.75, (0, 2): 0.875, (1, 0): 0.875, (1, 2): 0.75, (2, 0): 1.0, (2, 1): 1.0,
}


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame(SCORED, "label int, prediction int, prob_class_0 double, "
                                       "prob_class_1 double, prob_class_2 double")
    return df.withColumn("model", F.lit("m"))


def test_classification_metrics(scored):
    r = metrics.classification_metrics(scored).collect()[0]
    assert r["accuracy"] == pytest.approx(0.5)
    assert r["precision"] == pytest.approx(1 / 3)
    assert r["recall"] == pytest.approx(0.5)
    assert r["f1"] == pytest.approx(0.4)


def test_precision_recall_empty_denominator_is_zero(scored):
    r = metrics.class_precision_recall(scored.where("prediction <> 1 and label <> 1")).collect()[0]
    assert (r["precision_class_1"], r["recall_class_1"]) == (0.0, 0.0)


def test_pairwise_auc_and_mean(scored):
    rows = metrics.pairwise_auc(scored).collect()
    got = {(r["target_class"], r["versus_class"]): r["AUC"] for r in rows}
    assert got == pytest.approx(EXPECTED_AUC)
    mean = metrics.mean_pairwise_auc(metrics.pairwise_auc(scored)).collect()[0]["mean_auc"]
    assert mean == pytest.approx(0.875)


def test_auc_null_when_class_absent(scored):
    rows = metrics.pairwise_auc(scored.where("label <> 2")).collect()
    got = {(r["target_class"], r["versus_class"]): r["AUC"] for r in rows}
    assert len(got) == 6 and got[(2, 0)] is None and got[(0, 1)] == pytest.approx(0.75)
    assert metrics.mean_pairwise_auc(metrics.pairwise_auc(scored.where("label <> 2"))).collect()[0][1] is None


def test_approx_auc_within_bound(scored):
    exact = {(r[1], r[2]): r[3] for r in metrics.pairwise_auc(scored).collect()}
    approx = {(r[1], r[2]): r[3] for r in metrics.approx_pairwise_auc(scored, bins=4).collect()}
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.005


def test_confusion_matrix_has_every_cell(scored):
    rows = metrics.confusion_matrix(scored).collect()
    assert len(rows) == 9 and sum(r["n"] for r in rows) == 6
    assert sum(r["n"] for r in rows if r["label"] == r["prediction"]) == 3


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    return q.encoded_labels(spark, str(data_dir / "sf0.01")).where("label is not null").cache()


def test_stratified_split_sizes_and_determinism(labelled):
    counts = splits.class_counts(labelled)
    n = sum(counts.values())
    a = splits.stratified_split(labelled)
    test = {r["label"]: r["n"] for r in a.where("is_test").groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert sum(test.values()) == -(-n // 5)
    for c, k in counts.items():
        assert test.get(c, 0) in (k * sum(test.values()) // n, k * sum(test.values()) // n + 1)
    b = splits.stratified_split(labelled.repartition(7))
    assert sorted(a.collect()) == sorted(b.collect())
    c = splits.stratified_split(labelled, seed=7)
    assert sorted(a.collect()) != sorted(c.collect())


def test_stratified_folds_sizes(labelled):
    counts = splits.class_counts(labelled)
    folds = splits.stratified_folds(labelled)
    got = {(r["label"], r["fold"]): r["n"] for r in
           folds.groupBy("label", "fold").agg(F.count("*").alias("n")).collect()}
    for c, sizes in splits.fold_sizes(counts, 4).items():
        for i, s in enumerate(sizes):
            assert got.get((c, i), 0) == s
    totals = [sum(v for (c, f), v in got.items() if f == i) for i in range(4)]
    assert max(totals) - min(totals) <= 1
    again = splits.stratified_folds(labelled.repartition(5))
    assert sorted(folds.collect()) == sorted(again.collect())


def test_hash_ranges_give_same_ranks(labelled, monkeypatch):
    one = splits.stratified_split(labelled)
    monkeypatch.setattr(splits, "ROWS_PER_RANGE", 10)
    many = splits.stratified_split(labelled)
    assert sorted(one.collect()) == sorted(many.collect())


def test_auc_same_with_many_score_ranges(spark, labelled):
    # Scores with many ties and a skewed distribution, made up from the keys.
    scored = labelled.select(
        F.lit("m").alias("model"), F.col("label").cast("int").alias("label"),
        F.lit(0).alias("prediction"),
        *[F.pow(F.pmod(F.xxhash64("id_student", F.lit(c)), F.lit(50)) / 50.0, 3).alias(f"prob_class_{c}")
          for c in range(3)])
    one = sorted(tuple(r) for r in metrics.pairwise_auc(scored).collect())
    many = sorted(tuple(r) for r in metrics.pairwise_auc(scored, distinct_per_range=3).collect())
    assert [r[:3] for r in one] == [r[:3] for r in many]
    assert [r[3] for r in one] == pytest.approx([r[3] for r in many])
    brute = {}
    rows = scored.collect()
    for a in range(3):
        for b in range(3):
            if a == b:
                continue
            pos = [r[f"prob_class_{b}"] for r in rows if r["label"] == b]
            neg = [r[f"prob_class_{b}"] for r in rows if r["label"] == a]
            wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
            brute[(b, a)] = wins / (len(pos) * len(neg))
    for r in many:
        assert r[3] == pytest.approx(brute[(r[1], r[2])])
