"""Evaluation operators on small scored tables with known answers."""

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import evaluate as E


@pytest.fixture
def tiny(spark):
    return spark.createDataFrame([("a", 0, 0.1), ("b", 0, 0.4), ("c", 1, 0.4), ("d", 1, 0.8)],
                                 "customer_id string, label int, score double") \
        .withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def test_auc_and_ks_known_case(tiny, spark):
    a = E.roc_auc(tiny).first()
    assert a.auc == pytest.approx(0.875) and a.positives == 2 and a.negatives == 2
    assert E.ks_value(tiny).first().ks == pytest.approx(0.5)


def test_auc_invariant_to_monotone_transform(tiny):
    t = tiny.withColumn("score", F.exp(F.col("score") * 3) + 7)
    assert E.roc_auc(t).first().auc == pytest.approx(0.875)


def test_auc_against_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = [(f"c{i}", rnd.randint(0, 1), round(rnd.random(), 1)) for i in range(400)]
    df = spark.createDataFrame(rows, "customer_id string, label int, score double")
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert E.roc_auc(df).first().auc == pytest.approx(brute)


def test_roc_curve_points(tiny):
    pts = {r.threshold: (r.fpr, r.tpr) for r in E.roc_curve(tiny).collect()}
    assert pts[None] == (0.0, 0.0) and pts[0.8] == (0.0, 0.5) and pts[0.4] == (0.5, 1.0) and pts[0.1] == (1.0, 1.0)


def test_empty_class_gives_null(spark):
    df = spark.createDataFrame([("a", 1, 0.3)], "customer_id string, label int, score double")
    assert E.roc_auc(df).first().auc is None


def test_classification_report(tiny):
    rep = {r["class"]: r for r in E.classification_report(tiny).collect()}
    assert rep["1"].precision == 1.0 and rep["1"].recall == 0.5 and rep["1"].tp == 1 and rep["1"].fn == 1
    assert rep["0"].recall == 1.0 and rep["macro avg"].support == 4 and rep["1"].accuracy == 0.75


def test_decile_ties_share_a_bin(spark):
    rows = [(f"c{i}", i % 2, 0.5 if i < 60 else i / 100) for i in range(100)]
    df = spark.createDataFrame(rows, "customer_id string, label int, score double")
    out = E.decile_table(df).orderBy("decile").collect()
    assert sum(r.rows for r in out) == 100
    assert len([r for r in out if r.min_score <= 0.5 <= r.max_score]) == 1
    assert out[0].max_score == 0.99


def test_precision_at_top_ties_by_key(spark):
    rows = [(f"c{i:02d}", int(i == 1), 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "customer_id string, label int, score double")
    assert E.precision_at_top(df).first().precision_at_top == 0.5  # top 2 by id: c00, c01


def test_stratified_split_exact_and_stable(spark):
    rows = [(f"c{i}", int(i % 7 == 0)) for i in range(1005)]
    df = spark.createDataFrame(rows, "customer_id string, churn_label int")
    a = E.stratified_split(df, "churn_label", "customer_id")
    counts = {(r.churn_label, r.split): r["count"] for r in a.groupBy("churn_label", "split").count().collect()}
    n1 = sum(1 for _, y in rows if y == 1)
    n0 = len(rows) - n1
    assert counts[(1, "test")] == int(0.2 * n1 + 0.5) and counts[(0, "test")] == int(0.2 * n0 + 0.5)
    b = E.stratified_split(df.repartition(5).orderBy(F.rand(1)), "churn_label", "customer_id")
    assert a.select("customer_id", "split").exceptAll(b.select("customer_id", "split")).count() == 0
