"""Contributions add up to the model's score and equal Shapley values worked out subset by subset."""

from itertools import combinations
from math import exp, factorial

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cartwheel.operators import explain as X
from cartwheel.operators import models as M
from cartwheel.plans import explain, models
from cartwheel.session import layer_path
from cartwheel.sources.versions import read_table

NAMES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    rows = spark.range(600).select(F.col("id").cast("string").alias("customer_id"), *[
        F.pmod(F.xxhash64("id", F.lit(i)), F.lit(9)).cast("double").alias(name) for i, name in enumerate(NAMES)])
    rows = rows.withColumn("label", ((F.col("a") * F.col("b") > 20) | (F.col("c") > 6)).cast("double"))
    path = str(tmp_path_factory.mktemp("models") / "small")
    M.fit(M.gbt(NAMES, max_iter=4, max_depth=4), rows).save(path)
    return path, rows


def expected_value(nodes, node, row, known):
    """A tree's mean prediction where only the known features of a row decide the branch."""
    if node.leftChild < 0:
        return node.prediction
    left, right = nodes[node.leftChild], nodes[node.rightChild]
    if node.split.featureIndex in known:
        goes_left = row[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        return expected_value(nodes, left if goes_left else right, row, known)
    return sum(child.rawCount * expected_value(nodes, child, row, known) for child in (left, right)) / node.rawCount


def test_contributions_equal_brute_force(spark, small_model):
    path, rows = small_model
    classifier = PipelineModel.load(path).stages[-1]
    trees = {}
    for r in spark.read.parquet(f"{path}/stages/*_{classifier.uid}/data").select("treeID", "nodeData.*").collect():
        trees.setdefault(r.treeID, {})[r.id] = r

    def value(row, known):
        return sum(2 * w * expected_value(trees[t], trees[t][0], row, known)
                   for t, w in enumerate(classifier.treeWeights))

    few = rows.filter("customer_id < 5")
    found = {(r.customer_id, r.feature): r for r in X.tree_contributions(spark, path, few).collect()}
    n = len(NAMES)
    for r in few.collect():
        row = [r[name] for name in NAMES]
        for j, name in enumerate(NAMES):
            others = [k for k in range(n) if k != j]
            shapley = sum(factorial(size) * factorial(n - size - 1) / factorial(n)
                          * (value(row, {*known, j}) - value(row, set(known)))
                          for size in range(n) for known in combinations(others, size))
            assert found[r.customer_id, name].contribution == pytest.approx(shapley, abs=1e-9)
            assert found[r.customer_id, name].base_value == pytest.approx(value(row, set()), abs=1e-9)


def test_dependence_counts_every_row_once_per_feature(spark, small_model):
    path, rows = small_model
    contributions = X.tree_contributions(spark, path, rows)
    counts = X.contribution_dependence(contributions, by="b", bins=4).groupBy("feature").agg(F.sum("rows").alias("n"))
    assert {r.feature: r.n for r in counts.collect()} == dict.fromkeys(NAMES, 600)
    assert contributions.filter("false").groupBy("feature").count().isEmpty()


def test_jobs_explain_every_shopper(spark, sf001):
    models.ChurnModel(spark, sf001, max_iter=2).save()
    out = explain.tree_contributions(spark, sf001)
    sums = out.groupBy("customer_id").agg(
        F.count("*").alias("n"), (F.sum("contribution") + F.max("base_value")).alias("total"),
        F.max("probability").alias("p")).withColumn("log_odds", F.log(F.col("p") / (1 - F.col("p"))))
    assert sums.count() == models.Inputs(spark, sf001).shoppers.count()
    assert sums.filter((F.col("n") != len(M.CHURN_FEATURES)) | (F.abs(F.col("total") - F.col("log_odds")) > 1e-9)
                       ).isEmpty()
    summary = explain.contribution_summary(spark, sf001).collect()
    assert len(summary) == len(M.CHURN_FEATURES) and sum(r.top_driver for r in summary) == 5
    top = explain.explain_top_risk(spark, sf001).toPandas().sort_values(["customer_id", "position"])
    assert top.customer_id.nunique() == 20 and len(top) == 20 * len(M.CHURN_FEATURES)
    last = top.groupby("customer_id").tail(1)
    assert (abs(1 / (1 + (-last.running_total).map(exp)) - last.probability) < 1e-9).all()
    assert read_table(spark, layer_path(spark, "gold", "churn_contributions")).count() == out.count()
