"""Why a boosted-tree model scores a row as it does: additive contributions of every feature.

Contributions are the Shapley values of each tree's path-dependent expectation (Lundberg, Erion and Lee,
"Consistent Individualized Feature Attribution for Tree Ensembles", 2018): a feature outside the known set sends a
row down both branches, weighted by the training rows that took each.  On one leaf this expectation is a product of
one factor per feature, so its Shapley value is the integral of a polynomial (Owen, "Multilinear Extensions of
Games", 1972), which Gauss-Legendre quadrature gives exactly.  A factor takes only two values, so each leaf has a
small table of contributions that rows look up by the set of its conditions that they meet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A leaf's table has a row for every subset of the features on its path.
MOST_FEATURES_ON_A_PATH = 14


@dataclass
class Leaf:
    """The features on the way to a leaf, the interval (low, high] that each must lie in, and its contributions."""

    features: np.ndarray
    low: np.ndarray
    high: np.ndarray
    table: np.ndarray


def leaf_contributions(value: float, shares: np.ndarray) -> np.ndarray:
    """Contributions to a leaf's value: one row per set of met conditions (as a binary number), one column a feature.

    ``shares`` holds, per feature, the share of training rows that its splits let through.
    """
    d = len(shares)
    if d > MOST_FEATURES_ON_A_PATH:
        raise ValueError(f"a path of the model tests {d} features; at most {MOST_FEATURES_ON_A_PATH} can be explained")
    met = (np.arange(2 ** d)[:, None] >> np.arange(d) & 1).astype(float)
    nodes, weights = np.polynomial.legendre.leggauss(d // 2 + 1)
    t = (nodes + 1) / 2
    factors = shares[:, None] * (1 - t) + met[:, :, None] * t
    out = np.empty((2 ** d, d))
    for j in range(d):
        others = np.delete(factors, j, axis=1).prod(axis=1)
        out[:, j] = value * (met[:, j] - shares[j]) * (others @ weights) / 2
    return out


def read_leaves(spark: SparkSession, model_path: str) -> tuple[list[Leaf], float]:
    """The leaves of a saved boosted-tree pipeline and its base value, both in log-odds.

    The nodes come to the driver: their number is bounded by the model's rounds and depth.
    """
    classifier = PipelineModel.load(model_path).stages[-1]
    stored = spark.read.parquet(f"{model_path}/stages/*_{classifier.uid}/data")
    trees: dict[int, dict] = {}
    for row in stored.select("treeID", "nodeData.*").collect():
        trees.setdefault(row.treeID, {})[row.id] = row
    leaves, base = [], 0.0
    for tree, weight in enumerate(classifier.treeWeights):
        nodes = trees[tree]
        pending = [(nodes[0], {})]
        while pending:
            node, path = pending.pop()
            if node.leftChild < 0:
                # The probability is 1 / (1 + exp(-2 * margin)), so log-odds are twice the margin.
                value = 2 * weight * node.prediction
                shares = np.array([share for _, _, share in path.values()])
                base += value * shares.prod()
                if path:
                    leaves.append(Leaf(np.array(list(path)), np.array([low for low, _, _ in path.values()]),
                                       np.array([high for _, high, _ in path.values()]),
                                       leaf_contributions(value, shares)))
                continue
            if node.split.numCategories != -1:
                raise ValueError("only splits of numeric features can be explained")
            feature, cut = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
            low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, bounds in ((nodes[node.leftChild], (low, min(high, cut))),
                                  (nodes[node.rightChild], (max(low, cut), high))):
                pending.append((child, {**path, feature: (*bounds, share * child.rawCount / node.rawCount)}))
    return leaves, base


def contributions_of(leaves: list[Leaf], rows: np.ndarray) -> np.ndarray:
    """Summed contributions of all leaves for a matrix of rows by features."""
    columns = np.ascontiguousarray(rows.T)
    total = np.zeros_like(columns)
    for leaf in leaves:
        met = np.zeros(columns.shape[1], dtype=np.int64)
        for bit, (feature, low, high) in enumerate(zip(leaf.features, leaf.low, leaf.high)):
            x = columns[feature]
            met |= ((x > low) & (x <= high)).astype(np.int64) << bit
        for place, feature in enumerate(leaf.features):
            total[feature] += leaf.table[met, place]
    return total.T


def tree_contributions(spark: SparkSession, model_path: str, df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Contribution of every feature to every row's log-odds, one row per key and feature.

    ``base_value`` plus a key's contributions is the log-odds of its ``probability``.  The features must be
    finite numbers.  The leaves are broadcast; their size depends on the model alone.
    """
    model = PipelineModel.load(model_path)
    names = model.stages[0].getInputCols()
    leaves, base = read_leaves(spark, model_path)
    shared = spark.sparkContext.broadcast(leaves)

    @F.pandas_udf("array<double>")
    def explain(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=object)
        return pd.Series(list(contributions_of(shared.value, np.stack(features.to_list()))))

    scored = model.transform(df.select(key, *names)).select(
        key, vector_to_array("probability")[1].alias("probability"), vector_to_array("features").alias("value"))
    arrays = scored.withColumn("contribution", explain("value")).withColumn(
        "feature", F.array(*[F.lit(name) for name in names]))
    return arrays.select(key, "probability", F.lit(base).alias("base_value"),
                         F.inline(F.arrays_zip("feature", "value", "contribution")))


def contribution_summary(contributions: DataFrame, drivers: int = 5) -> DataFrame:
    """Mean absolute and mean signed contribution per feature, ranked; the first ``drivers`` are marked."""
    means = contributions.groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
                                                 F.avg("contribution").alias("mean_contribution"))
    rank = F.row_number().over(Window.orderBy(F.desc("mean_abs_contribution"), "feature"))  # one row a feature
    return means.withColumn("rank", rank).withColumn("top_driver", F.col("rank") <= drivers)


def explain_top_risk(contributions: DataFrame, n: int = 20, key: str = "customer_id") -> DataFrame:
    """The ``n`` keys of highest probability (ties by key): their contributions, largest first, with a running total.

    ``running_total`` starts from the base value and ends at the log-odds of the probability.
    """
    riskiest = (contributions.select(key, "probability").distinct()
                .orderBy(F.desc("probability"), key).limit(n).select(key))
    order = Window.partitionBy(key).orderBy(F.desc(F.abs("contribution")), "feature")
    return (contributions.join(F.broadcast(riskiest), key)
            .withColumn("position", F.row_number().over(order))
            .withColumn("running_total", F.col("base_value") + F.sum("contribution").over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))


def value_bins(contributions: DataFrame, bins: int = 10) -> DataFrame:
    """Each contribution with the bin of its feature's value, from 1 up; equal values share a bin."""
    inner = [i / bins for i in range(1, bins)]
    edges = contributions.groupBy("feature").agg(
        F.array_distinct(F.percentile_approx("value", inner, 10_000)).alias("_edges"))
    return (contributions.join(F.broadcast(edges), "feature")
            .withColumn("value_bin", 1 + F.size(F.filter("_edges", lambda edge: edge < F.col("value"))))
            .drop("_edges"))


def contribution_dependence(contributions: DataFrame, by: str, bins: int = 10, by_bins: int = 3,
                            key: str = "customer_id") -> DataFrame:
    """Mean contribution per feature and bin of its value, split by the bin of a second feature, ``by``."""
    second = value_bins(contributions.filter(F.col("feature") == by), by_bins).select(
        key, F.col("value_bin").alias("by_bin"))
    return (value_bins(contributions, bins).join(second, key)
            .groupBy("feature", "value_bin", F.lit(by).alias("by_feature"), "by_bin")
            .agg(F.count("*").alias("rows"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
                 F.avg("contribution").alias("mean_contribution")))
