"""Classification models on the shopper feature table (Spark MLlib pipelines).

Models are ``Pipeline(VectorAssembler, classifier)``; the feature list lives in
the saved pipeline, so scoring can never drift from training.  The columns that a
model learns from are dealt over few partitions and persisted around its fit.  Probabilities are read with
``vector_to_array`` (JVM side, no Python UDF).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.storage import deal_for_training, materialize


def _act(n: int) -> list[str]:
    return [f"event_count_{n}d", f"session_count_{n}d", f"engagement_score_{n}d"]


BROWSE = ["page_views_30d", "product_views_30d", "add_to_cart_30d"]
MONEY = ["monetary_total", "monetary_avg"]
LIFE = ["customer_lifetime_days", "purchase_frequency_per_day"]
RATES = ["total_campaigns_exposed", "response_rate", "conversion_rate"]
COUNTS = ["treatment_campaigns_count", "total_responses", "total_conversions"]

# Churn model inputs: shopper, purchase, activity, browsing and campaign features.
# recency_days, frequency and account_status define the label and are excluded.
CHURN_FEATURES = (["age", "customer_age_days", "unique_products_purchased", "total_items_purchased"]
                  + MONEY + LIFE + _act(30) + _act(60) + _act(90) + BROWSE + RATES + COUNTS)
PROPENSITY_FEATURES = ["recency_days", "frequency"] + MONEY + _act(30) + BROWSE + RATES
REDEMPTION_FEATURES = (["recency_days", "frequency"] + MONEY + LIFE + _act(30) + RATES + COUNTS
                       + ["balance", "days_since_redemption"])
FOREST_FEATURES = ["recency_days", "frequency", "monetary_total", "avg_response_value", "total_response_value",
                   "conversion_rate", "event_count_30d", "engagement_score_30d"]
SEARCH_FEATURES = ["recency_days", "frequency", "monetary_total", "avg_response_value"]
POINT_IN_TIME_FEATURES = ["recency_days", "frequency", "monetary_total", "monetary_avg"]
VALUE_FEATURES = ["recency_days", "frequency", "monetary_total", "monetary_avg", "customer_lifetime_days"]
LEADERBOARD_FEATURES = MONEY + ["customer_lifetime_days"] + _act(30) + BROWSE + RATES

LABEL_INPUTS = {"churn": ("recency_days", "frequency", "account_status", "is_churned")}


class LeakageError(ValueError):
    """A feature that defines the label was given to the model."""


def check_no_leakage(features: list[str], forbidden) -> None:
    bad = sorted(set(features) & set(forbidden))
    if bad:
        raise LeakageError(f"features define the label: {bad}")


def gbt(features: list[str], label: str = "label", max_iter: int = 100, max_depth: int = 6, step: float = 0.1,
        subsample: float = 0.8, feature_subset: str = "0.8", seed: int = 42) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=max_depth, stepSize=step,
                      subsamplingRate=subsample, featureSubsetStrategy=feature_subset, seed=seed)])


def forest(features: list[str], label: str = "label", num_trees: int = 100, max_depth: int = 10,
           subsample: float = 0.8, min_leaf: int = 1, seed: int = 42, scale: bool = True) -> Pipeline:
    stages = [VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="skip")]
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    rf = RandomForestClassifier(labelCol=label, featuresCol="features" if scale else "raw_features",
                                numTrees=num_trees, maxDepth=max_depth, subsamplingRate=subsample,
                                minInstancesPerNode=min_leaf, seed=seed)
    return Pipeline(stages=stages + [rf])


def value_forest(features: list[str], label: str = "label", num_trees: int = 50, max_depth: int = 5, min_leaf: int = 5,
                 seed: int = 42) -> Pipeline:
    """Regression trees; an estimate is a mean of observed values, so it is never negative where those aren't."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        RandomForestRegressor(labelCol=label, featuresCol="features", numTrees=num_trees, maxDepth=max_depth,
                              minInstancesPerNode=min_leaf, seed=seed)])


def logistic(features: list[str], label: str = "label") -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol=label, featuresCol="features", maxIter=100)])


def learned_columns(pipeline: Pipeline, train: DataFrame) -> DataFrame:
    """The inputs and the label of a pipeline, dealt for training."""
    first, *_, last = pipeline.getStages()
    return deal_for_training(train.select(*dict.fromkeys([*first.getInputCols(), last.getLabelCol()])))


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    t = learned_columns(pipeline, train).persist()
    try:
        return pipeline.fit(t)
    finally:
        t.unpersist()


def score(model: PipelineModel, df: DataFrame, prob: str = "probability_1", threshold: float = 0.5) -> DataFrame:
    """Add the class-1 probability and the 0/1 prediction at ``threshold``."""
    out = model.transform(df)
    out = out.withColumn(prob, vector_to_array("probability")[1])
    drop = [c for c in ("features", "raw_features", "rawPrediction", "probability", "prediction") if c in out.columns]
    return out.drop(*drop).withColumn("prediction", (F.col(prob) > threshold).cast("int"))


def binary_metrics(scored: DataFrame, label: str = "label", prob: str = "probability_1") -> dict[str, float]:
    """AUC (exact, ties half) and class-1 precision/recall/F1 and accuracy, as driver scalars."""
    from cartwheel.operators import evaluate as E
    # Rows are scored once, for all metrics.
    s = materialize(scored.select(F.col(label).alias("label"), F.col(prob).alias("score"), "prediction"))
    auc = E.roc_auc(s).first().auc
    rep = {r["class"]: r for r in E.classification_report(s).collect()}
    one = rep["1"]
    return {"auc": float(auc) if auc is not None else None, "accuracy": float(one.accuracy),
            "precision": float(one.precision), "recall": float(one.recall), "f1": float(one.f1)}


def weighted_metrics(scored: DataFrame, label: str = "label") -> dict[str, float]:
    ev = MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction")
    d = scored.withColumn("prediction", F.col("prediction").cast("double")).withColumn(label, F.col(label).cast("double"))
    return {m: float(ev.setMetricName(n).evaluate(d)) for m, n in
            (("accuracy", "accuracy"), ("weighted_f1", "f1"), ("weighted_precision", "weightedPrecision"),
             ("weighted_recall", "weightedRecall"))}


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(feature, importance, rank) for every model input, zero importances included."""
    names = model.stages[0].getInputCols()
    imp = model.stages[-1].featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    rows = sorted(((n, float(v) / total) for n, v in zip(names, imp)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def cross_validate_forest(train: DataFrame, features: list[str], label: str = "label", folds: int = 3,
                          seed: int = 42, parallelism: int = 2):
    """3-fold CV over trees {50, 100} x depth {5, 10} x subsample {0.7, 0.8} by mean AUC."""
    pipe = forest(features, label)
    rf = pipe.getStages()[-1]
    grid = (ParamGridBuilder().addGrid(rf.numTrees, [50, 100]).addGrid(rf.maxDepth, [5, 10])
            .addGrid(rf.subsamplingRate, [0.7, 0.8]).build())
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=folds, seed=seed, parallelism=parallelism,
                        evaluator=BinaryClassificationEvaluator(labelCol=label, metricName="areaUnderROC"))
    t = learned_columns(pipe, train).persist()
    try:
        model = cv.fit(t)
    finally:
        t.unpersist()
    rows = []
    for pm, auc in zip(grid, model.avgMetrics):
        rows.append((int(pm[rf.numTrees]), int(pm[rf.maxDepth]), float(pm[rf.subsamplingRate]), float(auc)))
    return model, rows
