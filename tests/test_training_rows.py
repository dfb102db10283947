"""Learners pass over their rows hundreds of times, so these come in few, even partitions."""

import functools

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from cartwheel.operators import models as M
from cartwheel.plans import explain, models, streams
from cartwheel.sources.storage import deal_for_training


def test_a_model_learns_from_few_partitions(spark, monkeypatch):
    scattered = spark.range(1000).repartition(150).select(
        "id", F.col("id").cast("double").alias("x"), (F.col("id") % 2).cast("double").alias("label"))
    seen = []
    monkeypatch.setattr(Pipeline, "fit", lambda self, t: seen.append((t.rdd.getNumPartitions(), t.count(), t.columns)))
    M.fit(M.gbt(["x"]), scattered)
    assert seen == [(1, 1000, ["x", "label"])]


def test_partitions_are_even_and_bounded(spark):
    rows = spark.range(1000).repartition(50)
    cores = spark.sparkContext.defaultParallelism
    busy, bounded = deal_for_training(rows, least=10), deal_for_training(rows, least=10, most=20)
    assert busy.rdd.getNumPartitions() == min(cores, 100) and bounded.rdd.getNumPartitions() == max(min(cores, 100), 50)
    assert bounded.exceptAll(rows).isEmpty() and bounded.count() == 1000
    assert deal_for_training(rows.filter("id < 0")).count() == 0


class Fitting(Exception):
    """Stops a job where it begins to fit."""


@pytest.mark.parametrize("job", [models.propensity_scoring, models.dormant_balance_activation, models.cross_validated_forest, models.holdout_model_search, models.random_forest_churn, models.model_leaderboard])
def test_a_training_table_is_computed_once(spark, sf001, monkeypatch, job):
    """Fits, scores and metrics read a written table, not all raw tables again."""
    def fit(pipeline, train):
        raise Fitting(train.inputFiles())
    monkeypatch.setattr(M, "fit", fit)
    monkeypatch.setattr(M, "cross_validate_forest", lambda train, features: fit(None, train))
    with pytest.raises(Fitting) as fitting:
        job(spark, sf001)
    assert fitting.value.args == ([],)


@pytest.mark.parametrize("job", [models.weekly_batch_scoring, models.automated_retraining, streams.stream_score, explain.churn_contributions])
def test_a_first_run_derives_the_features_once(spark, sf001, monkeypatch, tmp_path, job):
    """Where no churn model is saved yet, it is trained on the same written table that is scored."""
    monkeypatch.setattr(M, "gbt", functools.partial(M.gbt, max_iter=1, max_depth=2))
    derived, derive = [], models.churn_training_table
    monkeypatch.setattr(models, "churn_training_table", lambda inp: derived.append(inp) or derive(inp))
    spark.conf.set("spark.cartwheel.warehouse", str(tmp_path))
    try:
        assert not job(spark, sf001).isEmpty()
    finally:
        spark.conf.unset("spark.cartwheel.warehouse")
    assert len(derived) == 1
