"""The saved churn model changes only when a better one is promoted."""

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import models as M
from cartwheel.plans import models, streams


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return models.ChurnModel(spark, sf001, max_iter=2)


def saved(spark):
    from pyspark.ml import PipelineModel

    from cartwheel.session import layer_path
    return PipelineModel.load(layer_path(spark, "models", "churn")).uid


def test_a_rejected_challenger_leaves_the_champion(spark, trained):
    trained.save()
    champion = saved(spark)
    assert models.promote_if_better(trained.model, trained)[-1] is False
    assert saved(spark) == champion


def test_a_better_challenger_replaces_it(spark, trained):
    train = trained.data.filter(F.col("split") == "train")
    worse = M.fit(M.gbt(M.CHURN_FEATURES, max_iter=1), train.withColumn("label", 1 - F.col("label")))
    worse.write().overwrite().save(models.layer_path(spark, "models", "churn"))
    assert models.promote_if_better(worse, trained)[-1] is True
    assert saved(spark) == trained.model.uid


def test_stream_scores_each_transaction_once_over_reruns(spark, sf001, trained):
    trained.save()
    first = streams.stream_score(spark, sf001)
    count = first.count()
    again = streams.stream_score(spark, sf001)
    assert again.count() == count == again.select("transaction_id").distinct().count() > 0
    assert again.filter("churn_probability < 0 OR churn_probability > 1").isEmpty()
    assert count == streams.stream_clean_transactions(spark, sf001).count()
