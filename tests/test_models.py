"""Scoring jobs with a few boosting rounds: who is scored, the bands, and the holdout metrics they write."""

import functools

import pytest

from cartwheel.operators import models as M
from cartwheel.plans import models
from cartwheel.session import layer_path
from cartwheel.sources.versions import read_table


@pytest.fixture(autouse=True)
def few_rounds(monkeypatch):
    monkeypatch.setattr(M, "gbt", functools.partial(M.gbt, max_iter=3, max_depth=3))


def test_propensity_scores_every_shopper(spark, sf001):
    out = models.propensity_scoring(spark, sf001)
    assert out.count() == models.Inputs(spark, sf001).shoppers.count()
    assert out.filter("""propensity_category != CASE WHEN propensity_score < 0.3 THEN 'Low'
                         WHEN propensity_score < 0.7 THEN 'Medium' ELSE 'High' END""").isEmpty()
    assert read_table(spark, layer_path(spark, "gold", "propensity_metrics")).first().auc > 0.5


def test_every_buyer_gets_an_activation_priority(spark, sf001):
    out = models.dormant_balance_activation(spark, sf001)
    assert out.count() == models.Inputs(spark, sf001).rfm.count()
    assert out.filter("abs(value_at_risk - balance * (1 - redemption_probability)) > 1e-6").isEmpty()
    shares = {r.priority: r["count"] / out.count() for r in out.groupBy("priority").count().collect()}
    assert shares["Low"] == pytest.approx(0.7, abs=0.01) and shares["High"] == pytest.approx(0.1, abs=0.01)
    held_out = read_table(spark, layer_path(spark, "gold", "redemption_metrics")).first()
    assert held_out.positives + held_out.negatives < 0.3 * out.count()


def test_forest_reports_holdout_metrics(spark, sf001, monkeypatch):
    monkeypatch.setattr(M, "forest", functools.partial(M.forest, num_trees=5, max_depth=4))
    found = {r.metric: r.value for r in models.random_forest_churn(spark, sf001).collect()}
    assert set(found) == {"auc", "accuracy", "weighted_f1", "weighted_precision", "weighted_recall"}
    assert found["auc"] > 0.5
