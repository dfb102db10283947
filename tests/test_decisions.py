"""Scores, promotion and retraining decisions, forecast comparisons and failing checks, with worked-out values."""

import datetime as dt

import pytest

from cartwheel.operators import evaluate as E
from cartwheel.operators import features as FT
from cartwheel.operators import forecast as T
from cartwheel.operators import models as M
from cartwheel.operators import monitor, quality, reports, scores


def test_activation_priority_bands(spark):
    rows = spark.createDataFrame([(str(i), 10.0 * i, 0.5) for i in range(1, 11)],
                                 "customer_id string, balance double, redemption_probability double")
    found = {int(r.customer_id): (r.value_at_risk, r.priority) for r in scores.activation_priority(rows).collect()}
    assert [found[i][1] for i in range(1, 11)] == ["Low"] * 7 + ["Medium"] * 2 + ["High"]
    assert found[10][0] == 50.0
    same = scores.activation_priority(rows.selectExpr("customer_id", "1.0D AS balance", "redemption_probability"))
    assert {r.priority for r in same.collect()} == {"Medium"}


def test_business_impact(spark):
    scored = spark.createDataFrame([("a", 1, 0.9, 1), ("b", 0, 0.6, 1), ("c", 1, 0.4, 0), ("d", 0, 0.1, 0)],
                                   "customer_id string, label int, score double, prediction int")
    spend = spark.createDataFrame([(100.0,), (300.0,)], "monetary_total double")
    r = E.business_impact(scored, spend).first()
    assert r.precision_at_top == 1.0 and r.retention_savings == pytest.approx(160.0)
    assert r.business_impact == pytest.approx(0.4 * 0.75 + 0.4 * 1.0 + 0.2 * 0.5)


@pytest.mark.parametrize("drifted,right,due,reasons", [
    (False, 9, False, ""), (True, 9, False, "drift"), (False, 7, True, "accuracy_drop, schedule"), (True, 8, False, "drift")])
def test_retrain_reasons(spark, drifted, right, due, reasons):
    drift = spark.createDataFrame([(drifted,)], "drift_detected boolean")
    seen = spark.createDataFrame([(1, int(i < right)) for i in range(10)], "churn_label int, churn_prediction int")
    r = monitor.retrain_decision(drift, seen, schedule_due=due).first()
    assert (r.reasons, r.retrain, r.accuracy) == (reasons, bool(reasons), right / 10)


def test_challenger_needs_a_clear_gain(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), "accuracy double, auc double")
    promoted = lambda old, new: {r.promote for r in monitor.champion_challenger(old, new).collect()}
    assert promoted(table((0.80, 0.9)), table((0.85, 0.8))) == {True}
    assert promoted(table((0.80, 0.9)), table((0.81, 0.99))) == {False}
    assert promoted(table(), table((0.5, 0.5))) == {True}


def test_forecast_comparisons(spark):
    day = dt.date(2025, 1, 6)
    series = lambda name, *values: spark.createDataFrame(
        [("x", day + dt.timedelta(weeks=i), v) for i, v in enumerate(values)], f"s string, period_start date, {name} double")
    errors = T.backtest_errors(series("value", 10.0, 0.0, 20.0), series("yhat", 12.0, 3.0, 15.0), ["s"]).first()
    assert (errors.holdout_rows, errors.mae) == (3, pytest.approx(10 / 3)) and errors.mape == pytest.approx(0.225)
    target = T.forecast_vs_target(series("yhat", 132.0), series("value", 50.0, 150.0), ["s"]).first()
    assert target.target == pytest.approx(110.0) and target.gap_pct == pytest.approx(20.0)
    both = T.compare_forecasts(series("yhat", 100.0), series("yhat", 112.34), ["s"]).first()
    assert (both.yhat_a, both.yhat_b, both.diff_pct) == (100.0, 112.34, 12.3)


def test_updates_replace_history(spark):
    rows = lambda *r: spark.createDataFrame(list(r), "customer_id string, update_timestamp int, frequency int")
    merged = FT.upsert_features(rows(("a", 1, 10), ("a", 2, 20)), rows(("a", 2, 99), ("b", 2, 5)))
    assert {tuple(r) for r in merged.collect()} == {("a", 1, 10), ("a", 2, 99), ("b", 2, 5)}


def test_segment_means(spark):
    rows = spark.createDataFrame([("VIP", 10, 2, 100.0, 0.2, 50.0), ("VIP", 20, 4, 300.0, 0.4, 70.0)],
                                 "segment string, recency_days int, frequency int, monetary_total double, "
                                 "churn_probability double, engagement double")
    r = reports.rfm_by_segment(rows).first()
    assert (r.customers, r.avg_recency_days, r.avg_frequency, r.revenue) == (2, 15.0, 3.0, 400.0)
    assert (r.avg_monetary_total, r.avg_churn_probability, r.avg_engagement) == (200.0, pytest.approx(0.3), 60.0)


def test_failing_checks_are_all_named(spark):
    nulls = quality.null_check(spark.createDataFrame([("a", None), (None, None)], "k string, v string"), ["k", "v"], "t")
    assert {(r.column_name, r.nulls, r.passed) for r in nulls.collect()} == {("k", 1, False), ("v", 2, False)}
    with pytest.raises(quality.QualityGateError, match="(?s)features: 9 rows.*labels: 8 rows"):
        quality.quality_gate(quality.cardinality_check(10, {"features": 9, "ids": 10, "labels": 8}))


def test_features_that_define_the_label_are_refused():
    M.check_no_leakage(M.CHURN_FEATURES, M.LABEL_INPUTS["churn"])
    with pytest.raises(M.LeakageError, match="recency_days"):
        M.check_no_leakage([*M.CHURN_FEATURES, "recency_days"], M.LABEL_INPUTS["churn"])
