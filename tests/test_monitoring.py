"""Scores, monitoring and report jobs against their reference SQL and known cases."""

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import ordering
from cartwheel.operators import monitor
from cartwheel.plans import monitoring as M
from tests.oracle import compare, duck

CASES = [
    ("customer_value_score", M.customer_value_score, M.CUSTOMER_VALUE_SCORE_SQL),
    ("engagement_score", M.engagement_score, M.ENGAGEMENT_SCORE_SQL),
    ("feature_profile", M.feature_profile, M.FEATURE_PROFILE_SQL),
    ("campaign_monthly_trend", M.campaign_monthly_trend, M.CAMPAIGN_MONTHLY_TREND_SQL),
    ("monthly_trend_change", M.monthly_trend_change, M.MONTHLY_TREND_CHANGE_SQL),
    ("business_kpis", M.business_kpis, M.BUSINESS_KPIS_SQL),
    ("population_stability", M.population_stability, M.POPULATION_STABILITY_SQL),
    ("experiment_verdict", None, M.EXPERIMENT_VERDICT_SQL),
    ("campaign_scoreboard", M.campaign_scoreboard, M.CAMPAIGN_SCOREBOARD_SQL),
    ("roas_ranking", M.roas_ranking, M.ROAS_RANKING_SQL),
    ("experiment_summary", None, M.EXPERIMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    from cartwheel.plans import experiments
    job = job or getattr(experiments, name)
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(job(spark, d), sql, d)


def test_approx_profile_ranks_within_one_percent(spark, sf001):
    exact = {r.feature_name: r for r in M.feature_profile(spark, sf001).collect()}
    approx = {r.feature_name: r for r in M.approx_feature_profile(spark, sf001).collect()}
    feats = M.profile_features(M.Inputs(spark, sf001)).toPandas()
    n = len(feats)
    for name, r in approx.items():
        assert r.mean == pytest.approx(exact[name].mean, rel=1e-9)
        vals = sorted(feats[name].astype(float))
        for q, p in ((r.p25, 0.25), (r.median, 0.5), (r.p75, 0.75)):
            assert q in vals
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals) - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_executive_kpis_shares(spark, sf001):
    rows = {r.metric: r for r in M.executive_kpis(spark, sf001).collect()}
    k = M.business_kpis(spark, sf001).first()
    assert rows["Total Customers"].share_pct == "100.0%"
    assert rows["Total Revenue"].value == round(k.total_revenue) and rows["Total Revenue"].share_pct is None


def test_population_stability_scaling(spark):
    exp = spark.createDataFrame([(float(v),) for v in range(100)], "m double")
    shifted = exp.select((F.col("m") + 1000).alias("m"))
    r = monitor.population_stability(exp, shifted, "m").first()
    assert r.band == "significant"
    same = monitor.population_stability(exp, exp, "m").first()
    assert same.psi == pytest.approx(0.0) and same.band == "stable"


def test_drift_uses_the_profiles_of_its_quarter_ends(spark, sf001):
    moments = M.quarter_end_moments(M.Inputs(spark, sf001)).collect()
    for day in ("2025-03-31", "2025-12-31"):
        profile = {r.feature_name: r for r in M.feature_profile(spark, sf001, as_of=day).collect()}
        at_end = {r.feature_name: r for r in moments if str(r.snapshot_date) == day}
        assert at_end.keys() == profile.keys()
        for name, r in at_end.items():
            assert (r["mean"], r["stddev"]) == pytest.approx((profile[name]["mean"], profile[name]["stddev"]))
    out = M.mean_shift_drift(spark, sf001).collect()
    assert len(out) == 4 and sorted(r["rank"] for r in out) == [1, 2, 3, 4]


@pytest.mark.parametrize("few", [1, 10_000])
def test_quantiles_of_groups_are_exact(spark, monkeypatch, few):
    import numpy as np
    monkeypatch.setattr(ordering, "FEW", few)
    draw = np.random.default_rng(1)
    groups = {"spread": draw.normal(size=12_000), "ties": draw.integers(0, 3, 11_000).astype(float), "skew": np.exp(draw.normal(size=15_001) * 5)}
    if few > 1:
        groups |= {"one": np.array([4.0]), "two": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("ties", None), ("none", None)]
    found = ordering.grouped_quantiles(spark.createDataFrame(rows, "name string, x double"), "name", "x", [0.0, 0.25, 0.5, 1.0])
    got = {(r.name, r.p): r.value for r in found.collect()}
    assert got == pytest.approx({(g, p): np.quantile(v, p) for g, v in groups.items() for p in (0.0, 0.25, 0.5, 1.0)})
