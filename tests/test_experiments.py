"""Experiment statistics: reference SQL, closed-form cases and allocation checks."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import Row

from cartwheel.functions.stats import chi2_1df_p, student_t_two_sided_p
from cartwheel.operators import experiments as X
from cartwheel.plans import experiments as PX
from tests.oracle import compare

CASES = [
    ("experiment_dataset", PX.experiment_dataset, PX.EXPERIMENT_DATASET_SQL),
    ("arm_metrics", PX.arm_metrics, PX.ARM_METRICS_SQL),
    ("campaign_lift", PX.campaign_lift, PX.CAMPAIGN_LIFT_SQL),
    ("campaign_roas", PX.campaign_roas, PX.CAMPAIGN_ROAS_SQL),
    ("bandit_arm_stats", PX.bandit_arm_stats, PX.BANDIT_ARM_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(job(spark, d), sql, d)


def _experiment(spark, arms):
    rows = []
    i = 0
    for camp, arm, n, k in arms:
        for j in range(n):
            rows.append(Row(exposure_id=f"E{i}", campaign_id=camp, arm=arm, has_conversion=int(j < k)))
            i += 1
    return spark.createDataFrame(rows)


def test_t_and_chi_square_known_case(spark):
    ds = _experiment(spark, [("A", "Control", 100, 10), ("A", "Treatment", 100, 20)])
    t = X.t_test(ds).collect()[0]
    assert t.t_stat == pytest.approx(1.990) and t.p_value == pytest.approx(0.0480) and t.significant
    c = X.chi_square_test(ds).collect()[0]
    assert c.chi2 == pytest.approx(3.176) and c.p_value == pytest.approx(0.0747) and not c.significant


def test_single_outcome_and_zero_variance(spark):
    ds = _experiment(spark, [("A", "Control", 5, 0), ("A", "Treatment", 7, 0), ("B", "Control", 3, 1)])
    c = {r.campaign_id: r for r in X.chi_square_test(ds).collect()}
    assert set(c) == {"A"} and c["A"].chi2 == 0.0 and c["A"].p_value == 1.0
    t = X.t_test(ds).collect()[0]
    assert t.t_stat is None and t.p_value is None and t.significant is False


def test_tail_functions_against_closed_forms():
    # df = 1 is Cauchy: P(|T| > t) = 1 - 2 atan(t)/pi; df = 2: 1 - t/sqrt(2 + t^2).
    for t in (0.1, 1.0, 3.0, 12.0):
        assert student_t_two_sided_p(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-10)
        assert student_t_two_sided_p(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-10)
    assert chi2_1df_p(3.841458820694124) == pytest.approx(0.05, rel=1e-9)


def test_lift_and_roas_examples(spark):
    arms = spark.createDataFrame([
        Row(campaign_id="A", arm="Control", exposures=10000, conversions=62, revenue_sum=100.0, conversion_rate=0.62,
            responses=0),
        Row(campaign_id="A", arm="Treatment", exposures=10000, conversions=394, revenue_sum=19905.0 + 100.0,
            conversion_rate=3.94, responses=0)])
    lift = X.campaign_lift(arms).collect()[0]
    assert lift.lift_pct == 535.48 and lift.uplift_absolute == 3.32
    camps = spark.createDataFrame([Row(campaign_id="A", budget=6374.0)])
    roas = X.campaign_roas(X.campaign_lift(arms), camps).collect()[0]
    assert roas.roas == 3.12 and roas.roi_pct == 212.28


def _exact_two_arm(s1, f1, s2, f2):
    # P(X2 > X1) for Beta posteriors by the closed-form sum over the second arm's successes.
    a1, b1, a2, b2 = s1 + 1, f1 + 1, s2 + 1, f2 + 1
    lb = lambda a, b: math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return sum(math.exp(lb(a1 + i, b1 + b2) - math.log(b2 + i) - lb(1 + i, b2) - lb(a1, b1)) for i in range(a2))


def test_thompson_allocation(spark):
    stats = spark.createDataFrame([
        Row(campaign_id="A", arm="Control", trials=1000, successes=0),
        Row(campaign_id="A", arm="Treatment", trials=1000, successes=1000),
        Row(campaign_id="B", arm="Control", trials=50, successes=5),
        Row(campaign_id="B", arm="Treatment", trials=60, successes=9),
        Row(campaign_id="C", arm="Treatment", trials=5, successes=0)])
    out = {(r.campaign_id, r.arm): r for r in X.thompson_allocation(stats).collect()}
    assert out[("A", "Control")].traffic == pytest.approx(0.0476, abs=1e-4)
    assert out[("A", "Treatment")].traffic == pytest.approx(0.9524, abs=1e-4)
    exact = _exact_two_arm(5, 45, 9, 51)
    assert out[("B", "Treatment")].win_probability == pytest.approx(exact, abs=0.01)
    assert out[("C", "Treatment")].traffic == 1.0
    for camp in "AB":
        assert sum(r.traffic for k, r in out.items() if k[0] == camp) == pytest.approx(1.0, abs=1e-9)
