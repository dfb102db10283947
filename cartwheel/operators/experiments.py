"""Campaign experiments: A/B read-out statistics and Thompson-sampling allocation.

The arm of an experiment is drawn per exposure.  Everything downstream of
``arm_stats`` works on one row per (campaign, arm): the per-exposure table is
reduced once, by a map-side combined aggregate, and the tests, lift, ROAS and
verdicts are computed on those few rows.  A campaign holding most exposures is
therefore no hotter than any other.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.stats import chi2_p_value, t_test_p_value
from cartwheel.operators.clean import treatment_group

ARMS = ("Control", "Treatment")


def responses_per_exposure(responses: DataFrame) -> DataFrame:
    """Reduce responses (one per response_id) to one row per exposure."""
    return (responses.groupBy("exposure_id").agg(
        F.lit(1).alias("has_response"),
        F.max(F.coalesce((F.col("response_type") == "Purchase").cast("int"), F.lit(0))).alias("has_conversion"),
        F.sum(F.coalesce("response_value", F.lit(0.0))).alias("revenue")))


def experiment_dataset(exposures: DataFrame, responses: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per exposure of an existing campaign with its outcomes and campaign attributes."""
    per_exp = responses_per_exposure(responses)
    ex = exposures.filter(F.col("campaign_id").isNotNull())
    cp = campaigns.select("campaign_id", "campaign_type", "budget")
    j = ex.join(cp, "campaign_id").join(per_exp, "exposure_id", "left")
    return j.select(
        "exposure_id", "campaign_id", "customer_id", treatment_group().alias("arm"), "campaign_type", "budget",
        F.coalesce("has_response", F.lit(0)).alias("has_response"),
        F.coalesce("has_conversion", F.lit(0)).alias("has_conversion"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def arm_metrics(experiment: DataFrame) -> DataFrame:
    """Per campaign and arm: exposures, responses, conversions, revenue and rates (percent)."""
    g = experiment.groupBy("campaign_id", "arm").agg(
        F.count(F.lit(1)).alias("exposures"),
        F.sum("has_response").cast("long").alias("responses"),
        F.sum("has_conversion").cast("long").alias("conversions"),
        F.sum("revenue").alias("revenue_sum"),
    )
    return g.select(
        "campaign_id", "arm", "exposures", "responses", "conversions", "revenue_sum",
        (F.col("revenue_sum") / F.col("exposures")).alias("revenue_mean"),
        F.round(F.col("responses") / F.col("exposures") * 100, 2).alias("response_rate"),
        F.round(F.col("conversions") / F.col("exposures") * 100, 2).alias("conversion_rate"),
    )


def _arm(col: str, arm: str) -> F.Column:
    return F.max(F.when(F.col("arm") == arm, F.col(col))).alias(f"{col}_{arm[0].lower()}")


def arms_wide(arms: DataFrame) -> DataFrame:
    """One row per campaign with both arms' metrics side by side (suffix _c, _t)."""
    cols = ["exposures", "conversions", "revenue_sum", "conversion_rate", "responses"]
    return arms.groupBy("campaign_id").agg(*[_arm(c, a) for c in cols for a in ARMS])


def campaign_lift(arms: DataFrame) -> DataFrame:
    """Lift of treatment over control from the rounded conversion rates."""
    w = arms_wide(arms)
    C, Tr = F.col("conversion_rate_c"), F.col("conversion_rate_t")
    return w.select(
        "campaign_id", C.alias("control_rate"), Tr.alias("treatment_rate"),
        F.round(F.try_divide(Tr - C, F.when(C != 0, C)) * 100, 2).alias("lift_pct"),
        F.round(Tr - C, 2).alias("uplift_absolute"),
        (F.col("conversions_t") - F.col("exposures_t") * C / 100).alias("incremental_conversions"),
        (F.col("revenue_sum_t") - F.col("exposures_t") * F.col("revenue_sum_c") / F.col("exposures_c"))
        .alias("incremental_revenue"),
    )


def _two_arm_counts(experiment: DataFrame) -> DataFrame:
    """Per campaign with both arms: n and conversions of each arm, as doubles."""
    g = experiment.groupBy("campaign_id").agg(
        F.count_if(F.col("arm") == "Control").cast("double").alias("n_c"),
        F.count_if(F.col("arm") == "Treatment").cast("double").alias("n_t"),
        F.sum(F.when(F.col("arm") == "Control", F.col("has_conversion")).otherwise(0)).cast("double").alias("k_c"),
        F.sum(F.when(F.col("arm") == "Treatment", F.col("has_conversion")).otherwise(0)).cast("double").alias("k_t"),
    )
    return g.filter((F.col("n_c") > 0) & (F.col("n_t") > 0))


def t_test(experiment: DataFrame) -> DataFrame:
    """Two-sided pooled-variance t-test on conversion, treatment minus control."""
    g = _two_arm_counts(experiment)
    n_c, n_t, k_c, k_t = (F.col(c) for c in ("n_c", "n_t", "k_c", "k_t"))
    # Sample variance of a 0/1 outcome from its counts: k(n-k)/(n(n-1)).
    ss = k_c * (n_c - k_c) / n_c + k_t * (n_t - k_t) / n_t
    df = n_c + n_t - 2
    s2 = F.when(df > 0, ss / df)
    se = F.sqrt(s2 * (1 / n_t + 1 / n_c))
    t = F.when(se > 0, (k_t / n_t - k_c / n_c) / se)
    g = g.select("campaign_id", t.alias("_t"), df.alias("_df"))
    p = t_test_p_value(F.col("_t"), F.col("_df"))
    g = g.withColumn("_p", F.when(F.col("_t").isNotNull(), p))
    return g.select("campaign_id", F.round("_t", 3).alias("t_stat"), F.round("_p", 4).alias("p_value"),
                    F.coalesce(F.col("_p") < 0.05, F.lit(False)).alias("significant"))


def chi_square_test(experiment: DataFrame) -> DataFrame:
    """2x2 chi-square test with Yates' correction on arm x conversion."""
    g = _two_arm_counts(experiment)
    a, c = F.col("k_c"), F.col("k_t")
    b, d = F.col("n_c") - a, F.col("n_t") - c
    n = a + b + c + d
    r1, r2, c1, c2 = a + b, c + d, a + c, b + d
    stat = n * F.pow(F.greatest(F.abs(a * d - b * c) - n / 2, F.lit(0.0)), 2) / (r1 * r2 * c1 * c2)
    single = (c1 == 0) | (c2 == 0)
    g = g.select("campaign_id", F.when(single, F.lit(0.0)).otherwise(stat).alias("_x"), single.alias("_single"))
    g = g.withColumn("_p", F.when(F.col("_single"), F.lit(1.0)).otherwise(chi2_p_value(F.col("_x"))))
    return g.select("campaign_id", F.round("_x", 3).alias("chi2"), F.round("_p", 4).alias("p_value"),
                    (F.col("_p") < 0.05).alias("significant"))


def verdict(lift: F.Column, significant: F.Column) -> F.Column:
    sig = F.coalesce(significant, F.lit(False))
    return (F.when(sig & (lift > 10), "Strong Positive").when(sig & (lift > 0), "Positive")
             .when(sig & (lift < 0), "Negative").otherwise("Not Significant"))


def experiment_verdict(lift: DataFrame, tests: DataFrame) -> DataFrame:
    j = lift.select("campaign_id", "lift_pct").join(tests.select("campaign_id", "significant"), "campaign_id", "left")
    return j.select("campaign_id", "lift_pct", "significant",
                    verdict(F.col("lift_pct"), F.col("significant")).alias("verdict"))


def campaign_roas(lift: DataFrame, campaigns: DataFrame) -> DataFrame:
    j = lift.select("campaign_id", "incremental_revenue").join(
        campaigns.select("campaign_id", "budget"), "campaign_id", "left")
    ok = (F.col("budget").isNotNull() & (F.col("budget") != 0) & F.col("incremental_revenue").isNotNull())
    inc, bud = F.col("incremental_revenue"), F.col("budget")
    return j.select("campaign_id", "budget", "incremental_revenue",
                    F.when(ok, F.round(inc / bud, 2)).alias("roas"),
                    F.when(ok, F.round((inc - bud) / bud * 100, 2)).alias("roi_pct"))


def experiment_summary(roas: DataFrame, verdicts: DataFrame) -> DataFrame:
    j = roas.join(verdicts.select("campaign_id", "significant", "verdict"), "campaign_id", "left")
    g = j.agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.count_if(F.coalesce("significant", F.lit(False))).alias("significant_campaigns"),
        F.count_if(F.col("verdict").isin("Strong Positive", "Positive")).alias("positive_campaigns"),
        F.coalesce(F.sum("budget"), F.lit(0.0)).alias("total_budget"),
        F.coalesce(F.sum("incremental_revenue"), F.lit(0.0)).alias("total_incremental_revenue"))
    tb, ti = F.col("total_budget"), F.col("total_incremental_revenue")
    return g.select("campaigns", "significant_campaigns", "positive_campaigns", "total_budget",
                    "total_incremental_revenue",
                    F.when(tb != 0, ti / tb).otherwise(0.0).alias("overall_roas"),
                    F.when(tb != 0, (ti - tb) / tb * 100).otherwise(0.0).alias("overall_roi_pct"))


def bandit_arm_stats(exposures: DataFrame, responses: DataFrame) -> DataFrame:
    """Trials, successes and rate per campaign arm; arms without successes are kept."""
    responded = responses.select("exposure_id").distinct().withColumn("_hit", F.lit(1))
    ex = exposures.filter(F.col("campaign_id").isNotNull()).join(responded, "exposure_id", "left")
    g = ex.groupBy("campaign_id", treatment_group().alias("arm")).agg(
        F.count(F.lit(1)).alias("trials"), F.count("_hit").alias("successes"))
    return g.withColumn("rate", F.col("successes") / F.col("trials"))


ALLOCATION_SCHEMA = T.StructType([
    T.StructField("campaign_id", T.StringType()), T.StructField("arm", T.StringType()),
    T.StructField("trials", T.LongType()), T.StructField("successes", T.LongType()),
    T.StructField("win_probability", T.DoubleType()), T.StructField("traffic", T.DoubleType())])


def _allocate(draws: int, floor: float, seed: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("arm").reset_index(drop=True)
        k = len(pdf)
        s = pdf["successes"].to_numpy(dtype=float)
        f = np.maximum(pdf["trials"].to_numpy(dtype=float) - s, 0.0)
        if k == 1:
            win = np.array([1.0])
        else:
            key = zlib.crc32(str(pdf["campaign_id"].iloc[0]).encode("utf-8"))
            rng = np.random.default_rng([seed, key])
            samples = rng.beta(s[:, None] + 1.0, f[:, None] + 1.0, size=(k, draws))
            win = np.bincount(samples.argmax(axis=0), minlength=k) / draws
        traffic = np.maximum(win, min(floor, 1.0 / k))
        traffic = traffic / traffic.sum()
        return pd.DataFrame({"campaign_id": pdf["campaign_id"], "arm": pdf["arm"],
                             "trials": pdf["trials"].astype("int64"), "successes": pdf["successes"].astype("int64"),
                             "win_probability": win, "traffic": traffic})
    return run


def thompson_allocation(stats: DataFrame, draws: int = 200_000, floor: float = 0.05, seed: int = 42) -> DataFrame:
    """Thompson-sampling traffic shares per experiment from arm trials and successes.

    Each arm's posterior is Beta(s+1, n-s+1); its win probability is the share of
    joint posterior draws in which it is largest.  Traffic is
    max(win, min(floor, 1/K)), renormalised per experiment.  Runs as a grouped
    pandas function over the few arm rows of each experiment; ``draws`` bounds the
    Monte Carlo error (about 0.001 at the default).
    """
    return (stats.select("campaign_id", "arm", "trials", "successes")
            .groupBy("campaign_id").applyInPandas(_allocate(draws, floor, seed), ALLOCATION_SCHEMA))
