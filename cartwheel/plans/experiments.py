"""Campaign experiment jobs: read-out, tests, ROAS and bandit allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import experiments as X
from cartwheel.plans.inputs import Inputs
from cartwheel.plans.sql import EXPOSURES_CTE
from cartwheel.session import layer_path
from cartwheel.sources.tables import publish_table, write_table


class Experiment:
    """The per-exposure experiment table and the per-arm results built on it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.inp = Inputs(spark, data_dir)
        self.dataset = X.experiment_dataset(self.inp.exposures, self.inp.responses, self.inp.campaigns)
        self.arms = X.arm_metrics(self.dataset)
        self.lift = X.campaign_lift(self.arms)
        self.chi2 = X.chi_square_test(self.dataset)
        self.verdicts = X.experiment_verdict(self.lift, self.chi2)
        self.roas = X.campaign_roas(self.lift, self.inp.campaigns)


def experiment_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per campaign exposure with response, conversion and revenue outcomes."""
    return Experiment(spark, data_dir).dataset


def arm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures, responses, conversions and revenue per campaign arm, rates in percent."""
    return Experiment(spark, data_dir).arms


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion lift, uplift and incremental conversions and revenue per campaign."""
    return Experiment(spark, data_dir).lift


def conversion_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled-variance t-test on conversion per campaign with both arms."""
    return X.t_test(Experiment(spark, data_dir).dataset)


def conversion_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yates-corrected chi-square test on arm x conversion per campaign."""
    return Experiment(spark, data_dir).chi2


def experiment_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per campaign from chi-square significance and lift."""
    return Experiment(spark, data_dir).verdicts


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on ad spend and ROI of each campaign's incremental revenue."""
    return Experiment(spark, data_dir).roas


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio totals over all campaigns."""
    e = Experiment(spark, data_dir)
    return X.experiment_summary(e.roas, e.verdicts)


def campaign_experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-campaign A/B results (campaigns with both arms): rates, lift, test, verdict, ROAS."""
    e = Experiment(spark, data_dir)
    both = e.lift.filter(F.col("control_rate").isNotNull() & F.col("treatment_rate").isNotNull())
    readout = (both.join(e.chi2.select("campaign_id", F.col("p_value").alias("chi2_p_value"), "significant"),
                      "campaign_id")
            .join(e.roas.select("campaign_id", "roas"), "campaign_id", "left")
            .select("campaign_id", "control_rate", "treatment_rate", "lift_pct", "chi2_p_value", "significant",
                    X.verdict(F.col("lift_pct"), F.col("significant")).alias("verdict"),
                    "incremental_revenue", "roas"))
    write_table(e.roas, layer_path(spark, "gold", "campaign_roas"))
    return publish_table(readout, layer_path(spark, "gold", "experiment_results"))


def bandit_arm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials, successes and success rate per campaign arm."""
    inp = Inputs(spark, data_dir)
    return X.bandit_arm_stats(inp.exposures, inp.responses)


def bandit_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thompson-sampling traffic shares per campaign arm."""
    return publish_table(X.thompson_allocation(bandit_arm_stats(spark, data_dir)),
                         layer_path(spark, "gold", "bandit_allocation"))


DATASET_CTE = EXPOSURES_CTE + """,
per_exp AS (SELECT exposure_id, 1 AS has_response,
                   max(CASE WHEN response_type = 'Purchase' THEN 1 ELSE 0 END) AS has_conversion,
                   sum(coalesce(response_value, 0.0)) AS revenue
            FROM responses_u GROUP BY exposure_id),
campaigns_u AS (SELECT DISTINCT ON (campaign_id) * FROM campaigns WHERE campaign_id IS NOT NULL),
ds AS (SELECT e.exposure_id, e.campaign_id, e.customer_id,
              CASE WHEN e.is_control_group THEN 'Control' ELSE 'Treatment' END AS arm,
              c.campaign_type, c.budget, coalesce(p.has_response, 0) AS has_response,
              coalesce(p.has_conversion, 0) AS has_conversion, coalesce(p.revenue, 0.0) AS revenue
       FROM exposures_u e JOIN campaigns_u c USING (campaign_id) LEFT JOIN per_exp p USING (exposure_id)),
arms AS (SELECT campaign_id, arm, count(*) AS exposures, sum(has_response) AS responses,
                sum(has_conversion) AS conversions, sum(revenue) AS revenue_sum,
                sum(revenue) / count(*) AS revenue_mean,
                round(sum(has_response) / count(*) * 100, 2) AS response_rate,
                round(sum(has_conversion) / count(*) * 100, 2) AS conversion_rate
         FROM ds GROUP BY ALL),
wide AS (SELECT campaign_id,
                max(conversion_rate) FILTER (WHERE arm = 'Control') AS c_rate,
                max(conversion_rate) FILTER (WHERE arm = 'Treatment') AS t_rate,
                max(exposures) FILTER (WHERE arm = 'Control') AS n_c,
                max(exposures) FILTER (WHERE arm = 'Treatment') AS n_t,
                max(conversions) FILTER (WHERE arm = 'Treatment') AS k_t,
                max(revenue_sum) FILTER (WHERE arm = 'Control') AS rev_c,
                max(revenue_sum) FILTER (WHERE arm = 'Treatment') AS rev_t
         FROM arms GROUP BY campaign_id),
lift AS (SELECT campaign_id, c_rate AS control_rate, t_rate AS treatment_rate,
                CASE WHEN c_rate = 0 THEN NULL ELSE round((t_rate - c_rate) / c_rate * 100, 2) END AS lift_pct,
                round(t_rate - c_rate, 2) AS uplift_absolute,
                k_t - n_t * c_rate / 100 AS incremental_conversions,
                rev_t - n_t * rev_c / n_c AS incremental_revenue
         FROM wide)"""

EXPERIMENT_DATASET_SQL = "WITH " + DATASET_CTE + "\nSELECT * FROM ds"
ARM_METRICS_SQL = "WITH " + DATASET_CTE + "\nSELECT * FROM arms"
CAMPAIGN_LIFT_SQL = "WITH " + DATASET_CTE + "\nSELECT * FROM lift"
CAMPAIGN_ROAS_SQL = "WITH " + DATASET_CTE + """
SELECT l.campaign_id, c.budget, l.incremental_revenue,
       CASE WHEN c.budget <> 0 AND l.incremental_revenue IS NOT NULL
            THEN round(l.incremental_revenue / c.budget, 2) END AS roas,
       CASE WHEN c.budget <> 0 AND l.incremental_revenue IS NOT NULL
            THEN round((l.incremental_revenue - c.budget) / c.budget * 100, 2) END AS roi_pct
FROM lift l LEFT JOIN campaigns_u c USING (campaign_id)"""
BANDIT_ARM_STATS_SQL = "WITH " + EXPOSURES_CTE + """,
hit AS (SELECT DISTINCT exposure_id FROM responses_u)
SELECT campaign_id, CASE WHEN is_control_group THEN 'Control' ELSE 'Treatment' END AS arm,
       count(*) AS trials, count(h.exposure_id) AS successes, count(h.exposure_id) / count(*) AS rate
FROM exposures_u e LEFT JOIN hit h USING (exposure_id)
WHERE campaign_id IS NOT NULL GROUP BY ALL"""
