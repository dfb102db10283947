"""Scores, monitoring and dashboard report jobs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import event_value, utc_date
from cartwheel.operators import clean, features, monitor, reports, scores
from cartwheel.plans.experiments import DATASET_CTE, Experiment
from cartwheel.plans.inputs import Inputs
from cartwheel.plans.sql import EVENTS_CTE, EXPOSURES_CTE, PURCHASES_CTE, SHOPPER_RFM_CTE, SHOPPERS_CTE
from cartwheel.session import layer_path
from cartwheel.sources.tables import append_snapshot
from cartwheel.sources.versions import read_table


def activity_30d(inp: Inputs) -> DataFrame:
    """Every current shopper with 30-day web activity counts (0 when absent)."""
    cols = ["event_count_30d", "session_count_30d", "product_views_30d", "add_to_cart_30d", "engagement_score_30d"]
    j = inp.shoppers.select("customer_id").join(inp.behavior.select("customer_id", *cols), "customer_id", "left")
    return j.select("customer_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in cols])


def customer_value_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 value score per shopper from recency, frequency and spend."""
    return scores.customer_value_score(Inputs(spark, data_dir).shopper_rfm).select("customer_id", "value_score")


CUSTOMER_VALUE_SCORE_SQL = "WITH " + SHOPPER_RFM_CTE + """,
raw AS (SELECT customer_id, 100.0 / (recency_days + 1) + 10 * frequency + monetary_total / 100 AS r FROM shopper_rfm)
SELECT customer_id, round_even(CASE WHEN (SELECT max(r) FROM raw) > 0 THEN r / (SELECT max(r) FROM raw) * 100
                                    ELSE r END, 2) AS value_score FROM raw"""


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 engagement score per shopper from the last 30 days of web activity."""
    return scores.engagement_score(activity_30d(Inputs(spark, data_dir))).select("customer_id", "engagement")


ENGAGEMENT_SCORE_SQL = "WITH " + SHOPPERS_CTE + "," + EVENTS_CTE + """,
w AS (SELECT customer_id, count(*) AS ev, count(DISTINCT session_id) AS se,
             count(*) FILTER (WHERE event_type = 'product_view') AS pv,
             count(*) FILTER (WHERE event_type = 'add_to_cart') AS ac
      FROM events_u WHERE event_day >= (SELECT max(event_day) FROM events_u) - INTERVAL 30 DAY GROUP BY 1),
raw AS (SELECT s.customer_id, 1.5 * coalesce(ev, 0) + 2 * coalesce(se, 0) + 3 * coalesce(pv, 0)
                 + 5 * coalesce(ac, 0) AS r
        FROM shoppers_cur s LEFT JOIN w USING (customer_id))
SELECT customer_id, round_even(CASE WHEN (SELECT max(r) FROM raw) > 0 THEN r / (SELECT max(r) FROM raw) * 100
                                    ELSE r END, 2) AS engagement FROM raw"""


def profile_features(inp: Inputs) -> DataFrame:
    """The four monitored features per current shopper (0 for non-buyers and the inactive)."""
    act = activity_30d(inp).select("customer_id", "engagement_score_30d")
    return inp.shopper_rfm.join(act, "customer_id", "left").select(
        "customer_id", "recency_days", "frequency", "monetary_total",
        F.coalesce("engagement_score_30d", F.lit(0)).alias("engagement_score_30d"))


def feature_profile(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Profile of the four key shopper features, appended to the profile history.

    The per-shopper features are persisted while the moments and the exact
    quantile jobs read them, then released once the snapshot is written; the
    result is read back from the written snapshot.
    """
    inp = Inputs(spark, data_dir, until=as_of)
    snap = (features.latest_day(inp.purchases, "transaction_day", "snapshot_date") if as_of is None
            else spark.range(1).select(F.lit(as_of).cast("date").alias("snapshot_date")))
    feats = profile_features(inp).persist()
    try:
        snap_date = snap.first().snapshot_date
        prof = monitor.feature_profile(feats).withColumn("snapshot_date", F.lit(snap_date))
        path = layer_path(spark, "monitoring", "feature_profile_history")
        append_snapshot(prof, path)
    finally:
        feats.unpersist()
    cols = ["feature_name", "mean", "stddev", "min", "p25", "median", "p75", "max", "snapshot_date"]
    return read_table(spark, path).filter(F.col("snapshot_date") == F.lit(snap_date)).select(*cols)


FEATURE_PROFILE_SQL = "WITH " + SHOPPER_RFM_CTE + "," + EVENTS_CTE + """,
eng AS (SELECT customer_id, sum(CASE event_type WHEN 'add_to_cart' THEN 10 WHEN 'product_view' THEN 5
                                    WHEN 'search' THEN 3 ELSE 1 END) AS e
        FROM events_u WHERE event_day >= (SELECT max(event_day) FROM events_u) - INTERVAL 30 DAY GROUP BY 1),
f AS (SELECT s.customer_id, CAST(recency_days AS DOUBLE) AS recency_days, CAST(frequency AS DOUBLE) AS frequency,
             monetary_total, CAST(coalesce(e, 0) AS DOUBLE) AS engagement_score_30d
      FROM shopper_rfm s LEFT JOIN eng USING (customer_id)),
l AS (UNPIVOT f ON recency_days, frequency, monetary_total, engagement_score_30d
      INTO NAME feature_name VALUE value)
SELECT feature_name, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS p75, max(value) AS max,
       (SELECT max(transaction_day) FROM purchases_done) AS snapshot_date
FROM l GROUP BY feature_name"""


def performance_monitoring(spark: SparkSession, data_dir: str, scored: DataFrame) -> DataFrame:
    """Append today's feature profile, calibration of the scores and business figures to their histories.

    ``scored`` has each shopper's churn probability and band.  Returns the histories with the rows that today has.
    """
    inp = Inputs(spark, data_dir)
    day = feature_profile(spark, data_dir).first().snapshot_date
    for name, table in (("churn_calibration_history", monitor.churn_calibration(inp.churn_labels, scored)),
                        ("business_kpi_history", business_kpis(spark, data_dir))):
        append_snapshot(table.withColumn("snapshot_date", F.lit(day)), layer_path(spark, "monitoring", name))
    names = ("feature_profile_history", "churn_calibration_history", "business_kpi_history")
    rows = [(name, day, read_table(spark, layer_path(spark, "monitoring", name))
             .filter(F.col("snapshot_date") == F.lit(day)).count()) for name in names]
    return spark.createDataFrame(rows, "history string, snapshot_date date, records long")


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-feature profile with approximate quantiles, for very large shopper tables."""
    return monitor.approx_feature_profile(profile_features(Inputs(spark, data_dir)))


def campaign_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures, conversions and conversion percent per exposure month."""
    inp = Inputs(spark, data_dir)
    return monitor.campaign_monthly_trend(inp.exposures, inp.responses)


CAMPAIGN_MONTHLY_TREND_SQL = "WITH " + EXPOSURES_CTE + """,
conv AS (SELECT DISTINCT exposure_id FROM responses_u WHERE response_type = 'Purchase'),
t AS (SELECT strftime(exposure_date, '%Y-%m') AS year_month, count(*) AS exposures, count(c.exposure_id) AS conversions
      FROM exposures_u e LEFT JOIN conv c USING (exposure_id) GROUP BY 1)
SELECT year_month, exposures, conversions, conversions / exposures * 100 AS conversion_pct FROM t"""


def monthly_trend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly conversion rate with the previous month's and the change, latest 12 months."""
    return reports.monthly_trend_change(campaign_monthly_trend(spark, data_dir))


MONTHLY_TREND_CHANGE_SQL = CAMPAIGN_MONTHLY_TREND_SQL.replace(
    "SELECT year_month, exposures, conversions, conversions / exposures * 100 AS conversion_pct FROM t", """,
p AS (SELECT year_month, conversions / exposures * 100 AS conversion_pct FROM t),
l AS (SELECT year_month, conversion_pct, lag(conversion_pct) OVER (ORDER BY year_month) AS prev_pct FROM p)
SELECT year_month, conversion_pct, prev_pct, conversion_pct - prev_pct AS change
FROM l ORDER BY year_month DESC LIMIT 12""")


def _kpis(inp: Inputs) -> DataFrame:
    return monitor.business_kpis(inp.shoppers, inp.purchases, clean.one_per_key(inp.raw("web_events"), "event_id"))


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs as one row, appended to the KPI history with its date."""
    inp = Inputs(spark, data_dir)
    k = _kpis(inp)
    snap = features.latest_day(inp.purchases, "transaction_day", "snapshot_date")
    append_snapshot(k.crossJoin(F.broadcast(snap)), layer_path(spark, "monitoring", "kpi_history"))
    return k


BUSINESS_KPIS_SQL = "WITH " + SHOPPERS_CTE + "," + PURCHASES_CTE + """,
s AS (SELECT count(*) AS total_customers, count(*) FILTER (WHERE account_status = 'Active') AS active_customers,
             count(*) FILTER (WHERE account_status = 'Churned') AS churned_customers FROM shoppers_cur),
p AS (SELECT coalesce(sum(total_amount), 0.0) AS total_revenue, count(*) AS tx FROM purchases_done),
e AS (SELECT count(DISTINCT event_id) AS total_events FROM web_events)
SELECT total_customers, active_customers, churned_customers,
       CASE WHEN total_customers = 0 THEN 0.0 ELSE churned_customers / total_customers * 100 END AS churn_pct,
       total_revenue, CASE WHEN total_customers = 0 THEN 0.0 ELSE total_revenue / total_customers END
         AS revenue_per_customer,
       CASE WHEN tx = 0 THEN 0.0 ELSE total_revenue / tx END AS avg_order_value, total_events
FROM s, p, e"""


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest KPI snapshot as four metric rows with each one's share of all customers."""
    return reports.executive_kpis(_kpis(Inputs(spark, data_dir)))


def population_stability(spark: SparkSession, data_dir: str, expected_year: int = 2024,
                         actual_year: int = 2025) -> DataFrame:
    """PSI of per-buyer yearly spend between two years, with a stability band."""
    p = Inputs(spark, data_dir).purchases

    def spend(year):
        return (p.filter(F.year("transaction_day") == year).groupBy("customer_id")
                .agg(F.sum("total_amount").alias("monetary_total")))
    return monitor.population_stability(spend(expected_year), spend(actual_year), "monetary_total")


POPULATION_STABILITY_SQL = "WITH " + PURCHASES_CTE + """,
e AS (SELECT customer_id, sum(total_amount) AS v FROM purchases_done WHERE year(transaction_day) = 2024 GROUP BY 1),
a AS (SELECT customer_id, sum(total_amount) AS v FROM purchases_done WHERE year(transaction_day) = 2025 GROUP BY 1),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM e),
be AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(greatest(floor((v - lo) / ((hi - lo) / 10)), 0), 9) END AS b
       FROM e, r),
ba AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(greatest(floor((v - lo) / ((hi - lo) / 10)), 0), 9) END AS b
       FROM a, r),
se AS (SELECT b, count(*) / (SELECT count(*) FROM e) AS s FROM be GROUP BY b),
sa AS (SELECT b, count(*) / (SELECT count(*) FROM a) AS s FROM ba GROUP BY b),
g AS (SELECT range AS b FROM range(10)),
j AS (SELECT coalesce(se.s, 0.0001) AS es, coalesce(sa.s, 0.0001) AS as_ FROM g
      LEFT JOIN se ON se.b = g.b LEFT JOIN sa ON sa.b = g.b),
psi AS (SELECT sum((as_ - es) * ln(as_ / es)) AS psi FROM j)
SELECT psi, CASE WHEN psi < 0.1 THEN 'stable' WHEN psi < 0.25 THEN 'moderate' ELSE 'significant' END AS band
FROM psi"""


def quarter_end_moments(inp: Inputs, year: int = 2025) -> DataFrame:
    """Mean and sample deviation of the four features at each quarter-end of ``year``.

    Each snapshot sees only data dated on or before its quarter-end, as ``feature_profile`` with that date does: shopper
    revisions updated by then, purchases and web events dated by then.  Every table is read once for all snapshots: a
    shopper's row gathers the figures of each.
    """
    ends = [dt.date(year, 3, 31), dt.date(year, 6, 30), dt.date(year, 9, 30), dt.date(year, 12, 31)]
    day = lambda end: F.lit(end).cast("date")
    known = inp.raw("shoppers").filter("customer_id is not null").groupBy("customer_id").agg(
        F.min(utc_date("updated_at")).alias("since"))
    by = lambda end, value: F.when(F.col("transaction_day") <= day(end), value)
    bought = inp.purchases.filter(F.col("transaction_day") <= day(ends[-1])).groupBy("customer_id").agg(*[
        F.struct(F.datediff(day(end), F.max(by(end, F.col("transaction_day")))).alias("recency_days"),
                 F.count(by(end, F.lit(1))).alias("frequency"),
                 F.sum(by(end, F.col("total_amount"))).alias("monetary_total")).alias(f"bought{i}")
        for i, end in enumerate(ends)])
    recent = lambda end: F.col("event_day").between(F.date_sub(day(end), 30), day(end))
    # Repeated events are equal, so those outside all windows can go first.
    events = inp.raw("web_events").withColumn("event_day", utc_date("event_date"))
    events = clean.unique_events(events.filter(reduce(Column.__or__, [recent(end) for end in ends])))
    active = events.groupBy("customer_id").agg(*[
        F.sum(F.when(recent(end), event_value("event_type"))).alias(f"active{i}") for i, end in enumerate(ends)])
    each = F.array(*[F.struct(day(end).alias("snapshot_date"), F.col(f"bought{i}").alias("bought"),
                              F.col(f"active{i}").alias("engagement_score_30d")) for i, end in enumerate(ends)])
    rows = (known.join(bought, "customer_id", "left").join(active, "customer_id", "left")
            .select("since", F.explode(each).alias("s")).filter("since <= s.snapshot_date")
            .select("s.snapshot_date", "s.bought.*", "s.engagement_score_30d"))
    long = rows.select("snapshot_date", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature_name"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value"))
        for c in monitor.PROFILE_FEATURES])))
    return long.groupBy("snapshot_date", "feature_name").agg(F.avg("value").alias("mean"),
                                                             F.stddev_samp("value").alias("stddev"))


def mean_shift_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised mean shift per feature between the first and last 2025 quarter-end profile."""
    return monitor.mean_shift_drift(quarter_end_moments(Inputs(spark, data_dir)))


def campaign_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign results board ordered by lift."""
    e = Experiment(spark, data_dir)
    return reports.campaign_scoreboard(e.lift, e.verdicts)


def roas_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive campaigns ranked by ROAS with a return class."""
    e = Experiment(spark, data_dir)
    return reports.roas_ranking(e.roas, e.verdicts)


# Significance at 5% for one degree of freedom: chi-square above its 0.95 quantile.
CHI2_CRITICAL_95 = 3.841458820694124

VERDICT_CTE = DATASET_CTE + f""",
cells AS (SELECT campaign_id,
                 CAST(count(*) FILTER (WHERE arm = 'Control' AND has_conversion = 1) AS DOUBLE) AS a,
                 CAST(count(*) FILTER (WHERE arm = 'Control' AND has_conversion = 0) AS DOUBLE) AS b,
                 CAST(count(*) FILTER (WHERE arm = 'Treatment' AND has_conversion = 1) AS DOUBLE) AS c,
                 CAST(count(*) FILTER (WHERE arm = 'Treatment' AND has_conversion = 0) AS DOUBLE) AS d
          FROM ds GROUP BY 1 HAVING count(*) FILTER (WHERE arm = 'Control') > 0
                                AND count(*) FILTER (WHERE arm = 'Treatment') > 0),
chi AS (SELECT campaign_id, CASE WHEN a + c = 0 OR b + d = 0 THEN 0.0
             ELSE (a+b+c+d) * pow(greatest(abs(a*d - b*c) - (a+b+c+d)/2, 0), 2) / ((a+b)*(c+d)*(a+c)*(b+d)) END AS x
        FROM cells),
verd AS (SELECT l.*, chi.x > {CHI2_CRITICAL_95} AS significant,
                CASE WHEN chi.x > {CHI2_CRITICAL_95} AND lift_pct > 10 THEN 'Strong Positive'
                     WHEN chi.x > {CHI2_CRITICAL_95} AND lift_pct > 0 THEN 'Positive'
                     WHEN chi.x > {CHI2_CRITICAL_95} AND lift_pct < 0 THEN 'Negative'
                     ELSE 'Not Significant' END AS verdict
         FROM lift l LEFT JOIN chi USING (campaign_id))"""

EXPERIMENT_VERDICT_SQL = "WITH " + VERDICT_CTE + "\nSELECT campaign_id, lift_pct, significant, verdict FROM verd"

CAMPAIGN_SCOREBOARD_SQL = "WITH " + VERDICT_CTE + """
SELECT campaign_id, control_rate, treatment_rate, lift_pct, uplift_absolute, incremental_revenue, significant,
       verdict, CASE WHEN verdict IN ('Strong Positive', 'Positive') THEN 'winner'
                     WHEN verdict = 'Negative' THEN 'loser' ELSE 'inconclusive' END AS status
FROM verd ORDER BY lift_pct DESC NULLS LAST, campaign_id"""

ROAS_RANKING_SQL = "WITH " + VERDICT_CTE + """,
roas AS (SELECT v.campaign_id, round(v.incremental_revenue / c.budget, 2) AS roas,
                round((v.incremental_revenue - c.budget) / c.budget * 100, 2) AS roi_pct
         FROM verd v JOIN campaigns_u c USING (campaign_id)
         WHERE v.verdict IN ('Strong Positive', 'Positive') AND c.budget <> 0
           AND v.incremental_revenue IS NOT NULL)
SELECT campaign_id, roas, roi_pct,
       CASE WHEN roas >= 3 THEN 'Excellent' WHEN roas >= 2 THEN 'Good' WHEN roas >= 1 THEN 'Breakeven'
            ELSE 'Loss' END AS roas_class,
       CAST(row_number() OVER (ORDER BY roas DESC, campaign_id) AS INTEGER) AS rank
FROM roas"""

EXPERIMENT_SUMMARY_SQL = "WITH " + VERDICT_CTE + """,
j AS (SELECT v.*, c.budget FROM verd v LEFT JOIN campaigns_u c USING (campaign_id)),
t AS (SELECT count(*) AS campaigns, count(*) FILTER (WHERE significant) AS significant_campaigns,
             count(*) FILTER (WHERE verdict IN ('Strong Positive', 'Positive')) AS positive_campaigns,
             coalesce(sum(budget), 0.0) AS total_budget,
             coalesce(sum(incremental_revenue), 0.0) AS total_incremental_revenue FROM j)
SELECT *, CASE WHEN total_budget = 0 THEN 0.0 ELSE total_incremental_revenue / total_budget END AS overall_roas,
       CASE WHEN total_budget = 0 THEN 0.0 ELSE (total_incremental_revenue - total_budget) / total_budget * 100 END
         AS overall_roi_pct
FROM t"""
