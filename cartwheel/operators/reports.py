"""Dashboard reports over scored shoppers and campaign results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_churn_risk(scored: DataFrame, n: int = 100) -> DataFrame:
    """Active 'High'-band shoppers, by probability, then value score (desc), then id."""
    return (scored.filter((F.col("account_status") == "Active") & (F.col("band") == "High"))
            .orderBy(F.desc("churn_probability"), F.desc("value_score"), F.asc("customer_id")).limit(n))


def risk_by_segment(scored: DataFrame) -> DataFrame:
    return scored.groupBy("segment", "band").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("churn_probability").alias("avg_probability"),
        F.avg("value_score").alias("avg_value_score"), F.sum("monetary_total").alias("revenue_at_risk"))


def rfm_by_segment(active_buyers: DataFrame) -> DataFrame:
    return active_buyers.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"), F.avg("monetary_total").alias("avg_monetary_total"),
        F.sum("monetary_total").alias("revenue"), F.avg("churn_probability").alias("avg_churn_probability"),
        F.avg("engagement").alias("avg_engagement"))


def contact_list(scored: DataFrame, n: int = 100, min_propensity: float = 0.7) -> DataFrame:
    return (scored.filter((F.col("band") == "High") & (F.col("propensity") > min_propensity))
            .orderBy(F.desc("value_score"), F.asc("customer_id")).limit(n)
            .select("customer_id", "churn_probability", "propensity", "value_score"))


def campaign_triggers(scored: DataFrame, min_value: float = 70.0, n: int = 10) -> DataFrame:
    """Outbox rows of retention triggers for valuable high-risk shoppers, with a JSON payload."""
    t = (scored.filter((F.col("band") == "High") & (F.col("value_score") >= min_value))
         .orderBy(F.desc("value_score"), F.asc("customer_id")).limit(n)
         .select("customer_id", F.lit("high_churn_risk").alias("event_type"),
                 F.lit("retention_campaign").alias("action"), "churn_probability", "value_score"))
    return t.withColumn("payload", F.to_json(F.struct("customer_id", "event_type", "action", "churn_probability",
                                                      "value_score")))


def campaign_scoreboard(lift: DataFrame, verdicts: DataFrame) -> DataFrame:
    j = lift.join(verdicts.select("campaign_id", "significant", "verdict"), "campaign_id", "left")
    status = (F.when(F.col("verdict").isin("Strong Positive", "Positive"), "winner")
               .when(F.col("verdict") == "Negative", "loser").otherwise("inconclusive"))
    return (j.select("campaign_id", "control_rate", "treatment_rate", "lift_pct", "uplift_absolute",
                     "incremental_revenue", "significant", "verdict", status.alias("status"))
            .orderBy(F.desc_nulls_last("lift_pct"), "campaign_id"))


def roas_ranking(roas: DataFrame, verdicts: DataFrame) -> DataFrame:
    j = (roas.join(verdicts.select("campaign_id", "verdict"), "campaign_id")
         .filter(F.col("verdict").isin("Strong Positive", "Positive") & F.col("roas").isNotNull()))
    cls = (F.when(F.col("roas") >= 3, "Excellent").when(F.col("roas") >= 2, "Good")
            .when(F.col("roas") >= 1, "Breakeven").otherwise("Loss"))
    w = Window.orderBy(F.desc("roas"), "campaign_id")  # positive campaigns only: one row per campaign
    return j.select("campaign_id", "roas", "roi_pct", cls.alias("roas_class"),
                    F.row_number().over(w).alias("rank"))


def executive_kpis(kpis: DataFrame) -> DataFrame:
    """Four metric rows from a one-row KPI table, each with its share of all customers as text."""
    tc = F.col("total_customers")

    def share(v):
        return F.when(tc != 0, F.concat(F.format_number(F.round(v / tc * 100, 1), 1), F.lit("%")))
    rows = F.array(
        F.struct(F.lit("Total Customers").alias("metric"), tc.cast("double").alias("value"),
                 share(tc).alias("share_pct")),
        F.struct(F.lit("Active Customers").alias("metric"), F.col("active_customers").cast("double").alias("value"),
                 share(F.col("active_customers")).alias("share_pct")),
        F.struct(F.lit("Churned Customers").alias("metric"),
                 F.col("churned_customers").cast("double").alias("value"),
                 share(F.col("churned_customers")).alias("share_pct")),
        F.struct(F.lit("Total Revenue").alias("metric"), F.round("total_revenue", 0).alias("value"),
                 F.lit(None).cast("string").alias("share_pct")))
    return kpis.select(F.inline(rows))


def monthly_trend_change(trend: DataFrame, n: int = 12) -> DataFrame:
    """Conversion rate with the previous month's rate; the latest ``n`` months after the lag.

    ``trend`` has one row per month, so the single-partition window holds at most
    a few hundred rows regardless of data size.
    """
    w = Window.orderBy("year_month")
    t = trend.select("year_month", "conversion_pct", F.lag("conversion_pct").over(w).alias("prev_pct"))
    t = t.withColumn("change", F.col("conversion_pct") - F.col("prev_pct"))
    return t.orderBy(F.desc("year_month")).limit(n)
