"""Cleaning, feature and label jobs over the shopper and purchase tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import clean, features
from cartwheel.plans.inputs import Inputs
from cartwheel.plans.sql import (
    EVENTS_CTE, EXPOSURES_CTE, PURCHASES_CTE, RFM_CTE, SHOPPER_RFM_CTE, SHOPPERS_CTE)
from cartwheel.session import layer_path
from cartwheel.sources.tables import publish_table


# --- silver tables -------------------------------------------------------------------------

def clean_customers(spark: SparkSession, data_dir: str, as_of="2025-12-31") -> DataFrame:
    """Silver shoppers: one current row per shopper with age group, account age and flags."""
    return publish_table(
        clean.clean_customers(Inputs(spark, data_dir).raw("shoppers"), as_of, processed_at=True),
        layer_path(spark, "silver", "shoppers")).drop("processed_at")


CLEAN_CUSTOMERS_SQL = "WITH " + SHOPPERS_CTE + """
SELECT customer_id, CAST(timezone('UTC', signup_date) AS DATE) AS signup_date, age,
       CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49'
            WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_group,
       country, segment, account_status,
       CAST(DATE '2025-12-31' - CAST(timezone('UTC', signup_date) AS DATE) AS INTEGER) AS customer_age_days,
       CASE WHEN account_status = 'Active' THEN 1 ELSE 0 END AS is_active,
       CASE WHEN account_status = 'Churned' THEN 1 ELSE 0 END AS is_churned
FROM shoppers_cur"""


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver products: margin, margin percent, stock flag and price tier."""
    return publish_table(
        clean.clean_products(Inputs(spark, data_dir).raw("products"), processed_at=True),
        layer_path(spark, "silver", "products")).drop("processed_at")


CLEAN_PRODUCTS_SQL = """
SELECT product_id, product_name, category, price, price - cost AS margin,
       CASE WHEN price = 0 THEN NULL ELSE round((price - cost) / price * 100, 2) END AS margin_pct,
       coalesce(stock_quantity > 0, false) AS is_in_stock,
       CASE WHEN price < 50 THEN 'Budget' WHEN price < 200 THEN 'Mid-Range' WHEN price < 500 THEN 'Premium'
            ELSE 'Luxury' END AS price_tier
FROM products WHERE product_id IS NOT NULL"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver purchases: latest version of each completed transaction with calendar parts."""
    return publish_table(
        clean.clean_transactions(Inputs(spark, data_dir).raw("purchases"), processed_at=True),
        layer_path(spark, "silver", "purchases"), ["year", "month"]).drop("processed_at")


CLEAN_TRANSACTIONS_SQL = "WITH " + PURCHASES_CTE + """
SELECT transaction_id, customer_id, product_id, transaction_day AS transaction_date, quantity, total_amount,
       CAST(year(transaction_day) AS INTEGER) AS year, CAST(month(transaction_day) AS INTEGER) AS month,
       CAST(quarter(transaction_day) AS INTEGER) AS quarter,
       CAST(dayofweek(transaction_day) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN dayofweek(transaction_day) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM purchases_done"""


def clean_campaigns(spark: SparkSession, data_dir: str, as_of="2025-12-31") -> DataFrame:
    """Silver campaigns: dates, duration and whether running on the as-of date."""
    return clean.clean_campaigns(Inputs(spark, data_dir).raw("campaigns"), as_of)


CLEAN_CAMPAIGNS_SQL = """
SELECT campaign_id, campaign_type, CAST(timezone('UTC', start_date) AS DATE) AS start_date,
       CAST(timezone('UTC', end_date) AS DATE) AS end_date,
       CAST(CAST(timezone('UTC', end_date) AS DATE) - CAST(timezone('UTC', start_date) AS DATE) AS INTEGER)
         AS duration_days,
       budget,
       CAST(timezone('UTC', start_date) AS DATE) <= DATE '2025-12-31'
         AND DATE '2025-12-31' <= CAST(timezone('UTC', end_date) AS DATE) AS is_active
FROM campaigns WHERE campaign_id IS NOT NULL"""


def clean_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver exposures with a non-null campaign and shopper, labelled by arm."""
    return clean.clean_exposures(Inputs(spark, data_dir).raw("campaign_exposures"))


CLEAN_EXPOSURES_SQL = "WITH " + EXPOSURES_CTE + """
SELECT exposure_id, campaign_id, customer_id, exposure_date, channel,
       CASE WHEN is_control_group THEN 'Control' ELSE 'Treatment' END AS treatment_group
FROM exposures_u WHERE campaign_id IS NOT NULL AND customer_id IS NOT NULL"""


def clean_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver responses: one row per response with a conversion flag."""
    return clean.clean_responses(Inputs(spark, data_dir).raw("campaign_responses"))


CLEAN_RESPONSES_SQL = "WITH " + EXPOSURES_CTE + """
SELECT response_id, exposure_id, campaign_id, customer_id, response_date, response_type, response_value,
       CASE WHEN response_type = 'Purchase' THEN 1 ELSE 0 END AS is_conversion
FROM responses_u"""


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver web events: identified events with date, hour, mobile flag and engagement value."""
    return publish_table(
        clean.clean_events(Inputs(spark, data_dir).raw("web_events"), processed_at=True),
        layer_path(spark, "silver", "web_events"), ["event_date_only"]).drop("processed_at")


CLEAN_EVENTS_SQL = "WITH " + EVENTS_CTE + """
SELECT event_id, customer_id, event_type, event_day AS event_date_only,
       CAST(hour(timezone('UTC', event_date)) AS INTEGER) AS event_hour, product_id, session_id,
       CASE WHEN device_type = 'Mobile' THEN 1 ELSE 0 END AS is_mobile,
       CASE event_type WHEN 'add_to_cart' THEN 10 WHEN 'product_view' THEN 5 WHEN 'search' THEN 3 ELSE 1 END
         AS event_value
FROM events_u"""


# --- features and labels ---------------------------------------------------------------------

def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary features per buyer from completed purchases."""
    return Inputs(spark, data_dir).rfm


RFM_FEATURES_SQL = "WITH " + RFM_CTE + "\nSELECT * FROM rfm"


def behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web activity per shopper over 30/60/90-day windows ending at the latest event date."""
    return Inputs(spark, data_dir).behavior


def _behavior_sql(windows=(30, 60, 90)) -> str:
    cols = []
    for n in windows:
        w = f"event_day >= d - INTERVAL {n} DAY"
        cols += [
            f"count(*) FILTER (WHERE {w}) AS event_count_{n}d",
            f"count(DISTINCT session_id) FILTER (WHERE {w}) AS session_count_{n}d",
            f"coalesce(sum(CASE event_type WHEN 'add_to_cart' THEN 10 WHEN 'product_view' THEN 5 "
            f"WHEN 'search' THEN 3 ELSE 1 END) FILTER (WHERE {w}), 0) AS engagement_score_{n}d",
            f"count(*) FILTER (WHERE {w} AND event_type = 'page_view') AS page_views_{n}d",
            f"count(*) FILTER (WHERE {w} AND event_type = 'product_view') AS product_views_{n}d",
            f"count(*) FILTER (WHERE {w} AND event_type = 'add_to_cart') AS add_to_cart_{n}d",
            f"count(*) FILTER (WHERE {w} AND device_type = 'Mobile') AS mobile_events_{n}d",
            f"count(DISTINCT product_id) FILTER (WHERE {w}) AS unique_products_viewed_{n}d",
        ]
    return ("WITH " + EVENTS_CTE + """,
anchored AS (SELECT *, (SELECT max(event_day) FROM events_u) AS d FROM events_u)
SELECT customer_id, """ + ",\n       ".join(cols) + f"""
FROM anchored WHERE event_day >= d - INTERVAL {max(windows)} DAY GROUP BY customer_id""")


BEHAVIORAL_FEATURES_SQL = _behavior_sql()


def campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign exposure and response history per exposed shopper."""
    return Inputs(spark, data_dir).campaign_history


CAMPAIGN_HISTORY_SQL = "WITH " + EXPOSURES_CTE + """,
e AS (SELECT customer_id, count(*) AS total_campaigns_exposed,
             count(*) FILTER (WHERE NOT is_control_group) AS treatment_campaigns_count,
             count(*) FILTER (WHERE is_control_group) AS control_campaigns_count,
             count(DISTINCT campaign_id) AS unique_campaigns_exposed
      FROM exposures_u WHERE campaign_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT customer_id, count(*) AS total_responses,
             count(*) FILTER (WHERE response_type = 'Purchase') AS total_conversions,
             sum(response_value) AS total_response_value, avg(response_value) AS avg_response_value
      FROM responses_u WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, total_campaigns_exposed, treatment_campaigns_count, control_campaigns_count,
       unique_campaigns_exposed, coalesce(total_responses, 0) AS total_responses,
       coalesce(total_conversions, 0) AS total_conversions,
       coalesce(total_response_value, 0.0) AS total_response_value,
       coalesce(avg_response_value, 0.0) AS avg_response_value,
       coalesce(total_responses, 0) / total_campaigns_exposed AS response_rate,
       coalesce(total_conversions, 0) / total_campaigns_exposed AS conversion_rate
FROM e LEFT JOIN r USING (customer_id)"""


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based churn label and risk category for every shopper."""
    return Inputs(spark, data_dir).churn_labels


CHURN_LABELS_SQL = "WITH " + SHOPPER_RFM_CTE + """
SELECT customer_id, recency_days, frequency, churn_label, churn_risk_category FROM risk"""


def low_activity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second churn rule per buyer: long silence and few purchases."""
    return features.low_activity_label(Inputs(spark, data_dir).rfm)


LOW_ACTIVITY_LABEL_SQL = "WITH " + RFM_CTE + """
SELECT customer_id, recency_days, frequency,
       CASE WHEN recency_days > 90 AND frequency < 3 THEN 1 ELSE 0 END AS low_activity FROM rfm"""


def purchase_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each shopper bought in the 30 days up to the latest purchase date."""
    inp = Inputs(spark, data_dir)
    return features.purchase_label(inp.shoppers, inp.purchases)


PURCHASE_LABEL_SQL = "WITH " + SHOPPERS_CTE + "," + PURCHASES_CTE + """,
hit AS (SELECT DISTINCT customer_id FROM purchases_done
        WHERE transaction_day >= (SELECT max(transaction_day) FROM purchases_done) - INTERVAL 30 DAY)
SELECT s.customer_id, CASE WHEN h.customer_id IS NULL THEN 0 ELSE 1 END AS purchased_30d
FROM shoppers_cur s LEFT JOIN hit h USING (customer_id)"""


def redemption_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each buyer converted on a campaign in the 30 days up to the latest response."""
    inp = Inputs(spark, data_dir)
    return features.redemption_label(inp.rfm, inp.responses)


REDEMPTION_LABEL_SQL = "WITH " + RFM_CTE + "," + EXPOSURES_CTE + """,
hit AS (SELECT DISTINCT customer_id FROM responses_u
        WHERE response_type = 'Purchase'
          AND response_date >= (SELECT max(response_date) FROM responses_u) - INTERVAL 30 DAY)
SELECT r.customer_id, CASE WHEN h.customer_id IS NULL THEN 0 ELSE 1 END AS redeemed_30d
FROM rfm r LEFT JOIN hit h USING (customer_id)"""


def preferred_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exposed shopper's most frequent campaign channel (ties: alphabetically first)."""
    return features.preferred_channel(Inputs(spark, data_dir).exposures)


PREFERRED_CHANNEL_SQL = "WITH " + EXPOSURES_CTE + """,
c AS (SELECT customer_id, channel, count(*) AS n FROM exposures_u WHERE customer_id IS NOT NULL
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel) AS rk FROM c)
SELECT customer_id, channel AS preferred_channel, n AS exposures FROM r WHERE rk = 1"""


def dormant_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unredeemed loyalty balance and days since last redemption per buyer."""
    inp = Inputs(spark, data_dir)
    return features.dormant_balance(inp.rfm, inp.responses, inp.exposures)


DORMANT_BALANCE_SQL = "WITH " + RFM_CTE + "," + EXPOSURES_CTE + """,
red AS (SELECT customer_id, sum(coalesce(response_value, 0.0)) AS redeemed, max(response_date) AS last_red
        FROM responses_u WHERE response_type = 'Purchase' AND customer_id IS NOT NULL GROUP BY customer_id),
c AS (SELECT customer_id, channel, count(*) AS n FROM exposures_u WHERE customer_id IS NOT NULL GROUP BY ALL),
pc AS (SELECT customer_id, channel FROM (
         SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, channel) AS rk FROM c) WHERE rk = 1)
SELECT r.customer_id, r.monetary_total AS earned, coalesce(red.redeemed, 0.0) AS redeemed,
       greatest(r.monetary_total - coalesce(red.redeemed, 0.0), 0.0) AS balance,
       coalesce(CAST((SELECT max(response_date) FROM responses_u) - red.last_red AS INTEGER), 9999)
         AS days_since_redemption,
       pc.channel AS preferred_channel
FROM rfm r LEFT JOIN red USING (customer_id) LEFT JOIN pc USING (customer_id)"""


def revenue_at_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers and revenue per customer segment and rule-based churn-risk category."""
    inp = Inputs(spark, data_dir)
    lab = features.churn_labels(inp.shoppers, inp.rfm)
    base = lab.join(inp.shopper_rfm.select("customer_id", "segment", "monetary_total"), "customer_id")
    return (base.groupBy("segment", "churn_risk_category")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary_total").alias("revenue")))


REVENUE_AT_RISK_BY_SEGMENT_SQL = "WITH " + SHOPPER_RFM_CTE + """
SELECT segment, churn_risk_category, count(*) AS customers, sum(monetary_total) AS revenue
FROM risk GROUP BY ALL"""


def gold_features(inp: Inputs) -> DataFrame:
    """The gold shopper table with the churn label columns."""
    lab = features.churn_label(F.col("account_status"), F.col("recency_days"), F.col("frequency"))
    return (inp.feature_table.withColumn("churn_label", lab)
            .withColumn("churn_risk_category", features.churn_risk_category(F.col("churn_label"),
                                                                             F.col("recency_days"))))


GOLD_COLUMNS = ["customer_id", "has_purchased", "recency_days", "frequency", "monetary_total",
                "event_count_30d", "total_campaigns_exposed", "churn_label", "churn_risk_category"]

GOLD_FEATURE_REFRESH_SQL = "WITH " + SHOPPER_RFM_CTE + "," + EVENTS_CTE + "," + EXPOSURES_CTE + """,
ev AS (SELECT customer_id, count(*) AS event_count_30d FROM events_u
       WHERE event_day >= (SELECT max(event_day) FROM events_u) - INTERVAL 30 DAY GROUP BY customer_id),
ex AS (SELECT customer_id, count(*) AS total_campaigns_exposed FROM exposures_u
       WHERE customer_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, has_purchased, recency_days, frequency, monetary_total,
       coalesce(event_count_30d, 0) AS event_count_30d,
       coalesce(total_campaigns_exposed, 0) AS total_campaigns_exposed, churn_label, churn_risk_category
FROM risk LEFT JOIN ev USING (customer_id) LEFT JOIN ex USING (customer_id)"""
