"""What shoppers do over time: carts left behind, contacts on the way to a purchase, cohorts, and restated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import journeys
from cartwheel.plans.inputs import Inputs
from cartwheel.plans.sql import EXPOSURES_CTE, PURCHASES_CTE


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in carts and not bought since, with price and stock, for reminders."""
    inp = Inputs(spark, data_dir)
    left = journeys.abandoned_carts(inp.raw("web_events"), inp.purchases)
    stock = inp.products.select("product_id", "price", (F.col("stock_quantity") > 0).alias("is_in_stock"))
    return left.join(stock, "product_id", "left").select(
        "customer_id", "product_id", "added_at", "times_added", "price",
        F.coalesce("is_in_stock", F.lit(False)).alias("is_in_stock"))


ABANDONED_CARTS_SQL = "WITH " + PURCHASES_CTE + """,
cart AS (
  SELECT DISTINCT ON (event_id) * FROM web_events
  WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND event_id IS NOT NULL AND customer_id IS NOT NULL
    AND product_id IS NOT NULL),
latest AS (
  SELECT customer_id, product_id, max(event_date) AS added_at,
         arg_max(event_type, (event_date, event_id)) AS last_type,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS times_added
  FROM cart GROUP BY 1, 2)
SELECT l.customer_id, l.product_id, l.added_at, l.times_added, p.price, coalesce(p.stock_quantity > 0, false) AS is_in_stock
FROM latest l LEFT JOIN products p USING (product_id)
WHERE last_type = 'add_to_cart' AND NOT EXISTS (
  SELECT 1 FROM purchases_done d
  WHERE d.customer_id = l.customer_id AND d.product_id = l.product_id AND d.transaction_date >= l.added_at)"""


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions and their value per campaign channel, by first contact, by last contact and shared by all."""
    inp = Inputs(spark, data_dir)
    return journeys.channel_attribution(inp.exposures, inp.responses)


CHANNEL_ATTRIBUTION_SQL = "WITH " + EXPOSURES_CTE + """,
contacts AS (SELECT * FROM exposures_u WHERE NOT is_control_group AND campaign_id IS NOT NULL AND customer_id IS NOT NULL),
conversions AS (SELECT response_id, customer_id, response_date, coalesce(response_value, 0) AS value
                FROM responses_u WHERE response_type = 'Purchase'),
pairs AS (
  SELECT v.response_id, v.value, c.channel, count(*) OVER w AS n,
         row_number() OVER (w ORDER BY c.exposure_date, c.created_at, c.exposure_id) AS place
  FROM conversions v JOIN contacts c ON c.customer_id = v.customer_id
   AND c.exposure_date BETWEEN v.response_date - INTERVAL 30 DAY AND v.response_date
  WINDOW w AS (PARTITION BY v.response_id)),
credit AS (
  SELECT channel, count(DISTINCT response_id) AS conversions, coalesce(sum(value) FILTER (WHERE place = 1), 0) AS f,
         coalesce(sum(value) FILTER (WHERE place = n), 0) AS l, sum(value / n) AS s
  FROM pairs GROUP BY channel),
others AS (SELECT value FROM conversions WHERE response_id NOT IN (SELECT response_id FROM pairs))
SELECT channel, coalesce(conversions, 0) AS conversions, coalesce(f, 0.0) AS first_touch_value,
       coalesce(l, 0.0) AS last_touch_value, coalesce(s, 0.0) AS shared_value
FROM (SELECT DISTINCT channel FROM contacts) LEFT JOIN credit USING (channel)
UNION ALL SELECT 'unattributed', count(*), sum(value), sum(value), sum(value) FROM others HAVING count(*) > 0"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new buyers buy again in every later month, and what a buyer has brought in by then."""
    return journeys.cohort_retention(Inputs(spark, data_dir).purchases)


COHORT_RETENTION_SQL = "WITH " + PURCHASES_CTE + """,
monthly AS (
  SELECT customer_id, date_trunc('month', transaction_day)::DATE AS month, sum(total_amount) AS revenue
  FROM purchases_done GROUP BY 1, 2),
placed AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM monthly),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY 1),
grid AS (
  SELECT cohort_month, cohort_size, unnest(generate_series(cohort_month, (SELECT max(month) FROM monthly),
                                                           INTERVAL 1 MONTH))::DATE AS month FROM cohorts),
sums AS (SELECT cohort_month, month, count(*) AS active, sum(revenue) AS revenue FROM placed GROUP BY 1, 2)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       coalesce(active, 0) AS active_buyers, coalesce(active, 0) / cohort_size * 100 AS retention_pct,
       coalesce(revenue, 0.0) AS revenue,
       sum(coalesce(revenue, 0.0)) OVER (PARTITION BY cohort_month ORDER BY month) / cohort_size AS value_per_buyer
FROM grid LEFT JOIN sums USING (cohort_month, month)"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's deliveries changed the sales booked so far, and the revenue of earlier days among them."""
    return journeys.revenue_restatement(Inputs(spark, data_dir).raw("purchases"))


REVENUE_RESTATEMENT_SQL = """
WITH rows AS (SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS load_date,
                     CAST(timezone('UTC', transaction_date) AS DATE) AS day FROM purchases),
states AS (
  SELECT *, status = 'Completed' AND customer_id IS NOT NULL AS booked FROM rows
  QUALIFY row_number() OVER (PARTITION BY transaction_id, load_date ORDER BY created_at DESC) = 1),
steps AS (
  SELECT *, coalesce(lag(booked) OVER w, false) AS was, lag(total_amount) OVER w AS old_amount, lag(day) OVER w AS old_day
  FROM states WHERE transaction_id IS NOT NULL WINDOW w AS (PARTITION BY transaction_id ORDER BY load_date)),
changes AS (
  SELECT load_date, count(*) FILTER (WHERE booked AND NOT was) AS added, count(*) FILTER (WHERE was AND NOT booked) AS withdrawn,
         sum(CASE WHEN booked THEN total_amount ELSE 0 END - CASE WHEN was THEN old_amount ELSE 0 END) AS change,
         sum(CASE WHEN booked AND day < load_date THEN total_amount ELSE 0 END
             - CASE WHEN was AND old_day < load_date THEN old_amount ELSE 0 END) AS restated
  FROM steps GROUP BY 1)
SELECT load_date, records, coalesce(added, 0) AS added, coalesce(withdrawn, 0) AS withdrawn,
       round(coalesce(change, 0), 2) AS revenue_change, round(coalesce(restated, 0), 2) AS restated_revenue
FROM (SELECT load_date, count(*) AS records FROM rows GROUP BY 1) LEFT JOIN changes USING (load_date)"""
