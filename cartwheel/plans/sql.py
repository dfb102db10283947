"""Reusable DuckDB SQL fragments for the reference queries kept beside each job.

Each job module holds, as top-level constants, SQL that states what its job
returns over the raw tables registered as views under their own names.  The
tests run these in DuckDB and compare them with the Spark jobs.
"""

# Shoppers: current row per customer_id.
SHOPPERS_CTE = """
shoppers_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) AS rn
    FROM shoppers WHERE customer_id IS NOT NULL) WHERE rn = 1)"""

# Completed purchases: latest version per transaction_id, status exactly Completed.
PURCHASES_CTE = """
purchases_done AS (
  SELECT *, CAST(timezone('UTC', transaction_date) AS DATE) AS transaction_day FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) AS rn
    FROM purchases WHERE transaction_id IS NOT NULL) t
  WHERE rn = 1 AND status = 'Completed' AND customer_id IS NOT NULL)"""

RFM_CTE = PURCHASES_CTE + """,
rfm AS (
  SELECT customer_id,
         CAST((SELECT max(transaction_day) FROM purchases_done) - max(transaction_day) AS INTEGER) AS recency_days,
         count(*) AS frequency, sum(total_amount) AS monetary_total, avg(total_amount) AS monetary_avg,
         max(total_amount) AS monetary_max, min(total_amount) AS monetary_min,
         min(transaction_day) AS first_purchase_date, max(transaction_day) AS last_purchase_date,
         count(DISTINCT product_id) AS unique_products_purchased,
         sum(quantity) AS total_items_purchased,
         CAST(max(transaction_day) - min(transaction_day) AS INTEGER) AS customer_lifetime_days,
         CASE WHEN max(transaction_day) = min(transaction_day) THEN 0.0
              ELSE count(*) / CAST(max(transaction_day) - min(transaction_day) AS DOUBLE) END
           AS purchase_frequency_per_day
  FROM purchases_done GROUP BY customer_id)"""

SHOPPER_RFM_CTE = SHOPPERS_CTE + "," + RFM_CTE + """,
shopper_rfm AS (
  SELECT s.customer_id, s.segment, s.account_status, r.customer_id IS NOT NULL AS has_purchased,
         coalesce(r.recency_days, 0) AS recency_days, coalesce(r.frequency, 0) AS frequency,
         coalesce(r.monetary_total, 0.0) AS monetary_total
  FROM shoppers_cur s LEFT JOIN rfm r USING (customer_id)),
labels AS (
  SELECT *, CASE WHEN account_status = 'Churned' OR (recency_days > 90 AND frequency > 0) THEN 1 ELSE 0 END
              AS churn_label
  FROM shopper_rfm),
risk AS (
  SELECT *, CASE WHEN churn_label = 1 THEN 'Churned' WHEN recency_days > 60 THEN 'High Risk'
                 WHEN recency_days > 30 THEN 'Medium Risk' ELSE 'Low Risk' END AS churn_risk_category
  FROM labels)"""

EVENTS_CTE = """
events_u AS (
  SELECT DISTINCT ON (event_id) *, CAST(timezone('UTC', event_date) AS DATE) AS event_day
  FROM web_events WHERE event_id IS NOT NULL AND customer_id IS NOT NULL)"""

EXPOSURES_CTE = """
exposures_u AS (SELECT DISTINCT ON (exposure_id) * FROM campaign_exposures WHERE exposure_id IS NOT NULL),
responses_u AS (SELECT DISTINCT ON (response_id) * FROM campaign_responses WHERE response_id IS NOT NULL)"""
