"""Streaming feed jobs and shopper change tracking."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.models import CHURN_FEATURES, score as model_scores
from cartwheel.plans import models
from cartwheel.plans.inputs import Inputs
from cartwheel.sources.storage import materialize
from cartwheel.sources.tables import publish_table
from cartwheel.sources.versions import read_table
from cartwheel.streaming import changes, feed


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.read_feed_stream(spark, os.path.join(data_dir, "transaction_feed*.parquet"))


def _pipeline(spark: SparkSession, data_dir: str, name: str, rules) -> feed.FeedPipeline:
    """Take in and clean what has arrived since the last call; the first call starts the stream."""
    p = feed.FeedPipeline(spark, *feed.stream_folders(spark, name, data_dir), rules=rules)
    p.run(_feed(spark, data_dir))
    return p


def stream_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row once, parsed, with unparsable payloads kept as corrupt records."""
    p = feed.FeedPipeline(spark, *feed.stream_folders(spark, "ingest", data_dir))
    p.ingest(_feed(spark, data_dir))
    return p.raw().select("feed_offset", "source_file", "transaction_id", "customer_id", "product_id",
                          "amount_text", "quantity", "transaction_date_text", "corrupt_record")


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, enriched streamed transactions (first delivery per transaction)."""
    return _pipeline(spark, data_dir, "clean", feed.CLEAN_RULES).silver()


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-shopper metrics and value tier over cleaned streamed transactions."""
    return feed.customer_metrics(stream_clean_transactions(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, revenue, mean amount and distinct shoppers per month of streamed transactions."""
    return feed.monthly_revenue(stream_clean_transactions(spark, data_dir))


def streaming_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpointed feed ingestion with quarantine; per-shopper metrics over valid records."""
    p = _pipeline(spark, data_dir, "transactions", feed.STRICT_RULES)
    m = feed.customer_metrics(p.silver())
    return m.select("customer_id", "transaction_count", "total_revenue", "first_date", "last_date", "tier")


def streaming_daily_activity(spark: SparkSession, data_dir: str, watermark: str | None = None) -> DataFrame:
    """Per-shopper daily windows kept by a stateful streaming aggregate over the cleaned sink.

    Each batch rewrites only the days that it has records for.
    """
    p = _pipeline(spark, data_dir, "daily", feed.STRICT_RULES)
    silver_stream = spark.readStream.schema(feed.SILVER_SCHEMA).parquet(p.silver_path)
    agg = feed.daily_activity_stream(silver_stream, watermark)
    target = os.path.join(p.out, "daily_activity")

    (agg.writeStream.outputMode("update").foreachBatch(lambda batch, _: feed.merge_days(batch, target))
     .option("checkpointLocation", os.path.join(p.cp, "daily")).trigger(availableNow=True).start().awaitTermination())
    return read_table(spark, target).drop("day")


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and risk level of the shopper behind each streamed transaction.

    Every transaction is scored once, with the feature row its shopper has at that time, and logged with the model's
    inputs; a restart goes on after the last logged batch.
    """
    p = _pipeline(spark, data_dir, "score", feed.CLEAN_RULES)
    table, log = materialize(models.churn_training_table(Inputs(spark, data_dir))), os.path.join(p.out, "score_log")
    model = models.load_or_train_churn(spark, data_dir, table)
    current = publish_table(table.select("customer_id", *CHURN_FEATURES), os.path.join(p.out, "current_features"))

    def score(batch: DataFrame, batch_id: int) -> None:
        asked = batch.select("transaction_id", "customer_id").join(current, "customer_id", "left")
        answered = model_scores(model, asked.fillna(0, subset=CHURN_FEATURES))
        feed.write_batch(answered.select(
            "transaction_id", "customer_id", F.col("probability_1").alias("churn_probability"),
            risk_level(F.col("probability_1")).alias("risk_level"), F.to_json(F.struct(*CHURN_FEATURES)).alias("inputs"),
            F.current_timestamp().alias("scored_at")), log, batch_id)

    q = (spark.readStream.schema(feed.SILVER_SCHEMA).parquet(p.silver_path).writeStream.foreachBatch(score)
         .option("checkpointLocation", os.path.join(p.cp, "score")).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(log).select("transaction_id", "customer_id", "churn_probability", "risk_level")


def risk_level(probability: Column) -> Column:
    return F.when(probability > 0.7, "high").when(probability > 0.4, "medium").otherwise("low")


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of each shopper's segment and status with validity intervals."""
    return changes.segment_history(Inputs(spark, data_dir).raw("shoppers"))


def snapshot_changes(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Inserts, updates and deletes between the shopper snapshot before ``cutoff`` and now."""
    raw = Inputs(spark, data_dir).raw("shoppers")
    return changes.snapshot_changes(raw, cutoff)


FEED_CTE = """
parsed AS (
  SELECT feed_offset, payload,
         json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' AS ok FROM transaction_feed),
rec AS (
  SELECT feed_offset, json_extract_string(payload, '$.transaction_id') AS transaction_id,
         trim(json_extract_string(payload, '$.customer_id')) AS customer_id,
         json_extract_string(payload, '$.product_id') AS product_id,
         TRY_CAST(json_extract_string(payload, '$.amount') AS DOUBLE) AS amount,
         CAST(TRY_STRPTIME(json_extract_string(payload, '$.transaction_date'), '%Y-%m-%d') AS DATE)
           AS transaction_date
  FROM parsed WHERE ok),
firsts AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY feed_offset) AS rn FROM rec
  WHERE transaction_id IS NOT NULL) WHERE rn = 1),
clean AS (SELECT * FROM firsts WHERE customer_id IS NOT NULL AND customer_id <> '' AND transaction_date IS NOT NULL
                                 AND amount IS NOT NULL AND amount > 0),
strict AS (SELECT * FROM clean WHERE product_id IS NOT NULL AND amount < 100000)"""

STREAM_CLEAN_TRANSACTIONS_SQL = "WITH " + FEED_CTE + """
SELECT transaction_id, customer_id, product_id, amount, transaction_date,
       CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       CAST(quarter(transaction_date) AS INTEGER) AS quarter,
       CAST(dayofweek(transaction_date) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN amount < 50 THEN 'small' WHEN amount < 200 THEN 'medium' WHEN amount < 500 THEN 'large'
            ELSE 'very_large' END AS amount_category
FROM clean"""

CUSTOMER_METRICS_SQL = "WITH " + FEED_CTE + """
SELECT customer_id, count(*) AS transaction_count, sum(amount) AS total_revenue, avg(amount) AS avg_amount,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(DISTINCT product_id) AS unique_products, count(*) FILTER (WHERE amount > 100) AS high_value_count,
       CAST(max(transaction_date) - min(transaction_date) AS INTEGER) AS lifetime_days,
       CASE WHEN sum(amount) > 1000 THEN 'platinum' WHEN sum(amount) > 500 THEN 'gold'
            WHEN sum(amount) > 200 THEN 'silver' ELSE 'bronze' END AS tier
FROM clean GROUP BY customer_id"""

MONTHLY_REVENUE_SQL = "WITH " + FEED_CTE + """
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       count(*) AS transactions, sum(amount) AS revenue, avg(amount) AS avg_amount,
       count(DISTINCT customer_id) AS unique_customers
FROM clean GROUP BY 1, 2"""

STREAMING_TRANSACTIONS_SQL = "WITH " + FEED_CTE + """
SELECT customer_id, count(*) AS transaction_count, sum(amount) AS total_revenue,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       CASE WHEN sum(amount) > 1000 THEN 'platinum' WHEN sum(amount) > 500 THEN 'gold'
            WHEN sum(amount) > 200 THEN 'silver' ELSE 'bronze' END AS tier
FROM strict GROUP BY customer_id"""

STREAMING_DAILY_ACTIVITY_SQL = "WITH " + FEED_CTE + """
SELECT customer_id, CAST(transaction_date AS TIMESTAMP) AS window_start,
       CAST(transaction_date + INTERVAL 1 DAY AS TIMESTAMP) AS window_end,
       count(*) AS transaction_count, sum(amount) AS revenue, list_sort(list(product_id)) AS products
FROM strict GROUP BY customer_id, transaction_date"""
