"""Layered batch pipeline jobs: raw landing, silver cleaning, gold features, quality.

Jobs write their tables under the warehouse root (``spark.cartwheel.warehouse``,
else ``spark.sql.warehouse.dir``) and return a small report DataFrame.  Counts
for the reports are taken from the written tables, so the cleaning plans are not
run a second time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import clean, quality
from cartwheel.plans import customers
from cartwheel.plans.inputs import Inputs
from cartwheel.session import layer_path
from cartwheel.sources.compact import compact_clustered
from cartwheel.sources.tables import RAW_SCHEMAS, SOURCE_TABLES, publish_table, read_raw, write_table

# Retention band per silver table; every other table must keep 99-100% of its rows.
RETENTION_BANDS = {"purchases": (0.50, 0.70)}

# Some 250 MB of compressed purchases.
ROWS_PER_FILE = 5_000_000

# Primary key of each source table.
KEYS = {"shoppers": "customer_id", "products": "product_id", "purchases": "transaction_id",
        "campaigns": "campaign_id", "campaign_exposures": "exposure_id", "campaign_responses": "response_id",
        "web_events": "event_id"}


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the seven source tables unchanged (declared schemas) and report their sizes.

    Every table is read and checked for missing declared columns before anything
    is written.  A rerun publishes the same tables again.
    """
    tables = {n: read_raw(spark, data_dir, n) for n in SOURCE_TABLES}
    rows = []
    for name, df in tables.items():
        landed = publish_table(df.withColumn("ingested_at", F.current_timestamp()), layer_path(spark, "raw", name))
        rows.append((name, landed.count(), len(RAW_SCHEMAS[name].fields)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def silver_tables(inp: Inputs) -> dict[str, tuple[DataFrame, list[str]]]:
    """The seven cleaned tables and the columns that each is partitioned by."""
    raw = inp.raw
    return {
        "shoppers": (clean.clean_customers(raw("shoppers"), processed_at=True), []),
        "products": (clean.clean_products(raw("products"), processed_at=True), []),
        "purchases": (clean.clean_transactions(raw("purchases"), processed_at=True), ["year", "month"]),
        "campaigns": (clean.clean_campaigns(raw("campaigns"), processed_at=True), []),
        "campaign_exposures": (clean.clean_exposures(raw("campaign_exposures"), processed_at=True), []),
        "campaign_responses": (clean.clean_responses(raw("campaign_responses"), processed_at=True), []),
        "web_events": (clean.clean_events(raw("web_events"), processed_at=True), ["event_date_only"]),
    }


def silver_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the seven raw tables into silver and report row retention per table.

    Writes each silver table (with ``processed_at``) and the report: one row per table
    with rows in and out, retention and whether it lies in its band.
    """
    return _refresh_silver(Inputs(spark, data_dir))[0]


def _refresh_silver(inp: Inputs) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The retention report and the silver tables, as written."""
    tables = {name: publish_table(df, layer_path(inp.spark, "silver", name), parts)
              for name, (df, parts) in silver_tables(inp).items()}
    counts = [(name, inp.raw(name).count(), table.count()) for name, table in tables.items()]
    report = quality.retention_report(inp.spark, counts, RETENTION_BANDS)
    return publish_table(report, layer_path(inp.spark, "monitoring", "silver_retention")), tables


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver refresh gated on retention and key nulls: raises listing every failure."""
    report, tables = _refresh_silver(Inputs(spark, data_dir))
    failures = [f"retention {r.table_name}: {r.retention:.4f} rows_out/rows_in"
                for r in report.filter(~F.col("passed")).collect()]
    for name, key in KEYS.items():
        n = quality.null_check(tables[name], [key], name).first().nulls
        if n:
            failures.append(f"nulls {name}.{key}: {n}")
    quality.quality_gate(failures)
    return report


def gold_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the gold shopper feature and churn label tables, gated on cardinality."""
    inp = Inputs(spark, data_dir)
    written = publish_table(customers.gold_features(inp), layer_path(spark, "gold", "customer_features"))
    labels = publish_table(
        written.select("customer_id", "churn_label", "churn_risk_category", "recency_days", "frequency"),
        layer_path(spark, "gold", "churn_labels"))
    distinct = F.count_distinct("customer_id")
    n_shoppers = inp.raw("shoppers").agg(distinct).first()[0]
    features = written.agg(F.count("*"), distinct).first()
    quality.quality_gate(quality.cardinality_check(n_shoppers, {
        "customer_features": features[0], "customer_features distinct ids": features[1], "churn_labels": labels.count()}))
    return written.select(*customers.GOLD_COLUMNS)


def transaction_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing, violating and dropped per data-quality rule on raw purchases.

    Fails before writing if a fail rule is violated; writes the rows passing all
    drop rules.
    """
    raw = read_raw(spark, data_dir, "purchases")
    metrics = quality.expectation_metrics(raw)
    kept = quality.apply_expectations(raw, metrics=metrics)
    write_table(kept, layer_path(spark, "silver", "purchases_expected"))
    return metrics


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw purchase rows with the first reason they fail, written to quarantine."""
    raw = read_raw(spark, data_dir, "purchases")
    q = quality.quarantine(raw).select("transaction_id", "customer_id", "product_id", "total_amount", "created_at",
                                       "quarantine_reason")
    return publish_table(q, layer_path(spark, "quarantine", "purchases"))


def row_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of transaction: rows, rows scoring 100 and the mean row score."""
    scored = quality.row_quality_score(read_raw(spark, data_dir, "purchases"))
    return (scored.groupBy(F.to_date("transaction_date").alias("transaction_day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("quality_score") == 100).alias("good_rows"),
                 F.avg("quality_score").alias("mean_score")))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of shoppers per rule-based churn risk category."""
    return quality.class_distribution(Inputs(spark, data_dir).churn_labels, "churn_risk_category")


def compact_purchases_by_customer(spark: SparkSession, data_dir: str, num_files: int | None = None) -> DataFrame:
    """Rewrite raw purchases into customer-range clustered files at a new location.

    Files have about ``ROWS_PER_FILE`` rows at every size of the table, except that a customer is never split.
    """
    raw = read_raw(spark, data_dir, "purchases")
    n = num_files or -(-raw.count() // ROWS_PER_FILE) or 1
    path = layer_path(spark, "maintenance", f"purchases_by_customer_{uuid.uuid4().hex[:8]}")
    compact_clustered(raw, path, ["customer_id"], n)
    return spark.read.parquet(path)


TRANSACTION_EXPECTATIONS_SQL = """
WITH r AS (SELECT * FROM (VALUES
  ('valid_customer', 'drop'), ('valid_amount', 'drop'), ('valid_product', 'drop'),
  ('amount_range', 'warn'), ('quantity_positive', 'warn'), ('key_present', 'fail')) v(rule, action)),
c AS (
  SELECT unnest(['valid_customer', 'valid_amount', 'valid_product', 'amount_range', 'quantity_positive',
                 'key_present']) AS rule,
         unnest([count(*) FILTER (WHERE customer_id IS NOT NULL AND trim(customer_id) <> ''),
                 count(*) FILTER (WHERE total_amount > 0 AND total_amount < 100000),
                 count(*) FILTER (WHERE product_id IS NOT NULL),
                 count(*) FILTER (WHERE total_amount >= 1 AND total_amount <= 10000),
                 count(*) FILTER (WHERE quantity >= 1),
                 count(*) FILTER (WHERE transaction_id IS NOT NULL)]) AS passed,
         count(*) AS total
  FROM purchases)
SELECT rule, action, passed, total - passed AS violated,
       CASE WHEN action = 'drop' THEN total - passed ELSE 0 END AS dropped
FROM r JOIN c USING (rule)"""

QUARANTINE_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT transaction_id, customer_id, product_id, total_amount, created_at,
         CASE WHEN customer_id IS NULL OR trim(customer_id) = '' THEN 'missing_customer_id'
              WHEN total_amount <= 0 THEN 'invalid_amount_zero_negative'
              WHEN total_amount >= 100000 THEN 'invalid_amount_too_high'
              WHEN product_id IS NULL THEN 'missing_product_id' END AS quarantine_reason
  FROM purchases) WHERE quarantine_reason IS NOT NULL"""

ROW_QUALITY_SCORE_SQL = """
SELECT CAST(timezone('UTC', transaction_date) AS DATE) AS transaction_day, count(*) AS rows,
       count(*) FILTER (WHERE q = 100) AS good_rows, avg(q) AS mean_score
FROM (SELECT *, CASE WHEN customer_id IS NOT NULL AND product_id IS NOT NULL AND total_amount > 0
                      AND total_amount < 10000 THEN 100 ELSE 0 END AS q FROM purchases)
GROUP BY 1"""

CLASS_DISTRIBUTION_SQL = "WITH " + customers.SHOPPER_RFM_CTE + """
SELECT churn_risk_category, count(*) AS customers, count(*) * 100.0 / (SELECT count(*) FROM risk) AS pct
FROM risk GROUP BY 1"""
