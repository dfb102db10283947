"""Cleaning: raw (bronze) tables to silver tables.

Each cleaner keeps one row per primary key, drops null keys and derives the
columns later stages use.  De-duplication runs before any filter on another
column, because a transaction whose latest version is not Completed must be
dropped, not replaced by an older Completed version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.columns import age_group, event_value, price_tier, utc_date
from cartwheel.functions.keys import latest_per_key, one_per_key

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def _as_of(as_of) -> F.Column:
    return F.lit(as_of if as_of is not None else DEFAULT_AS_OF).cast("date")


def current_shoppers(raw: DataFrame) -> DataFrame:
    """One row per customer_id: the revision with the latest updated_at."""
    return latest_per_key(raw, "customer_id", "updated_at")


def clean_customers(raw: DataFrame, as_of=None, processed_at: bool = False) -> DataFrame:
    cur = current_shoppers(raw)
    out = cur.select(
        "customer_id",
        F.to_date("signup_date").alias("signup_date"),
        "age",
        age_group("age").alias("age_group"),
        "country", "segment", "account_status",
        F.datediff(_as_of(as_of), F.to_date("signup_date")).alias("customer_age_days"),
        (F.col("account_status") == "Active").cast("int").alias("_a"),
        (F.col("account_status") == "Churned").cast("int").alias("_c"),
    )
    out = (out.withColumn("is_active", F.coalesce("_a", F.lit(0)))
              .withColumn("is_churned", F.coalesce("_c", F.lit(0))).drop("_a", "_c"))
    return out.withColumn("processed_at", F.current_timestamp()) if processed_at else out


def clean_products(raw: DataFrame, processed_at: bool = False) -> DataFrame:
    p = one_per_key(raw, "product_id")
    margin = F.col("price") - F.col("cost")
    out = p.select(
        "product_id", "product_name", "category", "price",
        margin.alias("margin"),
        F.round(F.try_divide(margin, F.col("price")) * 100, 2).alias("margin_pct"),
        F.coalesce(F.col("stock_quantity") > 0, F.lit(False)).alias("is_in_stock"),
        price_tier("price").alias("price_tier"),
    )
    return out.withColumn("processed_at", F.current_timestamp()) if processed_at else out


def latest_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction_id: the latest delivered version (by created_at)."""
    return latest_per_key(raw, "transaction_id", "created_at")


def completed_purchases(raw: DataFrame) -> DataFrame:
    """Latest version of each transaction, kept when exactly 'Completed' with a customer.

    Adds ``transaction_day`` (UTC date).  This is the purchase set every feature,
    label and recommendation is built from.
    """
    t = latest_transactions(raw)
    return (t.filter((F.col("status") == "Completed") & F.col("customer_id").isNotNull())
             .withColumn("transaction_day", utc_date("transaction_date")))


def clean_transactions(raw: DataFrame, processed_at: bool = False) -> DataFrame:
    t = completed_purchases(raw)
    d = F.col("transaction_day")
    out = t.select(
        "transaction_id", "customer_id", "product_id",
        d.alias("transaction_date"), "quantity", "total_amount",
        F.year(d).alias("year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).cast("int").alias("is_weekend"),
    )
    return out.withColumn("processed_at", F.current_timestamp()) if processed_at else out


def clean_campaigns(raw: DataFrame, as_of=None, processed_at: bool = False) -> DataFrame:
    cp = one_per_key(raw, "campaign_id")
    s, e = F.to_date("start_date"), F.to_date("end_date")
    a = _as_of(as_of)
    out = cp.select(
        "campaign_id", "campaign_type", s.alias("start_date"), e.alias("end_date"),
        F.datediff(e, s).alias("duration_days"), "budget",
        ((s <= a) & (a <= e)).alias("is_active"),
    )
    return out.withColumn("processed_at", F.current_timestamp()) if processed_at else out


def treatment_group(flag: str = "is_control_group") -> F.Column:
    return F.when(F.col(flag), "Control").otherwise("Treatment")


def unique_exposures(raw: DataFrame) -> DataFrame:
    """One row per exposure_id (repeats of an exposure are identical)."""
    return one_per_key(raw, "exposure_id")


def clean_exposures(raw: DataFrame, processed_at: bool = False) -> DataFrame:
    ex = unique_exposures(raw).filter(F.col("campaign_id").isNotNull() & F.col("customer_id").isNotNull())
    out = ex.select("exposure_id", "campaign_id", "customer_id", "exposure_date", "channel",
                    treatment_group().alias("treatment_group"))
    return out.withColumn("processed_at", F.current_timestamp()) if processed_at else out


def unique_responses(raw: DataFrame) -> DataFrame:
    return one_per_key(raw, "response_id")


def clean_responses(raw: DataFrame, processed_at: bool = False) -> DataFrame:
    r = unique_responses(raw)
    out = r.select("response_id", "exposure_id", "campaign_id", "customer_id", "response_date",
                   "response_type", "response_value",
                   F.coalesce((F.col("response_type") == "Purchase").cast("int"), F.lit(0)).alias("is_conversion"))
    return out.withColumn("processed_at", F.current_timestamp()) if processed_at else out


def unique_events(raw: DataFrame) -> DataFrame:
    """One row per event_id of an identified shopper."""
    return one_per_key(raw, "event_id").filter(F.col("customer_id").isNotNull())


def clean_events(raw: DataFrame, processed_at: bool = False) -> DataFrame:
    ev = unique_events(raw)
    out = ev.select(
        "event_id", "customer_id", "event_type",
        utc_date("event_date").alias("event_date_only"),
        F.hour("event_date").alias("event_hour"),
        "product_id", "session_id",
        F.coalesce((F.col("device_type") == "Mobile").cast("int"), F.lit(0)).alias("is_mobile"),
        event_value("event_type").alias("event_value"),
    )
    return out.withColumn("processed_at", F.current_timestamp()) if processed_at else out
