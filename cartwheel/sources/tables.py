"""Declared schemas of the raw tables and the scans and writes around them.

Every raw table is read under its declared column names and types.  A missing
declared column fails the read before any job writes, instead of silently
becoming a column of nulls.  Extra columns in the files are ignored (pruned from
the Parquet scan).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources import versions

S, TS, D, L, DB, B = T.StringType(), T.TimestampType(), T.DateType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _schema(
        ("customer_id", S), ("signup_date", TS), ("age", L), ("gender", S), ("country", S), ("city", S),
        ("segment", S), ("avg_purchase_value", DB), ("account_status", S), ("email", S),
        ("created_at", TS), ("updated_at", TS)),
    "products": _schema(
        ("product_id", S), ("product_name", S), ("category", S), ("price", DB), ("cost", DB),
        ("stock_quantity", L), ("created_at", TS), ("updated_at", TS)),
    "purchases": _schema(
        ("transaction_id", S), ("customer_id", S), ("product_id", S), ("transaction_date", TS),
        ("quantity", L), ("unit_price", DB), ("total_amount", DB), ("payment_method", S), ("status", S),
        ("created_at", TS)),
    "campaigns": _schema(
        ("campaign_id", S), ("campaign_name", S), ("campaign_type", S), ("start_date", TS), ("end_date", TS),
        ("budget", DB), ("target_segment", S), ("discount_pct", L), ("created_at", TS)),
    "campaign_exposures": _schema(
        ("exposure_id", S), ("campaign_id", S), ("customer_id", S), ("exposure_date", D),
        ("is_control_group", B), ("channel", S), ("created_at", TS)),
    "campaign_responses": _schema(
        ("response_id", S), ("exposure_id", S), ("campaign_id", S), ("customer_id", S), ("response_date", D),
        ("response_type", S), ("response_value", DB), ("created_at", TS)),
    "web_events": _schema(
        ("event_id", S), ("customer_id", S), ("event_type", S), ("event_date", TS), ("product_id", S),
        ("session_id", S), ("device_type", S), ("created_at", TS)),
    "transaction_feed": _schema(
        ("feed_offset", L), ("source_file", S), ("arrived_at", TS), ("payload", S)),
    "churn_outcomes": _schema(
        ("customer_id", S), ("event_timestamp", TS), ("is_churned", L)),
    "cities": _schema(
        ("city", S), ("state", S), ("gdp_per_capita", L)),
}

# The seven source tables of the batch pipeline, in landing order.
SOURCE_TABLES = ("shoppers", "products", "purchases", "campaigns", "campaign_exposures",
                 "campaign_responses", "web_events")


class MissingColumnsError(ValueError):
    """A declared column is absent from the table being read."""


def check_columns(df: DataFrame, schema: T.StructType, name: str) -> None:
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{name}: missing declared columns {missing}")


def conform(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Select the declared columns, cast to their declared types."""
    check_columns(df, schema, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table ``{data_dir}/{name}.parquet`` under its declared schema."""
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return conform(df, RAW_SCHEMAS[name], name)


def read_raw_tables(spark: SparkSession, data_dir: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read several raw tables; every missing column is checked before returning."""
    return {n: read_raw(spark, data_dir, n) for n in names}


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Publish a layered table as Parquet and return the folder of the new version; earlier readers keep theirs."""
    return versions.publish(df, path, partition_by)


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a layered table and return it as written, with its columns in their first order."""
    written = df.sparkSession.read.schema(df.schema).parquet(write_table(df, path, partition_by))
    return written.select(*[F.col(f"`{c}`") for c in df.columns])


def append_snapshot(df: DataFrame, path: str, snapshot_col: str = "snapshot_date") -> None:
    """Append a dated snapshot to a history table; a rerun for the same date replaces that date only."""
    versions.publish(df, path, [snapshot_col], versions.PART)
