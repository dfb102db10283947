"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cartwheel", **conf: str) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and Arrow enabled."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the layered tables (raw, silver, gold, monitoring, exports), a path or URI all executors share."""
    return spark.conf.get("spark.cartwheel.warehouse", None) or spark.conf.get("spark.sql.warehouse.dir")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in whatever store it names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def layer_path(spark: SparkSession, layer: str, name: str) -> str:
    return os.path.join(warehouse_dir(spark), layer, name)
