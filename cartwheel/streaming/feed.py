"""Ingest, validate and aggregate the JSON point-of-sale feed as a stream.

The feed lands as files of ``(feed_offset, source_file, arrived_at, payload)`` rows.  Two streams work on it, each with
a checkpoint of its own:

* ingestion parses every payload with a declared schema and keeps it, unparsable text included, in a raw log;
* cleaning reads that log, takes the first delivery of every transaction, and writes valid and quarantined records.

Which transactions were seen is keyed state in Spark's state store, so a batch takes as long as its own rows need,
however long the history is.  Every output of cleaning goes to a ``batch_id=N`` partition with dynamic partition
overwrite: a batch replayed after a failure replaces its own output, and with the checkpoint that is exactly-once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.quality import QualityGateError
from cartwheel.session import warehouse_dir
from cartwheel.sources.versions import merge

FEED_SCHEMA = "feed_offset long, source_file string, arrived_at timestamp, payload string"

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("amount", T.StringType()),
    T.StructField("quantity", T.StringType()), T.StructField("transaction_date", T.StringType()),
    T.StructField("_corrupt_record", T.StringType())])

SILVER_SCHEMA = ("transaction_id string, customer_id string, product_id string, amount double, transaction_date date, "
                 "year int, month int, quarter int, day_of_week int, amount_category string")
QUARANTINE_SCHEMA = ("transaction_id string, customer_id string, product_id string, amount string, "
                     "quarantine_reason string, corrupt_record string")

# Validity rules of streamed transactions, in order; the first failing one is the
# quarantine reason.  ``strict`` adds the product and upper-amount rules.
CLEAN_RULES = (
    ("missing_customer_id", "customer_id IS NULL OR customer_id = ''"),
    ("missing_transaction_date", "transaction_date IS NULL"),
    ("invalid_amount", "amount IS NULL OR amount <= 0"),
)
STRICT_RULES = CLEAN_RULES + (
    ("missing_product_id", "product_id IS NULL"),
    ("invalid_amount_too_high", "amount >= 100000"),
)


def read_feed_stream(spark: SparkSession, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files as a stream; ``feed`` is one file, a folder of part files, or a glob of either."""
    r = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(feed)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse payloads; keep raw text of amount and date; flag unparsable input."""
    p = F.from_json("payload", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    out = feed.withColumn("_p", p)
    corrupt = F.col("_p").isNull() | F.col("_p._corrupt_record").isNotNull()
    return out.select(
        "feed_offset", "source_file", "arrived_at",
        *[F.when(~corrupt, F.col(f"_p.{c}")).alias(c) for c in ("transaction_id", "customer_id", "product_id")],
        F.when(~corrupt, F.col("_p.amount")).alias("amount_text"),
        F.when(~corrupt, F.col("_p.quantity").try_cast("long")).alias("quantity"),
        F.when(~corrupt, F.col("_p.transaction_date")).alias("transaction_date_text"),
        F.when(corrupt, F.col("payload")).alias("corrupt_record"),
        F.current_timestamp().alias("ingestion_timestamp"))


def first_deliveries(log: DataFrame) -> DataFrame:
    """The first delivery (lowest feed_offset) of every transaction in a stream of parsed records.

    For use in update mode.  A transaction's state tells when it was first and last delivered, by the time of the batch;
    batches in which a known one comes again hold it with two times, and ``only_new`` drops it.  Records that can't be
    parsed or have no transaction_id are no deliveries of each other and pass as they are.
    """
    key = F.coalesce(F.when(F.col("corrupt_record").isNull(), F.col("transaction_id")),
                     F.concat(F.lit("feed offset "), "feed_offset"))
    return (log.withColumn("batch_time", F.current_timestamp()).groupBy(key.alias("delivery"))
            .agg(F.min_by(F.struct(*log.columns), "feed_offset").alias("record"),
                 F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen")))


def only_new(batch: DataFrame) -> DataFrame:
    return batch.filter("first_seen = last_seen").select("record.*")


def typed(records: DataFrame) -> DataFrame:
    """Trim ids, cast amount (numeric text allowed) and date (yyyy-MM-dd)."""
    return records.select(
        "feed_offset", "transaction_id", F.trim("customer_id").alias("customer_id"), "product_id",
        F.col("amount_text").try_cast("double").alias("amount"), "quantity",
        F.try_to_timestamp("transaction_date_text", F.lit("yyyy-MM-dd")).cast("date").alias("transaction_date"),
        "corrupt_record")


def reason(rules) -> F.Column:
    out = F.lit(None).cast("string")
    for name, pred in reversed(rules):
        out = F.when(F.coalesce(F.expr(pred), F.lit(True)), F.lit(name)).otherwise(out)
    return out


def enrich(valid: DataFrame) -> DataFrame:
    d, a = F.col("transaction_date"), F.col("amount")
    return valid.select(
        "transaction_id", "customer_id", "product_id", "amount", "transaction_date",
        F.year(d).alias("year"), F.month(d).alias("month"), F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        F.when(a < 50, "small").when(a < 200, "medium").when(a < 500, "large").otherwise("very_large")
        .alias("amount_category"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


class FeedPipeline:
    """Checkpointed feed ingestion: raw parsed log, cleaned silver, quarantine."""

    def __init__(self, spark: SparkSession, out_dir: str, checkpoint: str, rules=STRICT_RULES,
                 as_of=dt.date(2025, 12, 31), max_age_days: int = 365):
        self.spark, self.out, self.cp, self.rules = spark, out_dir, checkpoint, rules
        self.as_of, self.max_age = as_of, max_age_days
        self.raw_path = os.path.join(out_dir, "bronze_feed")
        self.silver_path = os.path.join(out_dir, "silver_transactions")
        self.quarantine_path = os.path.join(out_dir, "quarantine")
        self.counts_path = os.path.join(out_dir, "rule_counts")

    def ingest(self, source: DataFrame) -> None:
        """Append what has arrived to the raw log, once each."""
        (parse_feed(source).writeStream.format("parquet").option("path", self.raw_path)
         .option("checkpointLocation", os.path.join(self.cp, "ingest")).trigger(availableNow=True).start()
         .awaitTermination())

    def clean(self) -> None:
        """Clean what the raw log has got since the last call."""
        log = self.spark.readStream.schema(self.raw().schema).parquet(self.raw_path)
        (first_deliveries(log).writeStream.outputMode("update").foreachBatch(self.process)
         .option("checkpointLocation", os.path.join(self.cp, "clean")).trigger(availableNow=True).start()
         .awaitTermination())

    def run(self, source: DataFrame) -> None:
        self.ingest(source)
        self.clean()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Judged once, for all outputs.
        judged = typed(only_new(batch)).withColumn("quarantine_reason", reason((
            ("unparsable_payload", "corrupt_record IS NOT NULL"), ("missing_transaction_id", "transaction_id IS NULL"),
            *self.rules))).persist()
        try:
            valid = judged.filter(F.col("quarantine_reason").isNull())
            stale = valid.filter(F.col("transaction_date") < F.date_sub(F.lit(self.as_of).cast("date"), self.max_age))
            if not stale.isEmpty():
                raise QualityGateError(f"batch {batch_id}: rows dated more than {self.max_age} days before as_of")
            write_batch(enrich(valid), self.silver_path, batch_id)
            bad = judged.filter(F.col("quarantine_reason").isNotNull()).select(
                "transaction_id", "customer_id", "product_id", F.col("amount").cast("string").alias("amount"),
                "quarantine_reason", "corrupt_record")
            write_batch(bad, self.quarantine_path, batch_id)
            rule = F.coalesce("quarantine_reason", F.lit("passed")).alias("rule")
            write_batch(judged.groupBy(rule).agg(F.count("*").alias("records")), self.counts_path, batch_id)
        finally:
            judged.unpersist()

    def silver(self) -> DataFrame:
        return self.spark.read.schema(SILVER_SCHEMA).parquet(self.silver_path)

    def raw(self) -> DataFrame:
        return self.spark.read.parquet(self.raw_path)

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path)

    def rule_counts(self) -> DataFrame:
        """Records that passed, and records dropped by each rule that they broke first (unparsable payloads included)."""
        counts = self.spark.read.schema("rule string, records long").parquet(self.counts_path)
        return counts.groupBy("rule").agg(F.sum("records").alias("records"))


def stream_folders(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Output and checkpoint folders of a named stream over the feed in ``data_dir``.

    They are the same on every call, so that a stopped job goes on where it was.  Both lie in one folder under the
    warehouse root: output without its checkpoint, or the reverse, would repeat or lose records.
    """
    home = os.path.join(warehouse_dir(spark), "streams", f"{name}_{hashlib.md5(data_dir.encode()).hexdigest()[:12]}")
    return os.path.join(home, "tables"), os.path.join(home, "checkpoints")


def customer_metrics(tx: DataFrame) -> DataFrame:
    """Per-shopper metrics over cleaned streamed transactions (a batch aggregate over the sink)."""
    g = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_revenue"),
        F.avg("amount").alias("avg_amount"), F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"), F.countDistinct("product_id").alias("unique_products"),
        F.count_if(F.col("amount") > 100).alias("high_value_count"))
    tier = (F.when(F.col("total_revenue") > 1000, "platinum").when(F.col("total_revenue") > 500, "gold")
             .when(F.col("total_revenue") > 200, "silver").otherwise("bronze"))
    return g.withColumn("lifetime_days", F.datediff("last_date", "first_date")).withColumn("tier", tier)


def monthly_revenue(tx: DataFrame) -> DataFrame:
    return tx.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("revenue"), F.avg("amount").alias("avg_amount"),
        F.countDistinct("customer_id").alias("unique_customers"))


def daily_activity_stream(silver_stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """One-day tumbling windows per shopper: count, revenue and sorted product list; for use in update mode.

    Without a watermark late records always count in their own day (state is
    kept for every window); a watermark bounds state but drops later records.
    """
    s = silver_stream.withColumn("_ts", F.col("transaction_date").cast("timestamp"))
    if watermark:
        s = s.withWatermark("_ts", watermark)
    g = s.groupBy("customer_id", F.window("_ts", "1 day")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("revenue"),
        F.collect_list("product_id").alias("_products"))
    return g.select("customer_id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "transaction_count", "revenue",
                    F.array_sort("_products").alias("products"))


def merge_days(windows: DataFrame, path: str) -> None:
    """Put changed windows into the table at ``path``, which has a partition for each day; other days keep their files."""
    merge(windows.withColumn("day", F.to_date("window_start")), path, ["customer_id", "window_start"], "day")
