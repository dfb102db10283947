"""Hand shopper scores to CRM systems in batches, keep a receipt of every attempt, and reconcile what arrived."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.ordering import global_row_number
from cartwheel.session import layer_path
from cartwheel.sources.storage import materialize
from cartwheel.sources.tables import publish_table

BATCH_RECORDS = 200
CRM_SCHEMA = ("customer_id string, email string, churn_probability double, churn_risk_category string, "
              "customer_value_score double, engagement_score double")


class NothingDeliveredError(RuntimeError):
    """Records were due for a destination and none arrived."""


@dataclass(frozen=True)
class Destination:
    """How a CRM system wants its batches: ``{key: [record, ...]}`` with at most ``records`` of them.

    ``record`` is the SQL of one record over the columns of a score.
    """

    name: str
    records: int
    key: str
    record: str


RECORDS = Destination("records", 200, "records", """named_struct(
    'Customer_ID__c', customer_id, 'Churn_Probability__c', churn_probability, 'Churn_Risk__c', churn_risk_category,
    'Last_Updated__c', last_updated)""")
CONTACTS = Destination("contacts", 100, "inputs", """named_struct('properties', named_struct(
    'email', email, 'churn_probability', churn_probability, 'churn_risk_category', churn_risk_category))""")


def with_email(shoppers: DataFrame) -> DataFrame:
    """Ids and addresses, trimmed and in lower case, of shoppers (one row each) that have an address."""
    return shoppers.select("customer_id", F.lower(F.trim("email")).alias("email")).filter(F.col("email") != "")


def contactable_scores(shoppers: DataFrame, scores: DataFrame) -> DataFrame:
    """Scores of shoppers with an email address; ``scores`` has the other columns of ``CRM_SCHEMA``."""
    return with_email(shoppers).join(scores, "customer_id").select(
        "customer_id", "email", "churn_probability", "churn_risk_category", "customer_value_score", "engagement_score")


def write_batches(scores: DataFrame, destination: Destination) -> DataFrame:
    """Write a destination's payloads, one JSON line each, and return them: batch_number, record_count, payload.

    ``scores`` has one row a shopper.  Batches are numbered from 1 and full, but for the last.  Each run has a new folder.
    """
    numbered = global_row_number(scores, ["customer_id"])
    number = F.ceil(F.col("row_number") / destination.records).alias("batch_number")
    batches = (numbered.select(number, F.expr(destination.record).alias("record")).groupBy("batch_number")
               .agg(F.count("*").alias("record_count"), F.sort_array(F.collect_list("record")).alias("records"))
               .select("batch_number", "record_count", F.to_json(
                   F.struct(F.col("records").alias(destination.key)), {"ignoreNullFields": "false"}).alias("payload")))
    folder = layer_path(scores.sparkSession, "exports", f"{destination.name}/{uuid.uuid4().hex}")
    batches.write.json(folder)
    return scores.sparkSession.read.schema("batch_number long, record_count long, payload string").json(folder)


def deliver(scores: DataFrame, destination: Destination, send: Callable[[DataFrame, int], DataFrame],
            attempts: int = 2) -> DataFrame:
    """Send all scores to a destination, and what got lost once more, unchanged.

    ``send`` gets the batches and the number of the attempt, and returns (batch_number, delivered).  A batch without an
    answer counts as lost.  Every attempt leaves a receipt in the table ``exports/<destination>_receipts``.  Returns the
    batches: destination, batch_number, record_count, attempts, status, payload.
    """
    batches = waiting = write_batches(scores, destination)
    receipts = []
    for attempt in range(1, attempts + 1):
        answers = send(waiting, attempt).filter("delivered").select("batch_number", "delivered").distinct()
        receipts.append(materialize(waiting.select("batch_number", "record_count").join(answers, "batch_number", "left").select(
            F.lit(destination.name).alias("destination"), "batch_number", F.lit(attempt).alias("attempt"), "record_count",
            F.coalesce("delivered", F.lit(False)).alias("delivered"), F.current_timestamp().alias("sent_at"))))
        waiting = waiting.join(receipts[-1].filter("not delivered").select("batch_number"), "batch_number", "left_semi")
    kept = publish_table(reduce(DataFrame.unionByName, receipts),
                         layer_path(scores.sparkSession, "exports", f"{destination.name}_receipts"))
    outcome = kept.groupBy("batch_number").agg(F.max("attempt").alias("attempts"), F.max("delivered").alias("delivered"))
    return batches.join(outcome, "batch_number").select(
        F.lit(destination.name).alias("destination"), "batch_number", "record_count", "attempts",
        F.when(F.col("delivered"), "delivered").otherwise("failed").alias("status"), "payload")


def reconcile(batches: DataFrame) -> DataFrame:
    """Due, delivered and failed records of each destination of ``deliver``'s batches, written to ``exports/reconciliation``.

    Raises, after writing, if records were due for a destination and none was delivered.
    """
    there = F.when(F.col("status") == "delivered", F.col("record_count")).otherwise(0)
    counts = publish_table(
        batches.groupBy("destination").agg(
            F.sum("record_count").alias("expected"), F.sum(there).alias("delivered"),
            F.sum(F.col("record_count") - there).alias("failed"), F.count("*").alias("batches")),
        layer_path(batches.sparkSession, "exports", "reconciliation"))
    lost = [f"{r.destination}: none of {r.expected} records delivered" for r in counts.collect() if not r.delivered]
    if lost:
        raise NothingDeliveredError("; ".join(lost))
    return counts


def export_files(records: DataFrame, destination: str) -> DataFrame:
    """Write records as JSON files of at most ``BATCH_RECORDS`` each, count what arrived, and return it.

    The counts go to ``exports/<destination>_counts``: records expected, delivered and failed.  Raises if records were
    due and none arrived.  Each run has a new folder.
    """
    spark, due = records.sparkSession, materialize(records)
    folder = layer_path(spark, "exports", f"{destination}/{uuid.uuid4().hex}")
    due.write.option("maxRecordsPerFile", BATCH_RECORDS).json(folder)
    sent = spark.read.schema(CRM_SCHEMA).json(folder)
    expected, delivered = due.count(), due.join(sent.select("customer_id"), "customer_id", "left_semi").count()
    publish_table(spark.createDataFrame([(destination, expected, delivered, expected - delivered)],
                                        "destination string, expected long, delivered long, failed long"),
                  layer_path(spark, "exports", f"{destination}_counts"))
    if expected and not delivered:
        raise NothingDeliveredError(f"{destination}: none of {expected} records delivered")
    return sent
