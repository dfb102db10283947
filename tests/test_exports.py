import json

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import exports
from cartwheel.session import layer_path
from cartwheel.sources.versions import read_table

# Shoppers and addresses are made up for the test.


def scored(spark, count):
    return spark.range(count).select(
        F.format_string("c%d", "id").alias("customer_id"), F.lit(0.5).alias("churn_probability"),
        F.lit("Medium").alias("churn_risk_category"), F.lit(1.0).alias("customer_value_score"),
        F.lit(2.0).alias("engagement_score"), F.lit("2025-12-31").alias("last_updated"))


def arrives(*lost):
    """A system that loses the batches with these numbers at the first, second, ... attempt."""
    return lambda batches, attempt: batches.select(
        "batch_number", (~F.col("batch_number").isin(lost[attempt - 1])).alias("delivered"))


def test_each_contactable_shopper_is_in_one_small_file(spark):
    shoppers = scored(spark, 1000).select("customer_id", F.when(
        F.col("customer_id") < "c5", F.concat(F.lit(" A"), "customer_id", F.lit("@Example.com "))).alias("email"))
    due = exports.contactable_scores(shoppers, scored(spark, 900))
    sent = exports.export_files(due, "crm_test")
    assert sent.count() == due.count() == sent.select("customer_id").distinct().count() > 200
    assert sent.filter("email <> concat('a', customer_id, '@example.com')").isEmpty()
    assert sent.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 200
    counts = read_table(spark, layer_path(spark, "exports", "crm_test_counts")).first()
    assert (counts.expected, counts.delivered, counts.failed) == (due.count(), due.count(), 0)


def test_lost_batches_are_sent_once_more_unchanged(spark):
    sent = []

    def send(batches, attempt):
        sent.append({r.batch_number: r.payload for r in batches.collect()})
        return arrives([2, 3], [3])(batches, attempt)

    rows = exports.deliver(scored(spark, 650), exports.RECORDS, send).orderBy("batch_number").collect()
    assert [(r.batch_number, r.record_count, r.attempts, r.status) for r in rows] == [
        (1, 200, 1, "delivered"), (2, 200, 2, "delivered"), (3, 200, 2, "failed"), (4, 50, 1, "delivered")]
    assert sent[1] == {n: sent[0][n] for n in (2, 3)} and sent[0] == {r.batch_number: r.payload for r in rows}
    records = [r for row in rows for r in json.loads(row.payload)["records"]]
    assert sorted(r["Customer_ID__c"] for r in records) == sorted(f"c{i}" for i in range(650))
    assert records[0].keys() == {"Customer_ID__c", "Churn_Probability__c", "Churn_Risk__c", "Last_Updated__c"}
    assert records[0]["Churn_Probability__c"] == 0.5
    receipts = read_table(spark, layer_path(spark, "exports", "records_receipts"))
    assert sorted((r.batch_number, r.attempt, r.delivered) for r in receipts.collect()) == [
        (1, 1, True), (2, 1, False), (2, 2, True), (3, 1, False), (3, 2, False), (4, 1, True)]


def test_counts_and_an_error_where_nothing_arrives(spark):
    people = scored(spark, 120).withColumn("email", F.concat("customer_id", F.lit("@example.com")))
    good = exports.deliver(people, exports.RECORDS, arrives([], []))
    some = exports.deliver(people, exports.CONTACTS, arrives([2], [2]))
    assert json.loads(some.first().payload)["inputs"][0].keys() == {"properties"}
    counts = {r.destination: tuple(r)[1:] for r in exports.reconcile(good.unionByName(some)).collect()}
    assert counts == {"records": (120, 120, 0, 1), "contacts": (120, 100, 20, 2)}
    none = exports.deliver(people, exports.CONTACTS, arrives([1, 2], [1, 2]))
    with pytest.raises(exports.NothingDeliveredError, match="contacts: none of 120"):
        exports.reconcile(none)
    assert exports.reconcile(exports.deliver(people.limit(0), exports.CONTACTS, arrives([], []))).isEmpty()
