"""Streaming feed jobs: batch-equivalence with SQL and restart without loss or repeats."""

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import streams as P
from cartwheel.streaming import feed
from tests.oracle import compare

CASES = [
    ("stream_clean_transactions", P.stream_clean_transactions, P.STREAM_CLEAN_TRANSACTIONS_SQL),
    ("customer_metrics", P.customer_metrics, P.CUSTOMER_METRICS_SQL),
    ("monthly_revenue", P.monthly_revenue, P.MONTHLY_REVENUE_SQL),
    ("streaming_transactions", P.streaming_transactions, P.STREAMING_TRANSACTIONS_SQL),
    ("streaming_daily_activity", P.streaming_daily_activity, P.STREAMING_DAILY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, sql, sf001):
    compare(job(spark, sf001), sql, sf001)


def test_ingest_keeps_every_row_and_corrupt_text(spark, sf001):
    out = P.stream_ingest_json(spark, sf001)
    raw = spark.read.parquet(os.path.join(sf001, "transaction_feed.parquet"))
    assert out.count() == raw.count() and out.select("feed_offset").distinct().count() == raw.count()
    assert out.filter(F.col("corrupt_record").isNotNull()).count() > 0


def test_restart_from_checkpoint_is_exactly_once(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "transaction_feed.parquet"))
    land = str(tmp_path / "landing")
    parts = raw.withColumn("_f", F.ntile(4).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("feed_offset")))
    for i in range(1, 5):
        parts.filter(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(f"{land}/part{i}", mode="overwrite")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    # First run sees two landed folders' files, the restart sees the rest.
    staged = str(tmp_path / "stage")
    os.makedirs(staged)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(land) for f in fs if f.endswith(".parquet"))
    import shutil
    for i, f in enumerate(files[:2]):
        shutil.copy(f, os.path.join(staged, f"feed_{i}.parquet"))
    feed.FeedPipeline(spark, out, cp).run(feed.read_feed_stream(spark, staged, max_files_per_trigger=1))
    for i, f in enumerate(files[2:], start=2):
        shutil.copy(f, os.path.join(staged, f"feed_{i}.parquet"))
    p = feed.FeedPipeline(spark, out, cp)
    p.run(feed.read_feed_stream(spark, staged, max_files_per_trigger=1))
    assert p.raw().count() == raw.count()
    s = p.silver()
    assert s.count() == s.select("transaction_id").distinct().count()
    once = P.streaming_transactions(spark, sf001).withColumn("total_revenue", F.round("total_revenue", 6))
    again = feed.customer_metrics(s).select(*once.columns).withColumn("total_revenue", F.round("total_revenue", 6))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0


def test_feed_may_be_a_folder_of_files_and_the_job_resumes(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "transaction_feed.parquet"))
    feed_dir = str(tmp_path / "transaction_feed.parquet")
    raw.filter("feed_offset % 2 = 0").repartition(3).write.parquet(feed_dir)
    half = P.stream_clean_transactions(spark, str(tmp_path)).count()
    raw.filter("feed_offset % 2 = 1").repartition(2).write.mode("append").parquet(feed_dir)
    resumed = P.stream_clean_transactions(spark, str(tmp_path))
    whole = P.stream_clean_transactions(spark, sf001)
    assert half < resumed.count() == whole.count()
    assert resumed.select("transaction_id").exceptAll(whole.select("transaction_id")).isEmpty()


def test_quantity_text_is_no_corruption_and_rules_are_counted(spark, tmp_path):
    # Payloads made up for the test.
    good = '{"transaction_id": "t%d", "customer_id": "c", "product_id": "p", "amount": 5, "quantity": %s, ' \
           '"transaction_date": "2025-05-05"}'
    rows = [(0, good % (0, '"1"')), (1, good % (1, "2"))]
    frame = lambda rows: spark.createDataFrame(rows, "feed_offset long, payload string").selectExpr(
        "feed_offset", "'f' AS source_file", "timestamp'2025-05-05' AS arrived_at", "payload")
    frame(rows).write.parquet(str(tmp_path / "in"))
    p = feed.FeedPipeline(spark, str(tmp_path / "out"), str(tmp_path / "cp"))
    p.run(feed.read_feed_stream(spark, str(tmp_path / "in")))
    assert sorted(r.quantity for r in p.raw().collect()) == [1, 2] and p.quarantine().isEmpty()
    frame([(2, "{broken"), (3, (good % (3, "1")).replace('"c"', '""'))]).write.mode("append").parquet(str(tmp_path / "in"))
    p.run(feed.read_feed_stream(spark, str(tmp_path / "in")))
    assert {r.rule: r.records for r in p.rule_counts().collect()} == {
        "passed": 2, "unparsable_payload": 1, "missing_customer_id": 1}


def payloads(spark, *rows):
    """Feed rows (offset, transaction, date), made up for the test."""
    text = '{"transaction_id": "%s", "customer_id": "c", "product_id": "p%d", "amount": 5, "transaction_date": "%s"}'
    return spark.createDataFrame([(n, text % (t, n, day)) for n, t, day in rows], "feed_offset long, payload string").selectExpr(
        "feed_offset", "'f' AS source_file", "timestamp'2025-05-05' AS arrived_at", "payload")


def test_old_records_are_taken_in_and_only_cleaning_refuses_them(spark, tmp_path):
    payloads(spark, (0, "t0", "2020-01-01"), (1, "t1", "2025-05-05")).write.parquet(str(tmp_path / "transaction_feed.parquet"))
    assert P.stream_ingest_json(spark, str(tmp_path)).count() == 2
    with pytest.raises(Exception, match="more than 365 days"):
        P.stream_clean_transactions(spark, str(tmp_path))


def test_a_repeat_in_a_later_batch_is_dropped_without_reading_what_was_written(spark, tmp_path):
    source = str(tmp_path / "in")
    p = feed.FeedPipeline(spark, str(tmp_path / "out"), str(tmp_path / "cp"))
    payloads(spark, (5, "t0", "2025-05-05"), (4, "t0", "2025-05-05"), (6, "t1", "2025-05-05")).write.parquet(source)
    p.run(feed.read_feed_stream(spark, source))
    assert sorted((r.transaction_id, r.product_id) for r in p.silver().collect()) == [("t0", "p4"), ("t1", "p6")]
    p.silver_path = str(tmp_path / "elsewhere")
    payloads(spark, (7, "t1", "2025-05-06"), (8, "t2", "2025-05-05")).write.mode("append").parquet(source)
    p.run(feed.read_feed_stream(spark, source))
    assert [r.transaction_id for r in p.silver().collect()] == ["t2"]


def test_a_late_record_rewrites_only_its_own_day(spark, tmp_path):
    source = str(tmp_path / "transaction_feed.parquet")
    payloads(spark, (0, "t0", "2025-05-05"), (1, "t1", "2025-05-06")).write.parquet(source)
    files = lambda table: {r[0]: r[1] for r in table.select(F.to_date("window_start").cast("string"), F.input_file_name()).collect()}
    before = files(P.streaming_daily_activity(spark, str(tmp_path)))
    payloads(spark, (2, "t2", "2025-05-05")).write.mode("append").parquet(source)
    table = P.streaming_daily_activity(spark, str(tmp_path))
    assert {(str(r.window_start.date()), r.transaction_count, *r.products) for r in table.collect()} == {
        ("2025-05-05", 2, "p0", "p2"), ("2025-05-06", 1, "p1")}
    after = files(table)
    assert after["2025-05-06"] == before["2025-05-06"] and after["2025-05-05"] != before["2025-05-05"]


def test_records_are_judged_once_for_all_outputs(spark, tmp_path):
    judged = spark.sparkContext.accumulator(0)

    def refuses(product: str) -> bool:
        judged.add(1)
        return product == "p1"

    spark.udf.register("refuses", refuses, "boolean")
    payloads(spark, *((n, f"t{n}", "2025-05-05") for n in range(5))).write.parquet(str(tmp_path / "in"))
    p = feed.FeedPipeline(spark, str(tmp_path / "out"), str(tmp_path / "cp"), rules=(("refused", "refuses(product_id)"),))
    p.run(feed.read_feed_stream(spark, str(tmp_path / "in")))
    assert {r.rule: r.records for r in p.rule_counts().collect()} == {"passed": 4, "refused": 1}
    assert p.silver().count() == 4 and judged.value == 5


def test_segment_change_and_revert_gives_three_versions(spark):
    from cartwheel.streaming.changes import segment_history, snapshot_changes
    rows = [("c1", "VIP", "Active", "2024-01-01 00:00:00"), ("c1", "VIP", "Active", "2024-02-01 00:00:00"),
            ("c1", "Low Value", "Active", "2024-03-01 00:00:00"), ("c1", "VIP", "Active", "2024-04-01 00:00:00"),
            ("c2", None, "Active", "2023-01-01 00:00:00"), ("c3", "VIP", "Active", "2025-01-01 00:00:00"),
            ("c4", "VIP", "Active", "2023-05-01 00:00:00"), ("c4", "VIP", "Churned", "2025-05-01 00:00:00")]
    df = spark.createDataFrame(rows, "customer_id string, segment string, account_status string, updated_at string") \
        .withColumn("updated_at", F.to_timestamp("updated_at"))
    h = segment_history(df).orderBy("customer_id", "valid_from").collect()
    assert [r.segment for r in h if r.customer_id == "c1"] == ["VIP", "Low Value", "VIP"]
    assert [r.is_current for r in h if r.customer_id in ("c1", "c2")] == [False, False, True, True]
    ch = {r.customer_id: r.change_type for r in snapshot_changes(
        df.withColumn("avg_purchase_value", F.lit(1.0)).withColumn("email", F.lit(None).cast("string")),
        "2024-01-15").collect()}
    assert ch == {"c3": "insert", "c4": "update_postimage"}
