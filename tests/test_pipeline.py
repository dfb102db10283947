"""Layered pipeline jobs: landing, silver gate, gold gate, expectations and quarantine."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import quality
from cartwheel.plans import customers as C
from cartwheel.plans import pipeline as P
from cartwheel.sources.tables import MissingColumnsError, read_raw
from tests.oracle import compare, duck

CASES = [
    ("transaction_expectations", P.transaction_expectations, P.TRANSACTION_EXPECTATIONS_SQL),
    ("quarantine_transactions", P.quarantine_transactions, P.QUARANTINE_TRANSACTIONS_SQL),
    ("row_quality_score", P.row_quality_score, P.ROW_QUALITY_SCORE_SQL),
    ("class_distribution", P.class_distribution, P.CLASS_DISTRIBUTION_SQL),
    ("gold_feature_refresh", P.gold_feature_refresh, C.GOLD_FEATURE_REFRESH_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(job(spark, d), sql, d)


def test_ingest_counts_every_row(spark, sf001):
    out = {r.table_name: r for r in P.ingest_raw_tables(spark, sf001).collect()}
    con = duck(sf001)
    for t, r in out.items():
        assert r.row_count == con.execute(f"SELECT count(*) FROM {t}").fetchall()[0][0]
    assert out["purchases"].column_count == 10 and out["web_events"].column_count == 8
    again = {r.table_name: r.row_count for r in P.ingest_raw_tables(spark, sf001).collect()}
    assert again == {t: r.row_count for t, r in out.items()}


def test_missing_column_fails(spark, tmp_path, sf001):
    d = tmp_path / "broken"
    d.mkdir()
    spark.read.parquet(os.path.join(sf001, "purchases.parquet")).drop("status").write.parquet(
        str(d / "purchases.parquet"))
    with pytest.raises(MissingColumnsError):
        read_raw(spark, str(d), "purchases")


def test_silver_refresh_reports_all_tables(spark, sf001):
    rep = {r.table_name: r for r in P.silver_refresh_report(spark, sf001).collect()}
    assert len(rep) == 7
    con = duck(sf001)
    assert rep["products"].passed and rep["campaigns"].passed
    assert 0.5 <= rep["purchases"].retention <= 0.7 and rep["purchases"].passed
    n_shoppers = con.execute("SELECT count(DISTINCT customer_id) FROM shoppers").fetchall()[0][0]
    assert rep["shoppers"].rows_out == n_shoppers


def test_silver_gate_fails_listing_all(spark, sf001):
    # Shopper revisions and anonymous web events push those tables below the 0.99 band.
    with pytest.raises(quality.QualityGateError) as err:
        P.silver_refresh(spark, sf001)
    assert "retention shoppers" in str(err.value) and "retention web_events" in str(err.value)


def test_kept_and_quarantined_partition_the_input(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "purchases")
    kept = quality.apply_expectations(raw)
    q = quality.quarantine(raw)
    assert kept.count() + q.count() == raw.count()
    assert kept.drop().exceptAll(raw).count() == 0


def test_compaction_keeps_rows_and_clusters(spark, odd_dir):
    out = P.compact_purchases_by_customer(spark, odd_dir, num_files=4)
    raw = read_raw(spark, odd_dir, "purchases")
    assert out.exceptAll(raw).count() == 0 and raw.exceptAll(out).count() == 0
    ranges = (out.withColumn("f", F.input_file_name()).groupBy("f")
              .agg(F.min("customer_id").alias("lo"), F.max("customer_id").alias("hi")).orderBy("lo").collect())
    for a, b in zip(ranges, ranges[1:]):
        if a.hi is not None and b.lo is not None:
            assert a.hi < b.lo
