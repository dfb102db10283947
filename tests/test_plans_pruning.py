"""Scans read only the columns and dates that a job uses."""

import os

from cartwheel.operators import features
from cartwheel.plans import monitoring
from cartwheel.plans.inputs import Inputs


def scan(df, table):
    plan = df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line and "ReadSchema" in line]


def test_purchase_features_skip_unused_columns(spark, sf001):
    lines = scan(features.rfm_features(Inputs(spark, sf001).purchases, as_of="2025-12-31"), "purchases")
    assert lines and all("payment_method" not in line and "unit_price" not in line for line in lines)


def test_web_activity_filters_by_date_in_the_scan(spark, sf001):
    lines = scan(Inputs(spark, sf001).behavior, "web_events")
    assert lines and all("GreaterThanOrEqual(event_date" in line for line in lines)


def test_profile_of_an_earlier_date_ignores_later_rows(spark, sf001):
    early = {r.feature_name: r for r in monitoring.feature_profile(spark, sf001, as_of="2024-06-30").collect()}
    late = {r.feature_name: r for r in monitoring.feature_profile(spark, sf001).collect()}
    assert early["frequency"].mean < late["frequency"].mean
    assert str(early["frequency"].snapshot_date) == "2024-06-30"


def test_silver_tables_are_written(spark, sf001):
    from cartwheel.plans import customers
    from cartwheel.session import layer_path
    from cartwheel.sources.versions import read_table

    rows = customers.clean_transactions(spark, sf001).count()
    written = read_table(spark, layer_path(spark, "silver", "purchases"))
    assert written.count() == rows and "processed_at" in written.columns
    assert any("/year=2025/" in f for f in written.inputFiles())
