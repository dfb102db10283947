"""Churn training sees only what was known before each observation."""

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import features as FT
from cartwheel.plans import models
from cartwheel.plans.sql import PURCHASES_CTE
from cartwheel.session import layer_path
from cartwheel.sources.versions import read_table
from tests.oracle import compare

FEATURES_SQL = "WITH " + PURCHASES_CTE + """,
seen AS (SELECT *, CAST(CASE WHEN t >= last_day(t) + TIME '23:59:59' THEN last_day(t)
                             ELSE last_day(t - INTERVAL 1 MONTH) END AS DATE) AS m
         FROM (SELECT *, CAST(timezone('UTC', event_timestamp) AS TIMESTAMP) AS t FROM churn_outcomes))
SELECT s.customer_id, s.event_timestamp, s.is_churned,
       CAST(coalesce(s.m - max(p.transaction_day), 0) AS INTEGER) AS recency_days,
       count(p.transaction_id) AS frequency, coalesce(sum(p.total_amount), 0) AS monetary_total,
       coalesce(avg(p.total_amount), 0) AS monetary_avg
FROM seen s LEFT JOIN purchases_done p ON p.customer_id = s.customer_id AND p.transaction_day <= s.m
GROUP BY s.customer_id, s.event_timestamp, s.is_churned, s.m"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_features_match_reference_sql(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    inp = models.Inputs(spark, d)
    compare(FT.purchases_before(inp.raw("churn_outcomes"), inp.purchases), FEATURES_SQL, d)


def test_month_closes_at_its_last_second(spark):
    times = ["2025-03-31 23:59:58", "2025-03-31 23:59:59", "2025-04-01 00:00:00", "2025-03-31 00:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").withColumn("ts", F.to_timestamp("t"))
    found = {r.t: str(r.month) for r in rows.select("t", FT.last_closed_month("ts").alias("month")).collect()}
    assert [found[t] for t in times] == ["2025-02-28", "2025-03-31", "2025-03-31", "2025-02-28"]


def test_whole_shoppers_are_held_out(spark, sf001):
    out = models.point_in_time_churn_training(spark, sf001)
    assert out.count() == models.Inputs(spark, sf001).raw("churn_outcomes").count()
    sides = out.groupBy("customer_id").agg(F.countDistinct("is_holdout").alias("n"), F.max("is_holdout").alias("held"))
    assert sides.filter("n > 1").isEmpty()
    assert abs(sides.filter("held").count() - 0.2 * sides.count()) <= 0.5
    equal = out.groupBy("recency_days", "frequency", "monetary_total", "monetary_avg")
    assert equal.agg(F.countDistinct("churn_probability").alias("n")).filter("n > 1").isEmpty()
    assert read_table(spark, layer_path(spark, "gold", "point_in_time_churn_metrics")).first().auc > 0.5
