"""Lifetime value: features and spend against reference SQL, the backtest's order, and buyers without a past."""

import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import features as FT
from cartwheel.plans import models
from cartwheel.plans.sql import PURCHASES_CTE
from cartwheel.session import layer_path
from cartwheel.sources.versions import read_table
from tests.oracle import compare

PAST_SQL = "WITH " + PURCHASES_CTE + """,
valid AS (SELECT * FROM purchases_done WHERE total_amount > 0 AND total_amount < 100000),
span AS (SELECT max(transaction_day) - 180 AS c FROM valid)
SELECT customer_id, CAST(any_value(c) - max(transaction_day) FILTER (WHERE transaction_day <= c) AS INTEGER) AS recency_days,
       count(*) FILTER (WHERE transaction_day <= c) AS frequency,
       sum(total_amount) FILTER (WHERE transaction_day <= c) AS monetary_total,
       avg(total_amount) FILTER (WHERE transaction_day <= c) AS monetary_avg,
       CAST(max(transaction_day) FILTER (WHERE transaction_day <= c)
            - min(transaction_day) FILTER (WHERE transaction_day <= c) AS INTEGER) AS customer_lifetime_days,
       coalesce(sum(total_amount) FILTER (WHERE transaction_day > c), 0) AS spent
FROM valid, span GROUP BY 1 HAVING frequency > 0"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_reference_sql(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    valid = models.Inputs(spark, d).purchases.filter("total_amount > 0 and total_amount < 100000")
    history = FT.value_history(valid)
    compare(history.filter("past is not null").select("customer_id", "past.*", "spent"), PAST_SQL, d)
    now = history.select("customer_id", "now.recency_days", "now.frequency", "now.customer_lifetime_days")
    assert now.exceptAll(FT.rfm_features(valid).select(*now.columns)).isEmpty()


def test_backtest_ranks_held_out_buyers(spark, sf001):
    out = models.lifetime_value_forecast(spark, sf001)
    assert out.filter("predicted_value is null or predicted_value < 0 or backtest_value < 0").isEmpty()
    assert out.filter("(actual_value is null) != (is_holdout is null)").isEmpty()
    known = out.filter("is_holdout is not null")
    held = known.filter("is_holdout").orderBy(F.desc("backtest_value"), "customer_id").toPandas()
    assert abs(len(held) - 0.2 * known.count()) <= 0.5
    half = len(held) // 2
    assert held.actual_value[:half].sum() > held.actual_value[half:].sum()
    metrics = read_table(spark, layer_path(spark, "gold", "lifetime_value_metrics")).first()
    assert metrics.rows == len(held) and metrics.mae < metrics.baseline_mae


@pytest.mark.parametrize("rows", [0, 3])
def test_without_earlier_buyers_nothing_is_estimated(spark, sf001, tmp_path, rows):
    raw = models.Inputs(spark, sf001).raw("purchases").filter("status = 'Completed' and customer_id is not null")
    same_day = raw.limit(rows).withColumn("transaction_date", F.lit("2025-05-01 12:00:00").cast("timestamp"))
    same_day.write.parquet(str(tmp_path / "purchases.parquet"))
    out = models.lifetime_value_forecast(spark, str(tmp_path))
    assert (out.count() > 0) == (rows > 0)
    assert out.filter("predicted_value is not null or is_holdout is not null").isEmpty()
