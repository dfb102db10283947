"""Rule-based customer scores and activation priority."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import ordering
from cartwheel.functions.columns import rescale_to_100


def _rescaled(df: DataFrame, raw: F.Column, out: str) -> DataFrame:
    with_raw = df.withColumn("_raw", raw)
    mx = with_raw.agg(F.max("_raw").alias("_max"))
    return (with_raw.crossJoin(F.broadcast(mx))
            .withColumn(out, rescale_to_100(F.col("_raw"), F.col("_max"))).drop("_raw", "_max"))


def customer_value_score(shopper_rfm: DataFrame, out: str = "value_score") -> DataFrame:
    """100/(recency+1) + 10*frequency + spend/100, rescaled so the maximum is 100."""
    raw = 100.0 / (F.col("recency_days") + 1) + 10 * F.col("frequency") + F.col("monetary_total") / 100
    return _rescaled(shopper_rfm, raw, out)


def engagement_score(activity: DataFrame, out: str = "engagement") -> DataFrame:
    """1.5*events + 2*sessions + 3*product views + 5*add-to-cart (30 days), rescaled to 100."""
    raw = (1.5 * F.col("event_count_30d") + 2 * F.col("session_count_30d") + 3 * F.col("product_views_30d")
           + 5 * F.col("add_to_cart_30d"))
    return _rescaled(activity, raw, out)


def activation_priority(balances: DataFrame, prob_col: str = "redemption_probability") -> DataFrame:
    """value_at_risk = balance*(1-p), banded Low/Medium/High at its exact 70th and 90th percentiles."""
    v = balances.withColumn("value_at_risk", F.col("balance") * (1 - F.col(prob_col)))
    q = ordering.quantile_row(v, "value_at_risk", [0.7, 0.9], ["_q70", "_q90"])
    var = F.col("value_at_risk")
    prio = (F.when(F.col("_q70") == F.col("_q90"), F.when(var <= F.col("_q90"), "Medium").otherwise("High"))
             .when(var <= F.col("_q70"), "Low").when(var <= F.col("_q90"), "Medium").otherwise("High"))
    return v.crossJoin(F.broadcast(q)).withColumn("priority", prio).drop("_q70", "_q90")
