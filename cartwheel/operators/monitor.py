"""Monitoring: feature profiles, calibration, KPIs, drift and retraining decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import ordering

PROFILE_FEATURES = ("recency_days", "frequency", "monetary_total", "engagement_score_30d")


def _long(features: DataFrame, cols) -> DataFrame:
    """Unpivot feature columns to (feature_name, value)."""
    return features.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature_name"),
                                                        F.col(c).cast("double").alias("value")) for c in cols])))


def feature_profile(features: DataFrame, cols=PROFILE_FEATURES, snapshot_date=None) -> DataFrame:
    """Mean, sample deviation, min, exact p25/median/p75 and max per feature.

    All features share three passes over the unpivoted table: one for the moments
    and two for the exact quantiles, which order only values close to a quantile.
    """
    long = _long(features, cols)
    moments = long.groupBy("feature_name").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    at = lambda p: F.max(F.when(F.col("p") == p, F.col("value")))
    quant = ordering.grouped_quantiles(long, "feature_name", "value", [0.25, 0.5, 0.75]).groupBy("feature_name").agg(
        at(0.25).alias("p25"), at(0.5).alias("median"), at(0.75).alias("p75"))
    out = moments.join(quant, "feature_name").select("feature_name", "mean", "stddev", "min", "p25", "median",
                                                     "p75", "max")
    if snapshot_date is not None:
        out = out.withColumn("snapshot_date", F.lit(snapshot_date).cast("date") if not isinstance(
            snapshot_date, F.Column) else snapshot_date)
    return out


def approx_feature_profile(features: DataFrame, cols=PROFILE_FEATURES, accuracy: int = 10000) -> DataFrame:
    """The same profile with ``percentile_approx`` quantiles: one pass, bounded memory.

    With ``accuracy`` 10000 the rank error is at most n/10000, well inside 1% of n.
    """
    long = _long(features, cols)
    g = long.groupBy("feature_name").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"), F.max("value").alias("max"))
    return g.select("feature_name", "mean", "stddev", "min", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("p75"), "max")


def churn_calibration(labels: DataFrame, scores: DataFrame, tol: float = 0.05) -> DataFrame:
    """Actual vs predicted churn rate and mean probability over shoppers in both tables."""
    j = labels.select("customer_id", "churn_label").join(
        scores.select("customer_id", "churn_probability", "churn_prediction"), "customer_id")
    g = j.agg(F.count(F.lit(1)).alias("shoppers"), F.avg("churn_label").alias("actual_rate"),
              F.avg("churn_prediction").alias("predicted_rate"), F.avg("churn_probability").alias("mean_probability"))
    return g.withColumn("alert", F.abs(F.col("actual_rate") - F.col("predicted_rate")) > tol)


def campaign_monthly_trend(exposures: DataFrame, responses: DataFrame) -> DataFrame:
    """Exposures, converted exposures and conversion percent per exposure month."""
    conv = (responses.filter(F.col("response_type") == "Purchase").select("exposure_id").distinct()
            .withColumn("_conv", F.lit(1)))
    j = exposures.join(conv, "exposure_id", "left")
    g = j.groupBy(F.date_format("exposure_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("exposures"), F.count("_conv").alias("conversions"))
    return g.withColumn("conversion_pct", F.col("conversions") / F.col("exposures") * 100)


def business_kpis(shoppers: DataFrame, purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Headline KPIs as one row; divisions by zero and empty inputs give 0."""
    s = shoppers.agg(F.count(F.lit(1)).alias("total_customers"),
                     F.count_if(F.col("account_status") == "Active").alias("active_customers"),
                     F.count_if(F.col("account_status") == "Churned").alias("churned_customers"))
    p = purchases.agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_revenue"),
                      F.count(F.lit(1)).alias("_tx"))
    e = events.agg(F.count(F.lit(1)).alias("total_events"))
    j = s.crossJoin(p).crossJoin(e)

    def div(a, b):
        return F.when(F.col(b) != 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return j.select("total_customers", "active_customers", "churned_customers",
                    F.when(F.col("total_customers") != 0, F.col("churned_customers") / F.col("total_customers") * 100)
                    .otherwise(F.lit(0.0)).alias("churn_pct"),
                    "total_revenue", div("total_revenue", "total_customers").alias("revenue_per_customer"),
                    div("total_revenue", "_tx").alias("avg_order_value"), "total_events")


def population_stability(expected: DataFrame, actual: DataFrame, col: str, buckets: int = 10,
                         floor: float = 0.0001) -> DataFrame:
    """PSI between two samples over equal-width bins of the expected range.

    Bins come from the expected sample's min and max; the last bin is closed and
    actual values outside the range go to the first or last bin.  Empty shares
    become ``floor``.  Band: < 0.1 'stable', < 0.25 'moderate', else 'significant'.
    """
    rng = expected.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))

    def binned(df, name):
        b = df.crossJoin(F.broadcast(rng))
        width = (F.col("_hi") - F.col("_lo")) / buckets
        idx = F.when(F.col("_hi") == F.col("_lo"), 0).otherwise(F.floor((F.col(col) - F.col("_lo")) / width))
        idx = F.least(F.greatest(idx, F.lit(0)), F.lit(buckets - 1))
        g = b.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("_c"))
        tot = df.agg(F.count(F.lit(1)).alias("_t"))
        return g.crossJoin(tot).select("bin", (F.col("_c") / F.col("_t")).alias(name))
    grid = rng.select(F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bin"))
    j = (grid.join(binned(expected, "e"), "bin", "left").join(binned(actual, "a"), "bin", "left")
         .select("bin", F.coalesce(F.when(F.col("e") > 0, F.col("e")), F.lit(floor)).alias("e"),
                 F.coalesce(F.when(F.col("a") > 0, F.col("a")), F.lit(floor)).alias("a")))
    psi = j.agg(F.sum((F.col("a") - F.col("e")) * F.ln(F.col("a") / F.col("e"))).alias("psi"))
    return psi.withColumn("band", F.when(F.col("psi") < 0.1, "stable").when(F.col("psi") < 0.25, "moderate")
                          .otherwise("significant"))


def mean_shift_drift(history: DataFrame, threshold: float = 0.15) -> DataFrame:
    """|last mean - first mean| / first stddev per feature across profile snapshots."""
    g = history.groupBy("feature_name").agg(
        F.min_by(F.struct("mean", "stddev"), "snapshot_date").alias("_f"),
        F.max_by("mean", "snapshot_date").alias("_last"), F.countDistinct("snapshot_date").alias("_n"))
    shift = F.when((F.col("_n") >= 2) & (F.col("_f.stddev") > 0),
                   F.abs(F.col("_last") - F.col("_f.mean")) / F.col("_f.stddev")).otherwise(F.lit(0.0))
    s = g.select("feature_name", F.coalesce(shift, F.lit(0.0)).alias("shift"))
    # One row per profiled feature: the unpartitioned window is over a handful of rows.
    ranked = s.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("shift"), "feature_name")))
    mx = s.agg(F.max("shift").alias("_mx"))
    return ranked.crossJoin(mx).select("feature_name", "shift", "rank",
                                       F.coalesce(F.col("_mx") >= threshold, F.lit(False)).alias("drift_detected"))


def retrain_decision(drift: DataFrame, predictions: DataFrame, baseline_accuracy: float = 0.85,
                     schedule_due: bool = False, max_drop: float = 0.05) -> DataFrame:
    """Retrain reasons in order: drift, accuracy drop beyond ``max_drop``, schedule."""
    acc = predictions.agg(F.avg((F.col("churn_prediction") == F.col("churn_label")).cast("double")).alias("accuracy"))
    d = drift.agg(F.coalesce(F.max(F.col("drift_detected").cast("int")), F.lit(0)).alias("_drift"))
    j = acc.crossJoin(d)
    reasons = F.concat_ws(", ", F.when(F.col("_drift") == 1, F.lit("drift")),
                          F.when(F.lit(baseline_accuracy) - F.col("accuracy") > max_drop, F.lit("accuracy_drop")),
                          F.when(F.lit(schedule_due), F.lit("schedule")))
    return j.select("accuracy", reasons.alias("reasons")).withColumn("retrain", F.col("reasons") != "")


def champion_challenger(champion: DataFrame, challenger: DataFrame, min_gain: float = 0.02) -> DataFrame:
    """Accuracy and AUC of both models on one holdout; promote on accuracy gain >= ``min_gain``.

    Each input is a one-row metrics table with ``accuracy`` and ``auc``.  An empty
    champion table means there is no champion, so the challenger is promoted.
    """
    c = champion.select(F.col("accuracy").alias("c_acc"), F.col("auc").alias("c_auc"))
    h = challenger.select(F.col("accuracy").alias("h_acc"), F.col("auc").alias("h_auc"))
    j = h.join(c, how="left")
    promote = F.when(F.col("c_acc").isNull(), True).otherwise((F.col("h_acc") - F.col("c_acc")) >= min_gain)
    rows = F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.col("c_acc").alias("champion"),
                 F.col("h_acc").alias("challenger"), (F.col("h_acc") - F.col("c_acc")).alias("delta")),
        F.struct(F.lit("auc").alias("metric"), F.col("c_auc").alias("champion"),
                 F.col("h_auc").alias("challenger"), (F.col("h_auc") - F.col("c_auc")).alias("delta")))
    return j.select(F.inline(rows), promote.alias("promote"))
