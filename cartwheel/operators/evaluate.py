"""Model evaluation on any scored table (label 0/1, score, prediction).

Threshold metrics reduce the table to one row per distinct score before any
ordering, then use the range-bucketed running sums of ``functions.ordering``,
so no step runs as a single task over the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import ordering


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return scored.agg(F.count_if((p == 1) & (y == 1)).alias("tp"), F.count_if((p == 1) & (y == 0)).alias("fp"),
                      F.count_if((p == 0) & (y == 1)).alias("fn"), F.count_if((p == 0) & (y == 0)).alias("tn"))


def _div(a: F.Column, b: F.Column) -> F.Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def _f1(p: F.Column, r: F.Column) -> F.Column:
    return F.when(p + r != 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class '0', '1', 'macro avg', 'weighted avg': precision, recall, F1, support, plus counts."""
    c = confusion_counts(scored, label, prediction)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    rows = F.array(
        F.struct(F.lit("0").alias("class"), p0.alias("precision"), r0.alias("recall"), f1_0.alias("f1"),
                 s0.alias("support")),
        F.struct(F.lit("1").alias("class"), p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"),
                 s1.alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f1_0 + f1_1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), _div(p0 * s0 + p1 * s1, n).alias("precision"),
                 _div(r0 * s0 + r1 * s1, n).alias("recall"), _div(f1_0 * s0 + f1_1 * s1, n).alias("f1"),
                 n.alias("support")))
    out = c.select(F.inline(rows), "tp", "fp", "fn", "tn", _div(tp + tn, n).alias("accuracy"))
    return out.withColumn("support", F.col("support").cast("long"))


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score, with running counts from the top score down."""
    per = (scored.filter(F.col(score).isNotNull())
           .groupBy(F.col(score).alias("threshold"))
           .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
           .withColumn("_desc", -F.col("threshold")))
    return ordering.running_sums(per, ["_desc"], ["pos", "neg"]).drop("_desc")


def _class_totals(scored: DataFrame, label: str) -> DataFrame:
    return scored.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) != 1).alias("N"))


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) for every distinct score (share with score >= t) plus the origin."""
    tot = _class_totals(scored, label)
    pts = score_counts(scored, label, score).crossJoin(F.broadcast(tot))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    curve = pts.select("threshold", F.when(ok, F.col("cum_neg") / F.col("N")).alias("fpr"),
                       F.when(ok, F.col("cum_pos") / F.col("P")).alias("tpr"))
    origin = tot.select(F.lit(None).cast("double").alias("threshold"),
                        F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("fpr"),
                        F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("tpr"))
    return curve.unionByName(origin)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """P(random positive outscores random negative), ties counting half; null if a class is empty."""
    tot = _class_totals(scored, label)
    pts = score_counts(scored, label, score)
    # Negatives at t count every positive above t fully and those at t half.
    s = pts.agg(F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)).alias("_s"))
    return (s.crossJoin(tot).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_s") / (F.col("P") * F.col("N"))).alias("auc"),
        F.col("P").alias("positives"), F.col("N").alias("negatives")))


def ks_value(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: ks = max |tpr - fpr| over thresholds."""
    return roc_curve(scored, label, score).agg(F.max(F.abs(F.col("tpr") - F.col("fpr"))).alias("ks"))


def ks_statistic(train: DataFrame, test: DataFrame, label: str = "label", score: str = "score",
                 leakage_threshold: float = 0.65) -> DataFrame:
    a = ks_value(train, label, score).select(F.col("ks").alias("ks_train"))
    b = ks_value(test, label, score).select(F.col("ks").alias("ks_test"))
    return a.crossJoin(b).select("ks_train", "ks_test", F.abs(F.col("ks_train") - F.col("ks_test")).alias("ks_gap"),
                                 (F.col("ks_test") > leakage_threshold).alias("leakage_suspected"))


def decile_table(scored: DataFrame, label: str = "label", score: str = "score", bins: int = 10) -> DataFrame:
    """Positive rate per score quantile bin, highest scores first, with a monotonicity alert.

    Edges are exact quantiles; duplicate edges merge, bins are right-closed and
    the lowest bin includes its lower edge, so equal scores share a bin.
    """
    probs = [i / bins for i in range(bins + 1)]
    edges = ordering.exact_quantiles(scored, score, probs).agg(
        F.array_sort(F.array_distinct(F.collect_list("value"))).alias("edges"))
    s = scored.filter(F.col(score).isNotNull()).crossJoin(F.broadcast(edges))
    # Ascending bin index: 1 + number of inner edges strictly below the score.
    inner = F.slice("edges", 2, F.greatest(F.size("edges") - 2, F.lit(0)))
    idx = 1 + F.size(F.filter(inner, lambda e: e < F.col(score)))
    nb = F.greatest(F.size("edges") - 1, F.lit(1))
    g = (s.withColumn("decile", (nb - idx + 1).cast("int"))
         .groupBy("decile").agg(F.min(score).alias("min_score"), F.max(score).alias("max_score"),
                                F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives")))
    g = g.withColumn("positive_pct", F.col("positives") / F.col("rows") * 100)
    w = Window.orderBy("decile")  # at most ``bins`` rows
    return g.withColumn("alert", F.coalesce(F.col("positive_pct") > 2 * F.lag("positive_pct").over(w), F.lit(False)))


def precision_at_top(scored: DataFrame, frac: float = 0.1, label: str = "label", score: str = "score",
                     key: str = "customer_id") -> DataFrame:
    """Mean label of the max(1, floor(frac*n)) highest scores, ties by key ascending."""
    ranked = ordering.global_row_number(scored.withColumn("_desc", -F.col(score)), ["_desc", key])
    n = scored.agg(F.greatest(F.floor(F.count(F.lit(1)) * frac), F.lit(1)).alias("_k"))
    return (ranked.crossJoin(F.broadcast(n)).filter(F.col("row_number") <= F.col("_k"))
            .agg(F.avg(F.col(label).cast("double")).alias("precision_at_top")))


def retention_savings(scored: DataFrame, customers: DataFrame, cost: float = 0.2, label: str = "label",
                      prediction: str = "prediction", value: str = "monetary_total") -> DataFrame:
    tp = scored.agg(F.count_if((F.col(prediction) == 1) & (F.col(label) == 1)).alias("tp"))
    mean_value = customers.agg(F.avg(value).alias("_m"))
    return tp.crossJoin(mean_value).select((F.col("tp") * F.col("_m") * (1 - cost)).alias("retention_savings"))


def business_impact(scored: DataFrame, customers: DataFrame, frac: float = 0.1, cost: float = 0.2) -> DataFrame:
    """precision_at_top, retention_savings and 0.4*AUC + 0.4*precision_at_top + 0.2*recall."""
    auc = roc_auc(scored).select("auc")
    pat = precision_at_top(scored, frac)
    sav = retention_savings(scored, customers, cost)
    rec = confusion_counts(scored).select(_div(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("_r"))
    j = pat.crossJoin(sav).crossJoin(auc).crossJoin(rec)
    return j.select("precision_at_top", "retention_savings",
                    (0.4 * F.col("auc") + 0.4 * F.col("precision_at_top") + 0.2 * F.col("_r")).alias("business_impact"))


def stratified_split(df: DataFrame, label: str, key: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact per-class split: round-half-up(test*n) rows of each class go to 'test'.

    Rows are ranked within class by a seeded hash of the key (ties by key), so
    the split depends only on seed and key, not on row order or partitioning.
    """
    h = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = ordering.global_row_number(h, [label, "_h", key], out="_rn")
    per = h.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)  # one row per class
    per = per.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    quota = F.floor(F.col("_n") * F.lit(test) + F.lit(0.5))
    out = ranked.join(F.broadcast(per), label)
    return out.withColumn("split", F.when(F.col("_rn") - F.col("_off") <= quota, "test").otherwise("train")) \
              .drop("_h", "_rn", "_n", "_off")


def regression_errors(scored: DataFrame, baseline: float, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Mean absolute and root mean squared error of estimates, beside those of always predicting ``baseline``."""
    errors = {"": F.col(actual) - F.col(predicted), "baseline_": F.col(actual) - F.lit(baseline)}
    return scored.agg(F.count(F.lit(1)).alias("rows"), *[
        c for name, e in errors.items()
        for c in (F.avg(F.abs(e)).alias(f"{name}mae"), F.sqrt(F.avg(e * e)).alias(f"{name}rmse"))])
