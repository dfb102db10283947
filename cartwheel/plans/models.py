"""Model training, scoring and model-selection jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import churn_risk_band
from cartwheel.operators import evaluate as E
from cartwheel.operators import features as FT
from cartwheel.operators import models as M
from cartwheel.operators import clean, monitor, scores
from cartwheel.plans import customers
from cartwheel.plans.inputs import Inputs
from cartwheel.plans.monitoring import activity_30d, quarter_end_moments
from cartwheel.session import layer_path, path_exists
from cartwheel.sources.storage import materialize
from cartwheel.sources.tables import publish_table, write_table

MODEL_VERSION = "churn-gbt-1"


def churn_training_table(inp: Inputs, as_of=dt.date(2025, 12, 31)) -> DataFrame:
    """Gold features with account age; ``label`` is the rule-based churn label."""
    g = customers.gold_features(inp)
    return (g.withColumn("customer_age_days", F.datediff(F.lit(as_of), F.to_date("signup_date")))
             .withColumn("age", F.col("age").cast("double"))
             .withColumn("label", F.col("churn_label").cast("double"))
             .fillna(0, subset=sorted(set(M.CHURN_FEATURES) | set(M.LEADERBOARD_FEATURES))))


def hash_split(data: DataFrame, train: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Training and test shoppers by a hash of the id, which recomputing the data cannot change."""
    place = F.pmod(F.xxhash64("customer_id", F.lit(42)), F.lit(1000))
    return data.filter(place < 1000 * train), data.filter(place >= 1000 * train)


class ChurnModel:
    """Trains the churn GBT on a stratified 80/20 split and keeps its holdout scores.

    Training leaves the saved model alone; ``save`` replaces it.  ``table`` is the written training table of a job that
    has one already.
    """

    def __init__(self, spark: SparkSession, data_dir: str, max_iter: int = 100, table: DataFrame | None = None):
        self.spark = spark
        M.check_no_leakage(M.CHURN_FEATURES, M.LABEL_INPUTS["churn"])
        # Read by the split and by the join with it.
        data = materialize(churn_training_table(Inputs(spark, data_dir))) if table is None else table
        split = E.stratified_split(data.select("customer_id", "churn_label"), "churn_label", "customer_id")
        # Read by the fit and by every metric.
        self.data = materialize(data.join(split.select("customer_id", "split"), "customer_id"))
        self.model = M.fit(M.gbt(M.CHURN_FEATURES, max_iter=max_iter), self.data.filter(F.col("split") == "train"))
        self.test = M.score(self.model, self.data.filter(F.col("split") == "test"))

    def save(self) -> None:
        self.model.write().overwrite().save(layer_path(self.spark, "models", "churn"))

    def holdout(self) -> DataFrame:
        p = F.col("probability_1")
        return self.test.select("customer_id", F.col("churn_label").cast("int").alias("actual_churn"),
                                F.col("prediction").alias("predicted_churn"), p.alias("churn_probability"),
                                churn_risk_band(p).alias("risk_category"),
                                F.lit(MODEL_VERSION).alias("model_version"),
                                F.current_date().alias("prediction_date"))

    def metrics(self) -> DataFrame:
        m = M.binary_metrics(self.test)
        train = M.score(self.model, self.data.filter(F.col("split") == "train"))
        ks = E.ks_statistic(train.select("label", F.col("probability_1").alias("score")),
                            self.test.select("label", F.col("probability_1").alias("score"))).first()
        rows = [("auc", m["auc"]), ("precision", m["precision"]), ("recall", m["recall"]), ("f1", m["f1"]),
                ("ks_train", ks.ks_train), ("ks_test", ks.ks_test),
                ("leakage_suspected", float(ks.leakage_suspected or (m["auc"] or 0) > 0.99))]
        return self.spark.createDataFrame(rows, "metric string, value double")


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the churn GBT, save it with its feature list, publish holdout predictions and metrics."""
    cm = ChurnModel(spark, data_dir)
    cm.save()
    write_table(cm.metrics(), layer_path(spark, "gold", "churn_model_metrics"))
    h = cm.holdout()
    return publish_table(h, layer_path(spark, "gold", "churn_holdout_predictions")).select(
        "customer_id", "actual_churn", "predicted_churn", "churn_probability", "risk_category")


def churn_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions of the churn GBT with risk bands, version and date."""
    return ChurnModel(spark, data_dir).holdout()


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importance and rank of every input of the saved churn model, which is trained first if there is none."""
    return M.feature_importance(spark, load_or_train_churn(spark, data_dir))


def load_or_train_churn(spark: SparkSession, data_dir: str, table: DataFrame | None = None) -> PipelineModel:
    """The saved churn model; the first one is trained and saved where there is none yet, on ``table`` if given."""
    path = layer_path(spark, "models", "churn")
    if not path_exists(spark, path):
        ChurnModel(spark, data_dir, table=table).save()
    return PipelineModel.load(path)


def weekly_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every shopper with the saved churn model plus value and engagement scores."""
    inp = Inputs(spark, data_dir)
    feats = materialize(churn_training_table(inp))
    s = M.score(load_or_train_churn(spark, data_dir, feats), feats)
    value = scores.customer_value_score(inp.shopper_rfm).select("customer_id", F.col("value_score"))
    eng = scores.engagement_score(activity_30d(inp)).select("customer_id", "engagement")
    p = F.col("probability_1")
    out = (s.select("customer_id", p.alias("churn_probability"), F.col("prediction").alias("churn_prediction"),
                    churn_risk_band(p).alias("churn_risk_category"))
           .join(value, "customer_id").join(eng, "customer_id")
           .select("customer_id", "churn_probability", "churn_prediction", "churn_risk_category",
                   F.col("value_score").alias("customer_value_score"), F.col("engagement").alias("engagement_score"),
                   F.current_date().alias("score_date"), F.lit(MODEL_VERSION).alias("model_version")))
    return publish_table(out, layer_path(spark, "gold", "churn_scores"))


def features_before(inp: Inputs, cutoff) -> DataFrame:
    """Shopper features from data dated strictly before ``cutoff`` (recency measured at it)."""
    c = F.lit(cutoff).cast("date")
    pur = inp.purchases.filter(F.col("transaction_day") < c)
    rfm = FT.rfm_features(pur, as_of=cutoff)
    # Repeats of an event are equal, so the scan may skip all other days before they are dropped.
    recent = inp.raw("web_events").filter((F.col("event_date") >= F.date_sub(c, 30).cast("timestamp"))
                                          & (F.col("event_date") < c.cast("timestamp")))
    beh = FT.behavioral_features(clean.unique_events(recent), windows=(30,), as_of=cutoff)
    hist = FT.campaign_history(inp.exposures.filter(F.col("exposure_date") < c),
                               inp.responses.filter(F.col("response_date") < c))
    j = inp.shoppers.select("customer_id").join(rfm, "customer_id", "left").join(beh, "customer_id", "left") \
        .join(hist, "customer_id", "left")
    num = [f.name for f in j.schema.fields if f.dataType.typeName() in ("long", "integer", "double")]
    return j.fillna(0, subset=num)


def write_holdout_auc(scored: DataFrame, name: str) -> None:
    """Write the AUC of holdout rows (``label``, ``probability_1``) to a metrics table."""
    auc = E.roc_auc(scored.select("label", F.col("probability_1").alias("score")))
    write_table(auc, layer_path(scored.sparkSession, "gold", name))


def point_in_time_churn_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a small forest on observed churn, from purchases known before each observation, and score them all.

    A fifth of the shoppers, with all their observations, is held out for the AUC in the metrics table.
    """
    inp = Inputs(spark, data_dir)
    outcomes = inp.raw("churn_outcomes")
    shoppers = outcomes.select("customer_id", F.lit(0).alias("_class")).distinct()
    held_out = E.stratified_split(shoppers, "_class", "customer_id").select(
        "customer_id", (F.col("split") == "test").alias("is_holdout"))
    data = materialize(FT.purchases_before(outcomes, inp.purchases).join(held_out, "customer_id")
                       .withColumn("label", F.col("is_churned").cast("double")))
    model = M.fit(M.forest(M.POINT_IN_TIME_FEATURES, num_trees=10, max_depth=3, scale=False),
                  data.filter(~F.col("is_holdout")))
    model.write().overwrite().save(layer_path(spark, "models", "point_in_time_churn"))
    scored = M.score(model, data)
    write_holdout_auc(scored.filter("is_holdout"), "point_in_time_churn_metrics")
    return publish_table(
        scored.select("customer_id", "event_timestamp", "is_churned", *M.POINT_IN_TIME_FEATURES, "is_holdout",
                      F.col("probability_1").alias("churn_probability")),
        layer_path(spark, "gold", "point_in_time_churn_scores"))


def lifetime_value_forecast(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """Each buyer's spend in the next ``days``, by a forest that learned from the last ``days``, with a backtest.

    A fifth of the buyers known before the backtest is held out; their errors go to the metrics table, beside those of
    predicting the mean.  Where nobody bought before the backtest, nothing can be learned and all estimates are null.
    """
    purchases = Inputs(spark, data_dir).purchases.filter("total_amount > 0 and total_amount < 100000")
    buyers = materialize(FT.value_history(purchases, days))
    known = buyers.filter("past is not null").select("customer_id", F.lit(0).alias("_class"))
    held_out = E.stratified_split(known, "_class", "customer_id").select(
        "customer_id", (F.col("split") == "test").alias("is_holdout"))
    past = materialize(buyers.join(held_out, "customer_id").select("customer_id", "past.*", "spent", "is_holdout"))
    train = past.filter(~F.col("is_holdout"))
    mean = train.agg(F.avg("spent")).first()[0]
    if mean is None:
        nothing = F.lit(None).cast("double")
        out = buyers.select("customer_id", nothing.alias("actual_value"), F.lit(None).cast("boolean").alias("is_holdout"),
                            nothing.alias("backtest_value"), nothing.alias("predicted_value"))
        return publish_table(out, layer_path(spark, "gold", "lifetime_value"))
    model = M.fit(M.value_forest(M.VALUE_FEATURES, label="spent"), train)
    model.write().overwrite().save(layer_path(spark, "models", "lifetime_value"))
    backtest = model.transform(past).select("customer_id", F.col("spent").alias("actual_value"), "is_holdout",
                                            F.col("prediction").alias("backtest_value"))
    write_table(E.regression_errors(backtest.filter("is_holdout"), mean, "actual_value", "backtest_value"),
                layer_path(spark, "gold", "lifetime_value_metrics"))
    ahead = model.transform(buyers.select("customer_id", "now.*")).select(
        "customer_id", F.col("prediction").alias("predicted_value"))
    out = ahead.join(backtest, "customer_id", "left").select(
        "customer_id", "actual_value", "is_holdout", "backtest_value", "predicted_value")
    return publish_table(out, layer_path(spark, "gold", "lifetime_value"))


def _as_of(inp: Inputs):
    return inp.purchases.agg(F.max("transaction_day")).first()[0]


def propensity_scoring(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """30-day purchase propensity from features built before the label window; scores everyone."""
    inp = Inputs(spark, data_dir)
    as_of = _as_of(inp)
    cutoff = as_of - dt.timedelta(days=days)
    feats = features_before(inp, cutoff)
    lab = FT.purchase_label(inp.shoppers, inp.purchases, days, as_of=as_of)
    data = materialize(feats.join(lab, "customer_id").withColumn("label", F.col(f"purchased_{days}d").cast("double")))
    split = E.stratified_split(data.select("customer_id", "label"), "label", "customer_id")
    data = data.join(split.select("customer_id", "split"), "customer_id")
    model = M.fit(M.gbt(M.PROPENSITY_FEATURES), data.filter(F.col("split") == "train"))
    model.write().overwrite().save(layer_path(spark, "models", "propensity"))
    s = M.score(model, data)
    write_holdout_auc(s.filter(F.col("split") == "test"), "propensity_metrics")
    cat = F.when(F.col("probability_1") < 0.3, "Low").when(F.col("probability_1") < 0.7, "Medium").otherwise("High")
    out = s.select("customer_id", F.col("label").cast("int").alias("propensity_label"),
                   F.col("probability_1").alias("propensity_score"), cat.alias("propensity_category"))
    return publish_table(out, layer_path(spark, "gold", "propensity_scores"))


def dormant_balance_activation(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Unredeemed balance per buyer, redemption probability and activation priority."""
    inp = Inputs(spark, data_dir)
    bal = publish_table(FT.dormant_balance(inp.rfm, inp.responses, inp.exposures),
                        layer_path(spark, "gold", "dormant_balance"))
    last_resp = inp.responses.agg(F.max("response_date")).first()[0]
    cutoff = last_resp - dt.timedelta(days=days)
    feats = features_before(inp, cutoff)
    before = FT.dormant_balance(FT.rfm_features(inp.purchases.filter(F.col("transaction_day") < F.lit(cutoff)),
                                                as_of=cutoff),
                                inp.responses.filter(F.col("response_date") < F.lit(cutoff)),
                                inp.exposures).select("customer_id", "balance", "days_since_redemption")
    hits = (inp.responses.filter((F.col("response_type") == "Purchase") & (F.col("response_date") >= F.lit(cutoff)))
            .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    data = materialize(bal.select("customer_id").join(feats, "customer_id").join(before, "customer_id", "left")
                       .fillna(0, subset=["balance"]).fillna(9999, subset=["days_since_redemption"])
                       .join(hits, "customer_id", "left").fillna(0.0, subset=["label"]))
    train, test = hash_split(data, 0.8)
    model = M.fit(M.gbt(M.REDEMPTION_FEATURES), train)
    write_holdout_auc(M.score(model, test), "redemption_metrics")
    p = M.score(model, data).select("customer_id", F.col("probability_1").alias("redemption_probability"))
    pr = scores.activation_priority(bal.join(p, "customer_id"))
    out = pr.select("customer_id", "balance", "redemption_probability", "value_at_risk", "priority")
    return publish_table(out, layer_path(spark, "gold", "activation_priority"))


def forest_table(inp: Inputs, lookback: int = 90) -> DataFrame:
    """Forest inputs: recency/frequency before a cutoff ``lookback`` days back; label low_activity now.

    They are computed once, as the fits and every metric read them.
    """
    as_of = _as_of(inp)
    feats = features_before(inp, as_of - dt.timedelta(days=lookback))
    lab = FT.low_activity_label(inp.rfm).select("customer_id", F.col("low_activity").cast("double").alias("label"))
    return materialize(feats.join(lab, "customer_id"))


def random_forest_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest low-activity model, 70/30 split; holdout metrics; saved pipeline."""
    data = forest_table(Inputs(spark, data_dir))
    train, test = hash_split(data)
    model = M.fit(M.forest(M.FOREST_FEATURES), train)
    model.write().overwrite().save(layer_path(spark, "models", "random_forest"))
    s = materialize(M.score(model, test))
    m = {"auc": M.binary_metrics(s)["auc"], **M.weighted_metrics(s)}
    return spark.createDataFrame(sorted(m.items()), "metric string, value double")


def cross_validated_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold CV over the 2x2x2 forest grid; best mean AUC refitted on all training rows."""
    data = forest_table(Inputs(spark, data_dir))
    train, _ = hash_split(data)
    model, rows = M.cross_validate_forest(train, M.FOREST_FEATURES)
    model.bestModel.write().overwrite().save(layer_path(spark, "models", "random_forest_cv"))
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "num_trees int, max_depth int, subsampling_rate double, mean_auc double, best boolean")


SEARCH_CONFIGS = ((50, 5, 10), (100, 10, 5), (200, 15, 2))


def holdout_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three forest configurations on one holdout; the first best AUC wins."""
    inp = Inputs(spark, data_dir)
    as_of = _as_of(inp)
    feats = features_before(inp, as_of - dt.timedelta(days=90))
    labels = inp.churn_labels.select("customer_id", F.col("churn_label").cast("double").alias("label"))
    data = materialize(feats.join(labels, "customer_id"))
    train, test = hash_split(data)
    rows = []
    for i, (trees, depth, leaf) in enumerate(SEARCH_CONFIGS, start=1):
        model = M.fit(M.forest(M.SEARCH_FEATURES, num_trees=trees, max_depth=depth, min_leaf=leaf, scale=False), train)
        m = M.binary_metrics(M.score(model, test))
        rows.append((i, m["auc"], m["accuracy"], m["f1"]))
    best = max(range(len(rows)), key=lambda i: (rows[i][1], -i))
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "config int, auc double, accuracy double, f1 double, best boolean")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, random forest and logistic regression (baseline) on one stratified split."""
    inp = Inputs(spark, data_dir)
    data = materialize(churn_training_table(inp))
    split = E.stratified_split(data.select("customer_id", "churn_label"), "churn_label", "customer_id")
    data = data.join(split.select("customer_id", "split"), "customer_id")
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    learners = {"gbt": M.gbt(M.LEADERBOARD_FEATURES), "random_forest": M.forest(M.LEADERBOARD_FEATURES),
                "logistic_regression": M.logistic(M.LEADERBOARD_FEATURES)}
    res = {n: M.binary_metrics(M.score(M.fit(p, train), test)) for n, p in learners.items()}
    base = res["logistic_regression"]["auc"]
    order = sorted(res, key=lambda n: (-res[n]["auc"], n))
    rows = [(n, res[n]["auc"], res[n]["accuracy"], res[n]["precision"], res[n]["recall"], res[n]["f1"],
             res[n]["auc"] - base, order.index(n) + 1) for n in res]
    return spark.createDataFrame(rows, "learner string, auc double, accuracy double, precision double, "
                                       "recall double, f1 double, auc_delta double, rank int")


def automated_retraining(spark: SparkSession, data_dir: str, schedule_due: bool = False) -> DataFrame:
    """Drift and live accuracy decide retraining; a challenger replaces the champion only if better.

    Live accuracy is the champion's accuracy on observed churn outcomes; both
    models are compared on the same stratified holdout.  Without a reason to
    retrain no challenger is trained, and its metrics are null.
    """
    inp = Inputs(spark, data_dir)
    table = materialize(churn_training_table(inp))
    champion = load_or_train_churn(spark, data_dir, table)
    drift = monitor.mean_shift_drift(quarter_end_moments(inp))
    outcomes = inp.raw("churn_outcomes")
    live = (M.score(champion, table).join(FT.latest_features(outcomes, ts="event_timestamp"), "customer_id")
            .select(F.col("is_churned").alias("churn_label"), F.col("prediction").alias("churn_prediction")))
    decision = monitor.retrain_decision(drift, live, schedule_due=schedule_due).first()
    outcome = (float(decision.accuracy), decision.reasons, bool(decision.retrain))
    compared = (None, None, None, None, False)
    if decision.retrain:
        compared = promote_if_better(champion, ChurnModel(spark, data_dir, table=table))
    return spark.createDataFrame(
        [(*outcome, *compared)],
        "live_accuracy double, reasons string, retrain boolean, champion_accuracy double, "
        "challenger_accuracy double, champion_auc double, challenger_auc double, promoted boolean")


def promote_if_better(champion: PipelineModel, challenger: ChurnModel) -> tuple[float, float, float, float, bool]:
    """Save the challenger only if it beats the champion on the challenger's holdout.

    Returns champion and challenger accuracy, champion and challenger AUC, and whether it was promoted.
    """
    spark = challenger.spark
    old = M.binary_metrics(M.score(champion, challenger.data.filter(F.col("split") == "test")))
    new = M.binary_metrics(challenger.test)
    table = lambda m: spark.createDataFrame([(m["accuracy"], m["auc"])], "accuracy double, auc double")
    promote = bool(monitor.champion_challenger(table(old), table(new)).first().promote)
    if promote:
        challenger.save()
    return old["accuracy"], new["accuracy"], old["auc"], new["auc"], promote
