"""Jobs that explain the saved churn model's scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import explain as X
from cartwheel.plans import models
from cartwheel.plans.inputs import Inputs
from cartwheel.session import layer_path
from cartwheel.sources.storage import materialize
from cartwheel.sources.tables import publish_table


def churn_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions to every shopper's score under the saved churn model."""
    table = materialize(models.churn_training_table(Inputs(spark, data_dir)))
    models.load_or_train_churn(spark, data_dir, table)
    return X.tree_contributions(spark, layer_path(spark, "models", "churn"), table)


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper's churn log-odds, split into a base value and one contribution per feature; written to gold."""
    return publish_table(churn_contributions(spark, data_dir), layer_path(spark, "gold", "churn_contributions"))


def contribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features drive churn scores most over all shoppers."""
    return X.contribution_summary(churn_contributions(spark, data_dir))


def explain_top_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What makes the twenty riskiest shoppers risky, feature by feature, with the mean of shoppers of like value.

    ``usual_contribution`` is the mean contribution of the feature over all shoppers in the same bin of its value.
    """
    binned = X.value_bins(materialize(churn_contributions(spark, data_dir)))
    usual = binned.groupBy("feature", "value_bin").agg(F.avg("contribution").alias("usual_contribution"))
    return X.explain_top_risk(binned).join(F.broadcast(usual), ["feature", "value_bin"]).select(
        "customer_id", "probability", "base_value", "position", "feature", "value", "contribution", "running_total",
        "value_bin", "usual_contribution")


def contribution_dependence(spark: SparkSession, data_dir: str, by: str = "monetary_total") -> DataFrame:
    """How each feature's contribution changes with its value, for shoppers of low, middle and high total spend."""
    out = X.contribution_dependence(materialize(churn_contributions(spark, data_dir)), by)
    return publish_table(out, layer_path(spark, "gold", "churn_contribution_dependence"))
