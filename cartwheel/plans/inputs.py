"""Lazily-built, shared inputs of the named jobs.

Every attribute is a lazy DataFrame over the raw Parquet tables in ``data_dir``;
nothing is materialised here, so Catalyst sees each job's whole plan and prunes
columns and pushes filters into the scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.columns import utc_date
from cartwheel.operators import clean, features
from cartwheel.sources.tables import read_raw


class Inputs:
    """The tables of ``data_dir``; with ``until``, only what was known by the end of that date."""

    def __init__(self, spark: SparkSession, data_dir: str, until=None):
        self.spark = spark
        self.data_dir = data_dir
        self.until = until

    def raw(self, name: str) -> DataFrame:
        df = read_raw(self.spark, self.data_dir, name)
        when = {"shoppers": "updated_at", "purchases": "transaction_date", "web_events": "event_date"}.get(name)
        if self.until is None or when is None:
            return df
        return df.filter(F.col(when) < F.date_add(F.lit(self.until).cast("date"), 1).cast("timestamp"))

    @cached_property
    def shoppers(self) -> DataFrame:
        """Current shopper rows, one per customer_id."""
        return clean.current_shoppers(self.raw("shoppers"))

    @cached_property
    def purchases(self) -> DataFrame:
        """Completed purchases (latest version per transaction, with a customer)."""
        return clean.completed_purchases(self.raw("purchases"))

    @cached_property
    def products(self) -> DataFrame:
        return clean.one_per_key(self.raw("products"), "product_id")

    @cached_property
    def exposures(self) -> DataFrame:
        return clean.unique_exposures(self.raw("campaign_exposures"))

    @cached_property
    def responses(self) -> DataFrame:
        return clean.unique_responses(self.raw("campaign_responses"))

    @cached_property
    def campaigns(self) -> DataFrame:
        return clean.one_per_key(self.raw("campaigns"), "campaign_id")

    @cached_property
    def events(self) -> DataFrame:
        """Unique web events of identified shoppers."""
        return clean.unique_events(self.raw("web_events"))

    @cached_property
    def rfm(self) -> DataFrame:
        return features.rfm_features(self.purchases, as_of=self.until)

    @cached_property
    def behavior(self) -> DataFrame:
        """Web activity over the last 90 days; older events are skipped by the scan, before repeats are dropped."""
        raw = self.raw("web_events")
        latest = self.until or (raw.filter(F.col("customer_id").isNotNull() & F.col("event_id").isNotNull())
                                .agg(F.max(utc_date("event_date"))).first()[0])
        if latest is None:
            return features.behavioral_features(self.events)
        start = F.date_sub(F.lit(latest).cast("date"), max(features.WINDOWS)).cast("timestamp")
        recent = clean.unique_events(raw.filter(F.col("event_date") >= start))
        return features.behavioral_features(recent, as_of=latest)

    @cached_property
    def campaign_history(self) -> DataFrame:
        return features.campaign_history(self.exposures, self.responses)

    @cached_property
    def shopper_rfm(self) -> DataFrame:
        """Every current shopper with recency/frequency/spend (0 for non-buyers)."""
        return features.shopper_rfm(self.shoppers, self.rfm, ("segment", "account_status"))

    @cached_property
    def churn_labels(self) -> DataFrame:
        return features.churn_labels(self.shoppers, self.rfm)

    @cached_property
    def feature_table(self) -> DataFrame:
        return features.customer_features(self.shoppers, self.rfm, self.behavior, self.campaign_history)
