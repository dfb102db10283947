"""Governed view, column classes, feature store upsert and point-in-time joins."""

import datetime as dt
import os

import pytest

from cartwheel.operators import features as FT


def test_point_in_time_ties_and_misses(spark):
    hist = spark.createDataFrame([("a", dt.datetime(2024, 1, 31, 23, 59, 59), 1, 10.0),
                                  ("a", dt.datetime(2024, 2, 29, 23, 59, 59), 2, 20.0)],
                                 "customer_id string, update_timestamp timestamp, frequency long, monetary_total double")
    lab = spark.createDataFrame([("a", dt.datetime(2024, 2, 29, 23, 59, 59), 1), ("a", dt.datetime(2024, 1, 1), 0),
                                 ("b", dt.datetime(2024, 3, 1), 1)],
                                "customer_id string, event_timestamp timestamp, is_churned long")
    out = {(r.customer_id, r.event_timestamp): r for r in FT.point_in_time_join(lab, hist).collect()}
    assert out[("a", dt.datetime(2024, 2, 29, 23, 59, 59))].frequency == 2
    assert out[("a", dt.datetime(2024, 1, 1))].feature_timestamp is None
    assert out[("b", dt.datetime(2024, 3, 1))].frequency is None
