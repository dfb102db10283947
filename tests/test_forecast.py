"""Forecasting: series, calendar, and planted-trend recovery."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartwheel.operators import forecast as T
from cartwheel.plans import forecast as P
from tests.oracle import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_series_matches_reference_sql(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    compare(P.redemption_series(spark, d), P.REDEMPTION_SERIES_SQL, d)


def test_calendar_2024(spark):
    cal = {r.holiday: r.ds for r in T.retail_calendar(spark, spark.createDataFrame([(2024,)], "year int")).collect()}
    assert cal["easter"] == dt.date(2024, 3, 31) and cal["carnival"] == dt.date(2024, 2, 13)
    assert cal["mothers_day"] == dt.date(2024, 5, 12) and cal["fathers_day"] == dt.date(2024, 8, 11)
    assert cal["black_friday"] == dt.date(2024, 11, 29) and len(cal) == 9


def test_calendar_features_overlap(spark):
    cal = T.retail_calendar(spark, spark.createDataFrame([(2024,)], "year int"))
    days = spark.createDataFrame([("x", dt.date(2024, 3, 15), 1.0), ("x", dt.date(2024, 1, 2), 1.0)],
                                 "channel string, period_start date, value double")
    out = {r.period_start: r for r in T.calendar_features(days, cal).collect()}
    assert out[dt.date(2024, 1, 2)].event_count == 0 and out[dt.date(2024, 1, 2)].events == []
    assert out[dt.date(2024, 3, 15)].events == ["consumer_day"]


def test_trend_recovers_planted_line(spark):
    start = pd.Timestamp("2024-01-01")
    rows = [("a", (start + pd.Timedelta(weeks=i)).date(), 100.0 + 5.0 * i) for i in range(60)]
    s = spark.createDataFrame(rows, "channel string, period_start date, value double")
    out = T.trend_forecast(s, ["channel"], horizon=8).orderBy("period_start").toPandas()
    assert len(out) == 68 and out.y.isna().sum() == 8
    assert out.yhat.iloc[-1] == pytest.approx(100 + 5 * 67, rel=0.01)
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()


def test_redemption_forecast_rows(spark, sf001):
    out = P.redemption_forecast(spark, sf001).toPandas().sort_values("week_start")
    weeks = pd.to_datetime(out.week_start)
    assert (weeks.diff().dropna() == pd.Timedelta(days=7)).all() and out.y.isna().sum() == 8
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()


def test_seasonal_forecast_rows(spark, sf001):
    out = P.seasonal_forecast(spark, sf001).toPandas()
    assert (out.yhat >= -1).all() and (out.yhat_lower <= out.yhat_upper).all()
    assert out.groupby("channel").y.apply(lambda s: s.isna().sum()).eq(6).all()
