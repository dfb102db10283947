"""Seasonal ARIMA: planted coefficients, a repeated season, and the choice between orders."""

import datetime as dt

import numpy as np
import pytest

from cartwheel.operators import sarima as S
from cartwheel.plans import forecast


def test_least_squares_recovers_planted_coefficients():
    noise = np.random.default_rng(1).normal(size=3000)
    y = np.zeros(3000)
    for t in range(13, 3000):
        y[t] = 0.7 * y[t - 1] + 0.5 * y[t - 12] - 0.35 * y[t - 13] + noise[t] + 0.4 * noise[t - 1]
    order = (1, 0, 1, 1, 0, 0)
    raw = S.least_squares(lambda r: S.one_step_errors(y, *S.polynomials(r, order, 12))[13:], np.full(3, 0.2))
    ar, ma = S.polynomials(raw[None], order, 12)
    assert [ar[0, 1], ar[0, 12], ma[0, 1]] == pytest.approx([-0.7, -0.5, 0.4], abs=0.05)


def test_search_repeats_a_season_and_skips_short_series(spark):
    month = lambda i: dt.date(2020 + i // 12, i % 12 + 1, 1)
    rows = [("long", month(i), float(10 * (i % 12))) for i in range(60)] + [("short", month(i), 1.0) for i in range(9)]
    series = spark.createDataFrame(rows, "channel string, period_start date, value double")
    orders = [(0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0), (0, 0, 0, 0, 1, 0), (0, 0, 1, 0, 1, 0)]
    out = S.sarima_search(series, ["channel"], orders, 12, 12, "month").orderBy("period_start").collect()
    assert {(r.channel, r.order) for r in out} == {("long", "(0,0,0)(0,1,0)[12]")}
    assert [r.period_start for r in out] == [month(60 + i) for i in range(12)]
    assert [r.yhat for r in out] == pytest.approx([10.0 * i for i in range(12)], abs=1e-6)


def test_every_long_enough_series_is_forecast(spark, sf001):
    out = forecast.sarima_search(spark, sf001).toPandas()
    lengths = forecast.redemption_series(spark, sf001).groupBy("grain", "channel").count()
    sizes = out.groupby(["grain", "channel"]).size()
    assert len(sizes) == lengths.filter(f"count >= {S.FEWEST_PERIODS}").count() > 0
    assert sizes["week"].eq(26).all() and sizes["month"].eq(6).all()
    assert (out.yhat_lower <= out.yhat).all() and (out.yhat <= out.yhat_upper).all()
