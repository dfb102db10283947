"""Seasonal ARIMA models of many short series: every order of a grid is fitted, the lowest AIC forecasts.

Models are fitted by conditional least squares (errors before the series are 0) without a constant, and only
stationary and invertible ones are searched, so estimates differ slightly from maximum likelihood.  All orders of a
series are compared on the same periods.  Each pair of a series and an order is its own group of one Spark job.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators.forecast import Z90

# Orders (p, d, q, P, D, Q) for weekly series of yearly season and for monthly ones.
WEEKLY_ORDERS = list(product((0, 1), (0,), (0, 1), (0, 1), (0,), (0, 1)))
MONTHLY_ORDERS = list(product((0, 1, 2), (0, 1), (0, 1, 2), (0, 1), (0, 1), (0, 1)))

# An order that leaves fewer periods to compare than this is not fitted.
FEWEST_PERIODS = 16


def lost_periods(order: tuple[int, ...], season: int) -> int:
    """Periods at the start of a series that only serve as an order's past."""
    p, d, _, P, D, _ = order
    return p + d + season * (P + D)


def stable_coefficients(raw: np.ndarray) -> np.ndarray:
    """Coefficients of a stationary autoregression from any real numbers, by the Durbin-Levinson recursion."""
    out = np.empty((len(raw), 0))
    for partial in np.tanh(raw.T):
        out = np.column_stack([out - partial[:, None] * out[:, ::-1], partial])
    return out


def lag_polynomial(near: np.ndarray, seasonal: np.ndarray, season: int) -> np.ndarray:
    """(1 - near lags)(1 - seasonal lags), one row a parameter set."""
    sets, p = near.shape
    short = np.column_stack([np.ones(sets), -near])
    out = np.zeros((sets, p + 1 + season * seasonal.shape[1]))
    out[:, :p + 1] = short
    for k in range(seasonal.shape[1]):
        at = season * (k + 1)
        out[:, at:at + p + 1] -= seasonal[:, k:k + 1] * short
    return out


def polynomials(raw: np.ndarray, order: tuple[int, ...], season: int) -> tuple[np.ndarray, np.ndarray]:
    """Autoregressive and moving-average polynomials of each parameter set."""
    p, _, q, P, _, _ = order
    near, errors, seasonal, seasonal_errors = (stable_coefficients(part) for part in
                                               np.split(raw, [p, p + q, p + q + P], axis=1))
    return lag_polynomial(near, seasonal, season), lag_polynomial(errors, seasonal_errors, season)


def one_step_errors(changes: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """One-step errors of each parameter set, one column a set; the first periods serve as past and get 0."""
    n, past = len(changes), ar.shape[1] - 1
    errors = np.zeros((n, len(ar)))
    for lag in range(past + 1):
        errors[past:] += changes[past - lag:n - lag, None] * ar[:, lag]
    lags = [lag for lag in range(1, ma.shape[1]) if ma[:, lag].any()]
    if lags:
        for t in range(past, n):
            for lag in lags:
                if t - lag >= past:
                    errors[t] -= ma[:, lag] * errors[t - lag]
    return errors


def least_squares(errors_of, start: np.ndarray, steps: int = 60) -> np.ndarray:
    """Levenberg-Marquardt with numeric derivatives; ``errors_of`` takes parameter sets as rows."""
    best, damping, nudge = start, 1e-2, 1e-5
    for _ in range(steps if len(start) else 0):
        errors = errors_of(np.vstack([best, best + nudge * np.eye(len(best))]))
        now = errors[:, 0]
        slopes = (errors[:, 1:] - now[:, None]) / nudge
        normal, gradient = slopes.T @ slopes, slopes.T @ now
        while damping < 1e8:
            step = np.linalg.solve(normal + damping * (np.diag(np.diag(normal)) + 1e-9 * np.eye(len(best))), -gradient)
            gain = now @ now - np.sum(errors_of((best + step)[None]) ** 2)
            if gain > 0:
                break
            damping *= 10
        else:
            return best
        best, damping = best + step, damping / 10
        if gain < 1e-8 * (now @ now):
            return best
    return best


def fit_and_forecast(y: np.ndarray, order: tuple[int, ...], season: int, first: int,
                     horizon: int) -> tuple[float, np.ndarray, np.ndarray]:
    """AIC over the periods from ``first`` on, forecasts, and their standard errors."""
    p, d, q, P, D, Q = order
    differences = np.ones(1)
    for lag in [1] * d + [season] * D:
        differences = np.convolve(differences, [1.0] + [0.0] * (lag - 1) + [-1.0])
    changes = np.convolve(y, differences)[len(differences) - 1:len(y)]
    skip = first - (len(y) - len(changes))

    def errors_of(raw: np.ndarray) -> np.ndarray:
        return one_step_errors(changes, *polynomials(raw, order, season))[skip:]

    raw = least_squares(errors_of, np.full(p + q + P + Q, 0.2))[None]
    used = errors_of(raw)[:, 0]
    variance = max(float(np.mean(used ** 2)), 1e-12)
    aic = len(used) * np.log(variance) + 2 * (raw.size + 1)

    ar, ma = polynomials(raw, order, season)
    past = np.convolve(ar[0], differences)
    values = np.concatenate([y, np.zeros(horizon)])
    errors = np.concatenate([np.zeros(len(y) - len(changes)), one_step_errors(changes, ar, ma)[:, 0],
                             np.zeros(horizon)])
    shock = np.zeros(horizon)
    for h in range(horizon):
        t = len(y) + h
        values[t] = sum(ma[0, lag] * errors[t - lag] for lag in range(1, min(t + 1, ma.shape[1]))) \
            - sum(past[lag] * values[t - lag] for lag in range(1, len(past)))
        shock[h] = (ma[0, h] if h < ma.shape[1] else 0.0) \
            - sum(past[lag] * shock[h - lag] for lag in range(1, min(h, len(past) - 1) + 1))
    return float(aic), values[len(y):], np.sqrt(variance * np.cumsum(shock ** 2))


def sarima_search(series: DataFrame, keys: list[str], orders: list[tuple[int, ...]], season: int, horizon: int,
                  freq: str) -> DataFrame:
    """Forecast each series ``horizon`` periods ahead by its order of lowest AIC; the first order wins ties.

    ``series`` has ``keys``, ``period_start`` and ``value`` for every period (``freq`` 'week' or 'month').  Values are
    modelled as log(1 + value), negative ones as 0.  Orders that are too long for a series are left out; a series of
    fewer than 16 periods has no forecast.
    """
    schema = T.StructType([series.schema[k] for k in keys] + [
        T.StructField("place", T.IntegerType()), T.StructField("order", T.StringType()),
        T.StructField("aic", T.DoubleType()), T.StructField("period_start", T.DateType()),
        T.StructField("yhat", T.DoubleType()), T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType())])
    columns = schema.fieldNames()

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("period_start")
        place, n = int(group["place"].iloc[0]), len(group)
        order = orders[place]
        comparable = [lost for lost in (lost_periods(o, season) for o in orders) if n - lost >= FEWEST_PERIODS]
        if n - lost_periods(order, season) < FEWEST_PERIODS:
            return pd.DataFrame(columns=columns)
        y = np.log1p(np.maximum(group["value"].to_numpy(dtype=float), 0.0))
        aic, mean, error = fit_and_forecast(y, order, season, max(comparable), horizon)
        step = pd.DateOffset(weeks=1) if freq == "week" else pd.DateOffset(months=1)
        last = pd.Timestamp(group["period_start"].iloc[-1])
        out = pd.DataFrame({
            "place": place, "order": "({},{},{})({},{},{})[{}]".format(*order, season), "aic": aic,
            "period_start": [(last + step * (h + 1)).date() for h in range(horizon)], "yhat": np.expm1(mean),
            "yhat_lower": np.expm1(mean - Z90 * error), "yhat_upper": np.expm1(mean + Z90 * error)})
        for key in keys:
            out[key] = group[key].iloc[0]
        return out[columns]

    fitted = (series.select(*keys, "period_start", "value", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1)))
                            .alias("place"))
              .groupBy(*keys, "place").applyInPandas(fit, schema))
    best = F.min(F.struct("aic", "place")).over(Window.partitionBy(*keys))
    return (fitted.withColumn("_best", best).filter(F.col("place") == F.col("_best.place")).drop("_best", "place"))
