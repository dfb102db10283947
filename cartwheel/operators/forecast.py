"""Forecasting of conversion-value series, one model per series.

Series are long tables ``(series keys, period_start, value)``; models are fitted
per series with ``groupBy(keys).applyInPandas`` (each group is one series, a few
hundred periods), so the job scales with the number of series.  The trend model
is piecewise linear with candidate changepoints and a ridge penalty on their
slope changes (after Taylor and Letham, "Forecasting at Scale", 2018); the
seasonal model adds yearly Fourier terms and retail-calendar regressors on the
log1p scale.  Values differ from other implementations of those models.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Z90 = 1.6448536269514722  # standard normal 95th percentile: two-sided 90% interval


def redemption_series(responses: DataFrame, exposures: DataFrame, grain: str = "week") -> DataFrame:
    """Conversions and value per channel and period, every period from the channel's first
    to last present (empty periods 0).  ``grain``: 'day', 'week' (Monday) or 'month'."""
    conv = responses.filter(F.col("response_type") == "Purchase")
    ch = exposures.select("exposure_id", "channel")
    j = conv.join(ch, "exposure_id", "left").withColumn("channel", F.coalesce("channel", F.lit("unknown")))
    unit = {"day": "DAY", "week": "WEEK", "month": "MONTH"}[grain]
    period = F.to_date(F.date_trunc(unit, F.col("response_date").cast("timestamp")))
    g = j.groupBy("channel", period.alias("period_start")).agg(
        F.count(F.lit(1)).alias("conversions"), F.sum(F.coalesce("response_value", F.lit(0.0))).alias("value"))
    step = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAY", "month": "INTERVAL 1 MONTH"}[grain]
    span = g.groupBy("channel").agg(F.min("period_start").alias("_a"), F.max("period_start").alias("_b"))
    grid = span.select("channel", F.explode(F.sequence("_a", "_b", F.expr(step))).alias("period_start"))
    out = grid.join(g, ["channel", "period_start"], "left")
    return out.select(F.lit(grain).alias("grain"), "channel", "period_start",
                      F.coalesce("conversions", F.lit(0)).cast("long").alias("conversions"),
                      F.coalesce("value", F.lit(0.0)).alias("value"))


def _easter(y: Column) -> Column:
    """Gregorian Easter Sunday (anonymous Gregorian computus) as a date column."""
    a = F.pmod(y, F.lit(19))
    b, c = F.floor(y / 100), F.pmod(y, F.lit(100))
    d, e = F.floor(b / 4), F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i, k = F.floor(c / 4), F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = F.pmod(h + l_ - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y, month.cast("int"), day.cast("int"))


def retail_calendar(spark: SparkSession, years: DataFrame) -> DataFrame:
    """Nine retail events per year with their day windows (holiday, ds, lower_window, upper_window).

    ``years`` has one column ``year``.  Event rules: carnival Tuesday = Easter - 47
    (0, +4); Easter (-7, 0); consumer day 15 March (-7, 0); Mother's Day, second
    Sunday of May (-7, 0); Valentine's Day 12 June (-15, +7); Father's Day, second
    Sunday of August (-7, 0); Children's Day 12 October (-5, 0); Black Friday, last
    Friday of November (-3, +1); Christmas 25 December (-10, 0).
    """
    y = F.col("year").cast("int")

    def second_sunday(month: int) -> Column:
        return F.date_add(F.next_day(F.date_sub(F.make_date(y, F.lit(month), F.lit(1)), 1), "Sun"), 7)
    easter = _easter(y)

    def ev(name: str, ds: Column, lo: int, hi: int) -> Column:
        return F.struct(F.lit(name).alias("holiday"), ds.alias("ds"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
    events = F.array(
        ev("carnival", F.date_sub(easter, 47), 0, 4),
        ev("easter", easter, -7, 0),
        ev("consumer_day", F.make_date(y, F.lit(3), F.lit(15)), -7, 0),
        ev("mothers_day", second_sunday(5), -7, 0),
        ev("valentines_day", F.make_date(y, F.lit(6), F.lit(12)), -15, 7),
        ev("fathers_day", second_sunday(8), -7, 0),
        ev("childrens_day", F.make_date(y, F.lit(10), F.lit(12)), -5, 0),
        ev("black_friday", F.next_day(F.date_sub(F.last_day(F.make_date(y, F.lit(11), F.lit(1))), 7), "Fri"), -3, 1),
        ev("christmas", F.make_date(y, F.lit(12), F.lit(25)), -10, 0))
    return years.select(F.inline(events)).select(
        "holiday", "ds", F.col("lo").cast("long").alias("lower_window"), F.col("hi").cast("long").alias("upper_window"))


def calendar_features(series: DataFrame, calendar: DataFrame, day_col: str = "period_start") -> DataFrame:
    """Count and names of the calendar windows containing each series day (overlaps add up).

    The calendar has nine rows per year, so it is broadcast to a range join.
    """
    cal = calendar.select("holiday", F.date_add("ds", F.col("lower_window").cast("int")).alias("_from"),
                          F.date_add("ds", F.col("upper_window").cast("int")).alias("_to"))
    keys = [c for c in series.columns]
    j = series.join(F.broadcast(cal), (F.col(day_col) >= F.col("_from")) & (F.col(day_col) <= F.col("_to")), "left")
    return j.groupBy(*keys).agg(F.count("holiday").cast("int").alias("event_count"),
                                F.array_sort(F.collect_list("holiday")).alias("events"))


# --- per-series models (pandas inside one group = one series) -----------------------------------

def _trend_design(t: np.ndarray, changepoints: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in changepoints])


def fit_trend(t: np.ndarray, y: np.ndarray, n_changepoints: int = 25, span: float = 0.8,
              penalty: float = 10.0, extra: np.ndarray | None = None):
    """Penalised least squares: level + slope + slope changes at candidate changepoints."""
    n = len(t)
    hist = t[: max(1, int(np.ceil(n * span)))]
    cps = np.unique(np.quantile(hist, np.linspace(0, 1, min(n_changepoints, max(len(hist) - 1, 0)) + 2)[1:-1])) \
        if n > 2 else np.array([])
    X = _trend_design(t, cps)
    if extra is not None and extra.size:
        X = np.column_stack([X, extra])
    pen = np.zeros(X.shape[1])
    pen[2: 2 + len(cps)] = penalty
    if extra is not None and extra.size:
        pen[2 + len(cps):] = 1e-3
    beta = np.linalg.solve(X.T @ X + np.diag(pen) + 1e-9 * np.eye(X.shape[1]), X.T @ y)
    resid = y - X @ beta
    sigma = float(np.sqrt(np.sum(resid ** 2) / max(n - 2, 1))) if n > 1 else 0.0
    return beta, cps, sigma


def _scaled_time(ds: pd.Series, origin: pd.Timestamp, scale: float) -> np.ndarray:
    return ((pd.to_datetime(ds) - origin).dt.days.to_numpy(dtype=float)) / scale


def _fourier(ds: pd.Series, order: int = 3, period: float = 365.25) -> np.ndarray:
    days = (pd.to_datetime(ds) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(dtype=float)
    cols = []
    for k in range(1, order + 1):
        cols += [np.sin(2 * np.pi * k * days / period), np.cos(2 * np.pi * k * days / period)]
    return np.column_stack(cols) if cols else np.empty((len(days), 0))


def forecast_series(pdf: pd.DataFrame, horizon: int, freq: str, seasonal: bool = False, log: bool = False,
                    events: pd.DataFrame | None = None) -> pd.DataFrame:
    """Fit one series (columns period_start, value) and forecast ``horizon`` periods past its end."""
    pdf = pdf.sort_values("period_start")
    obs = pd.to_datetime(pdf["period_start"])
    step = pd.DateOffset(weeks=1) if freq == "week" else pd.DateOffset(months=1)
    future = [obs.iloc[-1] + step * (i + 1) for i in range(horizon)]
    all_ds = pd.Series(list(obs) + future)
    y = pdf["value"].to_numpy(dtype=float)
    target = np.log1p(np.maximum(y, 0.0)) if log else y
    origin, scale = obs.iloc[0], max(float((obs.iloc[-1] - obs.iloc[0]).days), 1.0)
    t_all = _scaled_time(all_ds, origin, scale)
    extra_all = np.empty((len(all_ds), 0))
    if seasonal:
        extra_all = _fourier(all_ds, 3)
        if events is not None and len(events):
            ev = events.set_index(pd.to_datetime(events["period_start"]))["event_count"]
            extra_all = np.column_stack([extra_all, all_ds.map(lambda d: float(ev.get(d, 0.0))).to_numpy()])
    n = len(y)
    beta, cps, sigma = fit_trend(t_all[:n], target, extra=extra_all[:n] if extra_all.size else None)
    X_all = _trend_design(t_all, cps)
    if extra_all.size:
        X_all = np.column_stack([X_all, extra_all])
    yhat = X_all @ beta
    lo, hi = yhat - Z90 * sigma, yhat + Z90 * sigma
    if log:
        yhat, lo, hi = np.expm1(yhat), np.expm1(lo), np.expm1(hi)
    return pd.DataFrame({"period_start": all_ds.dt.date, "y": list(y) + [None] * horizon,
                         "yhat": yhat, "yhat_lower": lo, "yhat_upper": hi})


FORECAST_FIELDS = [T.StructField("period_start", T.DateType()), T.StructField("y", T.DoubleType()),
                   T.StructField("yhat", T.DoubleType()), T.StructField("yhat_lower", T.DoubleType()),
                   T.StructField("yhat_upper", T.DoubleType())]


def trend_forecast(series: DataFrame, keys: list[str], horizon: int = 8, freq: str = "week",
                   seasonal: bool = False, log: bool = False, events: DataFrame | None = None) -> DataFrame:
    """Fit and forecast every series (one per ``keys`` value) in parallel.

    ``series`` has ``keys``, ``period_start`` and ``value``; with ``events``
    (``keys``, ``period_start``, ``event_count``) the event counts are regressors.
    """
    key_fields = [series.schema[k] for k in keys]
    schema = T.StructType(key_fields + FORECAST_FIELDS)
    data = series.select(*keys, "period_start", "value", F.lit(None).cast("double").alias("event_count"))
    if events is not None:
        ev = events.select(*keys, "period_start", F.col("event_count").cast("double"))
        data = data.drop("event_count").join(ev, keys + ["period_start"], "left")
        future = events.join(series.select(*keys, "period_start"), keys + ["period_start"], "left_anti")
        data = data.unionByName(future.select(*keys, "period_start", F.lit(None).cast("double").alias("value"),
                                              F.col("event_count").cast("double")))

    has_events = events is not None

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        observed = pdf[pdf["value"].notna()]
        ev = pdf[["period_start", "event_count"]].fillna(0.0) if has_events else None
        out = forecast_series(observed[["period_start", "value"]], horizon, freq, seasonal, log, ev)
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[f.name for f in schema.fields]]
    return data.groupBy(*keys).applyInPandas(run, schema)


def backtest_errors(actual: DataFrame, forecast: DataFrame, keys: list[str]) -> DataFrame:
    """MAE and MAPE (a fraction, over non-zero actuals) per series on held-out periods."""
    j = actual.join(forecast.select(*keys, "period_start", "yhat"), keys + ["period_start"])
    err = F.abs(F.col("value") - F.col("yhat"))
    return j.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("holdout_rows"), F.avg(err).alias("mae"),
                                F.avg(F.when(F.col("value") != 0, err / F.abs(F.col("value")))).alias("mape"))


def split_holdout(series: DataFrame, keys: list[str], holdout: int) -> tuple[DataFrame, DataFrame]:
    """The last ``holdout`` periods of each series, and the rest.

    The window is partitioned by series, so each task orders one series only.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc("period_start"))
    r = series.withColumn("_back", F.row_number().over(w))
    return r.filter(F.col("_back") > holdout).drop("_back"), r.filter(F.col("_back") <= holdout).drop("_back")


def forecast_vs_target(forecast: DataFrame, history: DataFrame, keys: list[str], growth: float = 0.10) -> DataFrame:
    """Compare forecasts with a target of (1 + growth) x the series' mean observed value."""
    tgt = history.groupBy(*keys).agg((F.avg("value") * (1 + growth)).alias("target"))
    j = forecast.join(tgt, keys)
    return j.withColumn("gap_pct", F.when(F.col("target") != 0, (F.col("yhat") / F.col("target") - 1) * 100))


def compare_forecasts(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Both forecasts per step (2 decimals, half-even) and (b/a - 1)*100 (1 decimal)."""
    j = a.select(*keys, "period_start", F.col("yhat").alias("_a")).join(
        b.select(*keys, "period_start", F.col("yhat").alias("_b")), keys + ["period_start"])
    return j.select(*keys, "period_start", F.bround("_a", 2).alias("yhat_a"), F.bround("_b", 2).alias("yhat_b"),
                    F.bround(F.when(F.col("_a") != 0, (F.col("_b") / F.col("_a") - 1) * 100), 1).alias("diff_pct"))
