"""Conversion-value forecasting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import forecast as T
from cartwheel.operators import sarima
from cartwheel.plans.inputs import Inputs
from cartwheel.plans.sql import EXPOSURES_CTE
from cartwheel.session import layer_path
from cartwheel.sources.tables import publish_table, write_table


def _series(inp: Inputs, grain: str) -> DataFrame:
    return T.redemption_series(inp.responses, inp.exposures, grain)


def redemption_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly conversion count and value per campaign channel, gaps as zero."""
    inp = Inputs(spark, data_dir)
    return _series(inp, "week").unionByName(_series(inp, "month"))


def _calendar_for(spark: SparkSession, dates: DataFrame, col: str, pad_years: int = 0) -> DataFrame:
    yrs = dates.agg(F.year(F.min(col)).alias("a"), (F.year(F.max(col)) + pad_years).alias("b"))
    return T.retail_calendar(spark, yrs.select(F.explode(F.sequence("a", "b")).alias("year")))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily conversion value per channel marked with the retail events whose windows contain it."""
    daily = _series(Inputs(spark, data_dir), "day").select("channel", "period_start", "value")
    cal = _calendar_for(spark, daily, "period_start", pad_years=1)
    return T.calendar_features(daily, cal).select("channel", "period_start", "value", "event_count", "events")


def trend_forecast(spark: SparkSession, data_dir: str, horizon: int = 8) -> DataFrame:
    """Piecewise-linear trend forecast per channel, eight weeks past each series' last week."""
    weekly = _series(Inputs(spark, data_dir), "week")
    out = T.trend_forecast(weekly, ["channel"], horizon=horizon, freq="week")
    return out.withColumnRenamed("period_start", "week_start")


def seasonal_forecast(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    """Trend + yearly seasonality + retail events on log1p monthly value, six months ahead."""
    monthly = _series(Inputs(spark, data_dir), "month")
    span = monthly.groupBy("channel").agg(F.min("period_start").alias("_a"),
                                          F.add_months(F.max("period_start"), horizon).alias("_b"))
    months = span.select("channel", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("period_start"))
    cal = _calendar_for(spark, months, "period_start")
    per_month = cal.groupBy(F.trunc("ds", "month").alias("period_start")).agg(F.count(F.lit(1)).alias("event_count"))
    events = months.join(F.broadcast(per_month), "period_start", "left").select(
        "channel", "period_start", F.coalesce("event_count", F.lit(0)).alias("event_count"))
    out = T.trend_forecast(monthly, ["channel"], horizon=horizon, freq="month", seasonal=True, log=True,
                           events=events)
    return out.withColumnRenamed("period_start", "month_start")


def redemption_forecast(spark: SparkSession, data_dir: str, horizon: int = 8, holdout: int = 8) -> DataFrame:
    """Weekly conversion value forecast eight weeks ahead, backtested on the last eight weeks.

    The backtest metrics (MAE, MAPE over non-zero actuals) are written next to
    the forecast table.
    """
    inp = Inputs(spark, data_dir)
    weekly = (_series(inp, "week").groupBy("period_start").agg(F.sum("value").alias("value"))
              .withColumn("series", F.lit("all")))
    span = weekly.agg(F.min("period_start").alias("_a"), F.max("period_start").alias("_b"))
    grid = span.select(F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 7 DAY"))).alias("period_start"))
    weekly = (grid.join(weekly, "period_start", "left")
              .select(F.lit("all").alias("series"), "period_start", F.coalesce("value", F.lit(0.0)).alias("value")))
    train, test = T.split_holdout(weekly, ["series"], holdout)
    bt = T.trend_forecast(train, ["series"], horizon=holdout, freq="week")
    metrics = T.backtest_errors(test, bt, ["series"])
    write_table(metrics, layer_path(spark, "gold", "redemption_forecast_backtest"))
    fc = T.trend_forecast(weekly, ["series"], horizon=horizon, freq="week")
    fc = fc.select(F.col("period_start").alias("week_start"), "y", "yhat", "yhat_lower", "yhat_upper")
    return publish_table(fc, layer_path(spark, "gold", "redemption_forecast"))


def sarima_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecasts per channel by the orders of lowest AIC: 26 weeks and 6 months ahead."""
    inp = Inputs(spark, data_dir)
    weekly = sarima.sarima_search(_series(inp, "week"), ["grain", "channel"], sarima.WEEKLY_ORDERS, season=52,
                                  horizon=26, freq="week")
    monthly = sarima.sarima_search(_series(inp, "month"), ["grain", "channel"], sarima.MONTHLY_ORDERS, season=12,
                                   horizon=6, freq="month")
    return publish_table(weekly.unionByName(monthly), layer_path(spark, "gold", "redemption_sarima"))


REDEMPTION_SERIES_SQL = "WITH " + EXPOSURES_CTE + """,
conv AS (SELECT r.response_date, r.response_value, coalesce(e.channel, 'unknown') AS channel
         FROM responses_u r LEFT JOIN exposures_u e USING (exposure_id) WHERE r.response_type = 'Purchase'),
g AS (SELECT 'week' AS grain, channel, CAST(date_trunc('week', response_date) AS DATE) AS period_start,
             count(*) AS conversions, sum(coalesce(response_value, 0.0)) AS value FROM conv GROUP BY ALL
      UNION ALL
      SELECT 'month', channel, CAST(date_trunc('month', response_date) AS DATE), count(*),
             sum(coalesce(response_value, 0.0)) FROM conv GROUP BY ALL),
span AS (SELECT grain, channel, min(period_start) AS a, max(period_start) AS b FROM g GROUP BY ALL),
grid AS (SELECT grain, channel, CAST(unnest(generate_series(a, b, CASE WHEN grain = 'week' THEN INTERVAL 7 DAY
                                                                       ELSE INTERVAL 1 MONTH END)) AS DATE)
                  AS period_start FROM span)
SELECT grain, channel, period_start, coalesce(conversions, 0) AS conversions, coalesce(value, 0.0) AS value
FROM grid LEFT JOIN g USING (grain, channel, period_start)"""
