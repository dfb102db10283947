"""Column expressions shared by several operators (bands, tiers, flags)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def age_group(age: str | Column) -> Column:
    """<25 '18-24', <35 '25-34', <50 '35-49', <65 '50-64', else (null too) '65+'."""
    a = c(age)
    return (F.when(a < 25, "18-24").when(a < 35, "25-34").when(a < 50, "35-49")
             .when(a < 65, "50-64").otherwise("65+"))


def price_tier(price: str | Column) -> Column:
    p = c(price)
    return (F.when(p < 50, "Budget").when(p < 200, "Mid-Range").when(p < 500, "Premium")
             .otherwise("Luxury"))


def event_value(event_type: str | Column) -> Column:
    """Engagement weight of a web event: add_to_cart 10, product_view 5, search 3, else 1."""
    e = c(event_type)
    return (F.when(e == "add_to_cart", 10).when(e == "product_view", 5).when(e == "search", 3)
             .otherwise(1))


def churn_risk_band(prob: str | Column) -> Column:
    """Model risk band: <= 0.3 'Low' (0 included), <= 0.6 'Medium', else 'High'."""
    p = c(prob)
    return F.when(p <= 0.3, "Low").when(p <= 0.6, "Medium").otherwise("High")


def safe_div(num: Column, den: Column, default: Column | float | None = None) -> Column:
    """num/den, or ``default`` (null when None) where den is 0 or null."""
    out = F.try_divide(num, den)
    return out if default is None else F.coalesce(out, F.lit(default) if not isinstance(default, Column) else default)


def rescale_to_100(raw: Column, max_raw: Column) -> Column:
    """raw/max*100 when max > 0 else raw, rounded half-even to 2 decimals."""
    return F.bround(F.when(max_raw > 0, raw / max_raw * 100).otherwise(raw), 2)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC (sessions run in UTC)."""
    return F.to_date(c(ts))
