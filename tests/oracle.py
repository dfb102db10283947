"""Compare a Spark result with DuckDB SQL over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("shoppers", "products", "purchases", "campaigns", "campaign_exposures", "campaign_responses",
          "web_events", "transaction_feed", "churn_outcomes", "cities")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
        if isinstance(v, float) and math.isnan(v):
            return None
        return tuple(v) if isinstance(v, list) else v
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_equal(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, sql: str, data_dir: str, sort_cols=None):
    con = duck(data_dir)
    expected = con.execute(sql).df()
    got = spark_df.toPandas()
    assert list(got.columns)[: len(expected.columns)] == list(expected.columns) or \
        set(expected.columns) <= set(got.columns), (list(got.columns), list(expected.columns))
    cols = list(expected.columns)
    got = got[cols]
    assert len(got) == len(expected), f"rows: spark {len(got)} vs sql {len(expected)}"
    key = sort_cols or cols

    def rows(df):
        recs = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False)]
        idx = [cols.index(k) for k in key]
        return sorted(recs, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x)
                                               for x in (r[i] for i in idx)))

    g, e = rows(got), rows(expected)
    for rg, re_ in zip(g, e):
        for name, x, y in zip(cols, rg, re_):
            if isinstance(x, pd.Timestamp) or isinstance(y, pd.Timestamp):
                x, y = pd.Timestamp(x) if x is not None else None, pd.Timestamp(y) if y is not None else None
                if x is not None and x.tzinfo:
                    x = x.tz_convert(None)
                if y is not None and y.tzinfo:
                    y = y.tz_convert(None)
            elif hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                x, y = pd.Timestamp(x), pd.Timestamp(y)
            if isinstance(x, tuple) and isinstance(y, tuple):
                assert x == y, (name, rg, re_)
                continue
            assert rows_equal(x, y), (name, x, y, rg, re_)
